-- Every log line.
SELECT value FROM order_log
