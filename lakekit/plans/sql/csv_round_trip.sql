-- The order export as read back from CSV.
SELECT * FROM purchases
