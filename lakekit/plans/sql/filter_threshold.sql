-- Distinct orders above 1000.
SELECT DISTINCT * FROM purchases WHERE amount > 1000
