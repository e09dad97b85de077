-- Customers of the Corporate segment.
SELECT * FROM shoppers WHERE segment = 'Corporate'
