-- Customers per segment.
SELECT segment, count(*) AS customers FROM shoppers GROUP BY segment ORDER BY customers DESC, segment
