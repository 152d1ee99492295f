-- Row counts of the three written reports.
WITH stats AS (
SELECT city, neighborhood,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  COUNT(*) AS listing_count
FROM apartment_prices
WHERE neighborhood IS NOT NULL
GROUP BY city, neighborhood
HAVING COUNT(*) >= 5
), ranked AS (
  SELECT RANK() OVER (PARTITION BY city ORDER BY avg_price_per_sqm DESC NULLS LAST) AS r FROM stats
)
SELECT 'city_stats' AS report, COUNT(DISTINCT city) + MAX(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS rows
FROM apartment_prices
UNION ALL
SELECT 'room_stats', COUNT(*) FROM (SELECT DISTINCT city, rooms FROM apartment_prices WHERE rooms BETWEEN 1 AND 5)
UNION ALL
SELECT 'top_neighborhoods', COUNT(*) FROM ranked WHERE r <= 10
