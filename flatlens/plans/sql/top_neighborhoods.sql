-- The ten most expensive neighborhoods per city, ties kept.
WITH stats AS (
SELECT city, neighborhood,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  COUNT(*) AS listing_count
FROM apartment_prices
WHERE neighborhood IS NOT NULL
GROUP BY city, neighborhood
HAVING COUNT(*) >= 5
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY city ORDER BY avg_price_per_sqm DESC NULLS LAST) AS r
  FROM stats
)
SELECT city, neighborhood, avg_price_per_sqm, listing_count
FROM ranked WHERE r <= 10
