-- Building-type labels per city with counts and shares.
WITH c AS (
  SELECT city, building_type, COUNT(*) AS listing_count FROM apartment_prices GROUP BY city, building_type
)
SELECT *, listing_count / SUM(listing_count) OVER (PARTITION BY city) AS share FROM c
