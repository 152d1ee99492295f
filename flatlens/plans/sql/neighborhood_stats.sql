-- Neighborhoods with at least five listings and their mean price per m2.
SELECT city, neighborhood,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  COUNT(*) AS listing_count
FROM apartment_prices
WHERE neighborhood IS NOT NULL
GROUP BY city, neighborhood
HAVING COUNT(*) >= 5
