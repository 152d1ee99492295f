-- Per-city report over unfiltered listings.
SELECT city,
  COUNT(*) AS listing_count,
  FAVG(CAST(price AS DOUBLE)) AS avg_price,
  MIN(price) AS min_price,
  MAX(price) AS max_price,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  FAVG(CAST(area AS DOUBLE)) AS avg_area,
  FAVG(CAST(rooms AS DOUBLE)) AS avg_rooms
FROM apartment_prices
GROUP BY city
