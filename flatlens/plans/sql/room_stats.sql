-- Per city and room count (1 to 5) over unfiltered listings.
SELECT city, rooms,
  COUNT(*) AS listing_count,
  FAVG(CAST(price AS DOUBLE)) AS avg_price,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  FAVG(CAST(area AS DOUBLE)) AS avg_area
FROM apartment_prices
WHERE rooms BETWEEN 1 AND 5
GROUP BY city, rooms
