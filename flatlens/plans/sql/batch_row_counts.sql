-- Per batch date and city: rows, valid rows and invalid rows.
SELECT date, city, COUNT(*) AS listing_count,
  COUNT(*) FILTER (WHERE price > 0 AND area > 0) AS valid_count,
  COUNT(*) - COUNT(*) FILTER (WHERE price > 0 AND area > 0) AS invalid_count
FROM apartment_prices GROUP BY date, city
