-- Exact distinct ids per batch date and city (the estimate's target).
SELECT date, city, COUNT(*) AS listing_count, CAST(COUNT(DISTINCT id) AS DOUBLE) AS distinct_ids
FROM apartment_prices GROUP BY date, city
