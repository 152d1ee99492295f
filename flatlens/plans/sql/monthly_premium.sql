-- Per city, country and month: new over old mean price per m2.
WITH staged AS (
  SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood,
         price_per_sqm, floor, building_type, date,
         CASE city WHEN 'Tbilisi' THEN 'Georgia' WHEN 'Yerevan' THEN 'Armenia'
                   WHEN 'Baku' THEN 'Azerbaijan' END AS country,
         CASE WHEN area < 50 THEN 'Small' WHEN area < 100 THEN 'Medium'
              WHEN area < 150 THEN 'Large' ELSE 'Very Large' END AS size_category,
         CASE WHEN floor = 1 THEN 'Ground floor' WHEN floor BETWEEN 2 AND 10 THEN 'Middle floor'
              WHEN floor > 10 THEN 'High floor' ELSE 'Unknown' END AS floor_position
  FROM apartment_prices
  WHERE price > 0 AND area > 0
), monthly AS (
  SELECT * REPLACE (CAST(date_trunc('month', date) AS DATE) AS date) FROM staged
), p AS (
SELECT city, country, date,
  FAVG(CAST(CASE WHEN building_type = 'New construction' THEN price_per_sqm END AS DOUBLE)) AS new_avg_price_per_sqm,
  FAVG(CAST(CASE WHEN building_type = 'Old construction' THEN price_per_sqm END AS DOUBLE)) AS old_avg_price_per_sqm
FROM monthly
GROUP BY city, country, date
)
SELECT *, new_avg_price_per_sqm / NULLIF(old_avg_price_per_sqm, 0) AS new_vs_old_premium FROM p
