-- Monthly prices per city and building type with the (always NULL) premium.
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
)
SELECT city, country, building_type, date,
  COUNT(*) AS listing_count,
  FAVG(CAST(price AS DOUBLE)) AS avg_price,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  FAVG(CAST(area AS DOUBLE)) AS avg_area,
  FAVG(CAST(rooms AS DOUBLE)) AS avg_rooms,
  FAVG(CAST(floor AS DOUBLE)) AS avg_floor,
  (FAVG(CAST(CASE WHEN building_type = 'New construction' THEN price_per_sqm END AS DOUBLE)))
    / NULLIF(FAVG(CAST(CASE WHEN building_type = 'Old construction' THEN price_per_sqm END AS DOUBLE)), 0) AS new_vs_old_premium
FROM monthly
GROUP BY city, country, building_type, date
