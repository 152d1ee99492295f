-- Row counts of the four marts.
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
SELECT 'price_analysis' AS mart, COUNT(*) AS rows
FROM (SELECT DISTINCT city, neighborhood, country, building_type, date FROM monthly)
UNION ALL
SELECT 'time_series', COUNT(*) FROM (SELECT DISTINCT city, country, building_type, date FROM monthly)
UNION ALL
SELECT 'room_price_comparison', COUNT(*)
FROM (SELECT DISTINCT city, rooms, date FROM monthly WHERE rooms BETWEEN 1 AND 5)
UNION ALL
SELECT 'building_type_analysis', COUNT(*)
FROM (SELECT DISTINCT city, country, building_type, date FROM monthly)
