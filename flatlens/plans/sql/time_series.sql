-- Monthly city series by building type with room and floor bands.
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
  FAVG(CAST(price AS DOUBLE)) AS avg_price,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm,
  COUNT(*) AS listing_count,
  FAVG(CAST(CASE WHEN rooms = 1 THEN price END AS DOUBLE)) AS avg_price_1_room,
  FAVG(CAST(CASE WHEN rooms = 2 THEN price END AS DOUBLE)) AS avg_price_2_rooms,
  FAVG(CAST(CASE WHEN rooms = 3 THEN price END AS DOUBLE)) AS avg_price_3_rooms,
  FAVG(CAST(CASE WHEN rooms > 3 THEN price END AS DOUBLE)) AS avg_price_4plus_rooms,
  FAVG(CAST(CASE WHEN floor_position = 'Ground floor' THEN price_per_sqm END AS DOUBLE)) AS avg_price_ground_floor,
  FAVG(CAST(CASE WHEN floor_position = 'Middle floor' THEN price_per_sqm END AS DOUBLE)) AS avg_price_middle_floor,
  FAVG(CAST(CASE WHEN floor_position = 'High floor' THEN price_per_sqm END AS DOUBLE)) AS avg_price_high_floor
FROM monthly
GROUP BY city, country, building_type, date
