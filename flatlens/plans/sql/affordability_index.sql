-- All-city pooled mean price over the city's mean, per room count and month.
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
), priced AS (
  SELECT * FROM monthly WHERE rooms BETWEEN 1 AND 5
), pooled AS (
  SELECT c.city, c.rooms, c.date, c.avg_price, a.all_city_avg_price
  FROM (SELECT city, rooms, date, FAVG(price) AS avg_price FROM priced GROUP BY ALL) c
  JOIN (SELECT rooms, date, FAVG(price) AS all_city_avg_price FROM priced GROUP BY ALL) a USING (rooms, date)
)
SELECT *, all_city_avg_price / NULLIF(avg_price, 0) AS affordability_index FROM pooled
