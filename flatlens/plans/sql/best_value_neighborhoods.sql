-- The ten cheapest neighborhoods per city with at least five valid listings.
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
), g AS (
  SELECT city, neighborhood, FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm, COUNT(*) AS listing_count
  FROM staged WHERE neighborhood IS NOT NULL GROUP BY city, neighborhood HAVING COUNT(*) >= 5
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY city ORDER BY avg_price_per_sqm ASC NULLS LAST) AS INTEGER) AS value_rank
  FROM g
)
SELECT * FROM ranked WHERE value_rank <= 10
