-- Least-squares line of price on area per city.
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
), f AS (
  SELECT city, COUNT(*) AS rows, covar_pop(area, price) AS c, var_pop(area) AS v, corr(area, price) AS r,
         avg(price) AS mp, avg(area) AS ma
  FROM staged GROUP BY city
)
SELECT city, rows,
  CASE WHEN rows >= 2 AND v > 0 THEN c / v END AS slope,
  CASE WHEN rows >= 2 AND v > 0 THEN mp - c / v * ma END AS intercept,
  CASE WHEN rows >= 2 AND v > 0 THEN r * r END AS r2
FROM f
