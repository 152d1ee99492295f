-- Monthly mean price per city with the previous month's mean and the change.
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
), agg AS (
  SELECT city, date, COUNT(*) AS listing_count,
    FAVG(CAST(price AS DOUBLE)) AS avg_price,
    FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm
  FROM monthly GROUP BY city, date
), lagged AS (
  SELECT *, LAG(avg_price) OVER (PARTITION BY city ORDER BY date) AS prev_month_avg_price FROM agg
)
SELECT *, (avg_price - prev_month_avg_price) / NULLIF(prev_month_avg_price, 0) * 100 AS price_change_pct
FROM lagged
