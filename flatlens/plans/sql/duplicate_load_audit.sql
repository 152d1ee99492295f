-- Batch dates and cities holding repeated rows.
WITH copies AS (
  SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood, price_per_sqm, floor, building_type, date, COUNT(*) AS c FROM apartment_prices GROUP BY ALL
), d AS (
  SELECT date, city, CAST(SUM(c) AS BIGINT) AS listing_count, COUNT(*) AS distinct_rows FROM copies GROUP BY date, city
)
SELECT *, listing_count - distinct_rows AS repeated_rows,
  (listing_count - distinct_rows) / listing_count AS repeat_share
FROM d WHERE listing_count > distinct_rows
