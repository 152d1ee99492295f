-- Ids seen in several cities or more than once in one batch.
WITH b AS (
  SELECT id, city, date, COUNT(*) AS n FROM apartment_prices WHERE id IS NOT NULL GROUP BY id, city, date
)
SELECT id, COUNT(DISTINCT city) AS city_count, CAST(SUM(n) AS BIGINT) AS row_count, MAX(n) AS max_rows_in_batch
FROM b GROUP BY id
HAVING COUNT(DISTINCT city) > 1 OR MAX(n) > 1
