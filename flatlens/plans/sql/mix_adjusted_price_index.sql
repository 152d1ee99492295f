-- Monthly price index per city from the cells that two successive months share.
WITH priced AS (
  SELECT city, date_trunc('month', date)::DATE AS date, price_per_sqm,
    lower(regexp_replace(regexp_replace(nfc_normalize(neighborhood), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS place,
    CASE WHEN area < 50 THEN 'Small' WHEN area < 100 THEN 'Medium' WHEN area < 150 THEN 'Large' ELSE 'Very Large' END AS size,
    building_type AS type
  FROM apartment_prices WHERE price > 0 AND area > 0 AND price_per_sqm > 0
), cells AS (
  SELECT city, date, place, size, type, COUNT(*) AS n, MEDIAN(price_per_sqm) AS price
  FROM priced GROUP BY ALL
), months AS (
  SELECT city, date, LAG(date) OVER (PARTITION BY city ORDER BY date) AS previous
  FROM (SELECT DISTINCT city, date FROM cells)
), pairs AS (
  SELECT m.city, m.date, m.previous, c.n, b.n AS earlier_n, c.price / b.price AS ratio
  FROM months m
  JOIN cells c ON c.city = m.city AND c.date = m.date
  LEFT JOIN cells b ON b.city = m.city AND b.date = m.previous AND b.size = c.size
    AND b.place IS NOT DISTINCT FROM c.place AND b.type IS NOT DISTINCT FROM c.type
), changes AS (
  SELECT city, date,
    EXP(SUM((n + earlier_n) * LN(ratio)) / SUM(n + earlier_n)) AS change,
    CASE WHEN previous IS NOT NULL THEN COALESCE(SUM(n) FILTER (WHERE ratio IS NOT NULL), 0) / SUM(n) END AS matched_share
  FROM pairs GROUP BY city, date, previous
)
SELECT city, date, change,
  100 * EXP(SUM(COALESCE(LN(change), 0)) OVER (PARTITION BY city ORDER BY date)) AS price_index,
  matched_share
FROM changes
