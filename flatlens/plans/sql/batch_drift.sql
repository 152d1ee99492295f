-- Per city and batch: the largest gap between its cumulative shares of prices and areas and those of the batch before.
WITH batches AS (
  SELECT city, date, COUNT(*) AS listing_count,
    LAG(date) OVER w AS prev_date, LAG(COUNT(*)) OVER w AS prev_listing_count
  FROM apartment_prices
  GROUP BY city, date
  WINDOW w AS (PARTITION BY city ORDER BY date)
), measured AS (
  SELECT city, date, 'price' AS measure, price_per_sqm AS value FROM apartment_prices WHERE price_per_sqm IS NOT NULL
  UNION ALL
  SELECT city, date, 'area', area FROM apartment_prices WHERE area IS NOT NULL
), pairs AS (
  SELECT b.city, b.date, measure, value, CAST(m.date = b.date AS INTEGER) AS is_new
  FROM batches b JOIN measured m ON m.city = b.city AND (m.date = b.date OR m.date = b.prev_date)
), gaps AS (
  SELECT city, date, measure, ABS(
    SUM(is_new) OVER upto / NULLIF(SUM(is_new) OVER batch, 0)
    - SUM(1 - is_new) OVER upto / NULLIF(SUM(1 - is_new) OVER batch, 0)) AS gap
  FROM pairs
  WINDOW batch AS (PARTITION BY city, date, measure),
    upto AS (PARTITION BY city, date, measure ORDER BY value RANGE UNBOUNDED PRECEDING)
)
SELECT b.city, b.date, ANY_VALUE(listing_count) AS listing_count, ANY_VALUE(prev_date) AS prev_date,
  ANY_VALUE(prev_listing_count) AS prev_listing_count,
  MAX(gap) FILTER (measure = 'price') AS price_shift, MAX(gap) FILTER (measure = 'area') AS area_shift
FROM batches b LEFT JOIN gaps g ON g.city = b.city AND g.date = b.date
GROUP BY b.city, b.date
