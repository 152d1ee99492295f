-- Monthly neighborhood prices, drawn toward the city's mean where few listings cover them.
WITH x AS (
  SELECT city, date_trunc('month', date)::DATE AS date, LN(price_per_sqm) AS x,
    lower(regexp_replace(regexp_replace(nfc_normalize(neighborhood), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS neighborhood
  FROM apartment_prices WHERE price > 0 AND area > 0 AND price_per_sqm > 0 AND neighborhood IS NOT NULL
), places AS (
  SELECT city, neighborhood, date, COUNT(*) AS n, AVG(x) AS m, VAR_POP(x) * COUNT(*) AS squares FROM x GROUP BY ALL
), cities AS (
  SELECT city, date, SUM(n) AS rows, COUNT(*) AS k, SUM(n * m) / SUM(n) AS mean, SUM(squares) AS squares,
    SUM(n * n) / SUM(n) AS effective
  FROM places GROUP BY ALL
), within_city AS (
  SELECT *, squares / NULLIF(rows - k, 0) AS within FROM cities
), variances AS (
  SELECT c.city, c.date, c.rows, c.k, c.mean, c.within,
    GREATEST((SUM(p.n * (p.m - c.mean) ** 2) - (c.k - 1) * c.within) / NULLIF(c.rows - c.effective, 0), 0) AS between_places
  FROM within_city c JOIN places p USING (city, date) GROUP BY c.city, c.date, c.rows, c.k, c.mean, c.within, c.effective
), weighted AS (
  SELECT p.*, mean, CASE WHEN k = 1 OR rows = k OR within + between_places = 0 THEN 1
    ELSE between_places / (between_places + within / n) END AS weight
  FROM places p JOIN variances USING (city, date)
)
SELECT city, neighborhood, date, n AS listing_count, EXP(m) AS plain_price, EXP(mean) AS city_price,
  EXP(mean + weight * (m - mean)) AS steady_price
FROM weighted
