-- Kaplan-Meier estimate of how long listings stay on the market, per city.
WITH listings AS (
  SELECT listing_id, arg_max(city, (date, landed_at)) AS city, MIN(date) AS first, MAX(date) AS last
  FROM listing_snapshots GROUP BY listing_id
), durations AS (
  SELECT city, CAST(last - first AS INTEGER) AS days, last < MAX(last) OVER (PARTITION BY city) AS has_ended
  FROM listings
), steps AS (
  SELECT a.city, a.days AS days_listed,
    (SELECT COUNT(*) FROM durations b WHERE b.city = a.city AND b.days >= a.days) AS at_risk,
    COUNT(*) AS ended
  FROM durations a WHERE has_ended GROUP BY a.city, a.days
)
SELECT city, days_listed, at_risk, ended,
  (SELECT PRODUCT(1 - b.ended / b.at_risk) FROM steps b WHERE b.city = a.city AND b.days_listed <= a.days_listed)
    AS share_remaining
FROM steps a
