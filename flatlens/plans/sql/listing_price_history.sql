-- Per listing and batch date: the price and its change since the previous appearance.
WITH readings AS (
  SELECT listing_id, date, price
  FROM listing_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY listing_id, date ORDER BY landed_at DESC) = 1
)
SELECT listing_id, date, price,
  LAG(date) OVER w AS prev_date,
  LAG(price) OVER w AS prev_price,
  price - LAG(price) OVER w AS price_change,
  (price - LAG(price) OVER w) / NULLIF(LAG(price) OVER w, 0) * 100 AS price_change_pct
FROM readings
WINDOW w AS (PARTITION BY listing_id ORDER BY date)
