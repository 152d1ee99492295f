-- The latest reading of every listing, with its first date and number of batches.
SELECT s.* REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at), first_date, batches_seen
FROM (
  SELECT * FROM listing_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY date DESC, landed_at DESC) = 1
) s
JOIN (
  SELECT listing_id, MIN(date) AS first_date, COUNT(DISTINCT date) AS batches_seen
  FROM listing_snapshots GROUP BY listing_id
) USING (listing_id)
