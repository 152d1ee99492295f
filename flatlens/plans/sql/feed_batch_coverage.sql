-- Per batch date: rows from each feed and whether all three delivered.
WITH d AS (
  SELECT 'tbilisi' AS feed, data_date FROM tbilisi_feed
  UNION ALL SELECT 'yerevan', data_date FROM yerevan_feed
  UNION ALL SELECT 'baku', data_date FROM baku_feed
)
SELECT data_date,
  COUNT(*) FILTER (WHERE feed = 'tbilisi') AS tbilisi_rows,
  COUNT(*) FILTER (WHERE feed = 'yerevan') AS yerevan_rows,
  COUNT(*) FILTER (WHERE feed = 'baku') AS baku_rows,
  COUNT(*) FILTER (WHERE feed = 'tbilisi') > 0 AND COUNT(*) FILTER (WHERE feed = 'yerevan') > 0
    AND COUNT(*) FILTER (WHERE feed = 'baku') > 0 AS complete
FROM d GROUP BY data_date
