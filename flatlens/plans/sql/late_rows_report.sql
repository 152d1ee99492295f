-- Per feed and batch date: rows, late rows and the largest delay in hours.
SELECT 'tbilisi' AS feed, data_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE (epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000) > 86400000000) AS late_rows,
  MAX((epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000)) / 3600000000.0 AS max_delay_hours
FROM tbilisi_feed GROUP BY data_date
UNION ALL
SELECT 'yerevan' AS feed, data_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE (epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000) > 86400000000) AS late_rows,
  MAX((epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000)) / 3600000000.0 AS max_delay_hours
FROM yerevan_feed GROUP BY data_date
UNION ALL
SELECT 'baku' AS feed, data_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE (epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000) > 86400000000) AS late_rows,
  MAX((epoch_us(landed_at) - CAST(epoch(CAST(data_date AS TIMESTAMP)) AS BIGINT) * 1000000)) / 3600000000.0 AS max_delay_hours
FROM baku_feed GROUP BY data_date
