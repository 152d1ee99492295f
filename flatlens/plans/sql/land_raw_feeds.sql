-- Rows landed per city and batch date.
SELECT 'Tbilisi' AS city, data_date, COUNT(*) AS rows FROM tbilisi_feed GROUP BY data_date
UNION ALL SELECT 'Yerevan', data_date, COUNT(*) FROM yerevan_feed GROUP BY data_date
UNION ALL SELECT 'Baku', data_date, COUNT(*) FROM baku_feed GROUP BY data_date
