-- Per feed and numeric column: missing, unreadable and readable values.
WITH v AS (
SELECT 'tbilisi' AS feed, column_name, value FROM (
  SELECT price_gel AS "price_gel", area AS "area", rooms AS rooms, floor AS floor FROM tbilisi_feed
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ("price_gel", "area", rooms, floor))
UNION ALL
SELECT 'yerevan' AS feed, column_name, value FROM (
  SELECT price_usd AS "price_usd", area_sq_m AS "area_sq_m", rooms AS rooms, floor AS floor FROM yerevan_feed
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ("price_usd", "area_sq_m", rooms, floor))
UNION ALL
SELECT 'baku' AS feed, column_name, value FROM (
  SELECT price AS "price", square AS "square", rooms AS rooms, 
    CASE WHEN trim(floor, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> 'N/A' THEN split_part(floor, '/', 1) END AS floor FROM baku_feed
) UNPIVOT INCLUDE NULLS (value FOR column_name IN ("price", "square", rooms, floor))
)
SELECT feed, column_name, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE (value IS NULL OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('N/A', 'NaN', 'nan'))) AS missing,
  COUNT(*) FILTER (WHERE NOT (value IS NULL OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('N/A', 'NaN', 'nan')) AND (CASE WHEN regexp_matches(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) IS NULL) AS unreadable,
  COUNT(*) - COUNT(*) FILTER (WHERE (value IS NULL OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('N/A', 'NaN', 'nan')))
    - COUNT(*) FILTER (WHERE NOT (value IS NULL OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN ('N/A', 'NaN', 'nan')) AND (CASE WHEN regexp_matches(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) IS NULL) AS readable
FROM v GROUP BY feed, column_name
