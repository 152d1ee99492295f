-- The Baku feed cleaned into listings.
SELECT
  unnamed_0 AS id,
  CASE WHEN regexp_matches(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS original_price,
  'AZM' AS original_currency,
  (CASE WHEN regexp_matches(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) * 0.59 AS price,
  CASE WHEN regexp_matches(trim(square, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(square, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS area,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS rooms,
  'Baku' AS city,
  location AS neighborhood,
  CAST(ROUND(TRY_CAST(CAST(((CASE WHEN regexp_matches(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) * 0.59) / NULLIF(CASE WHEN regexp_matches(trim(square, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(square, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS price_per_sqm,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(split_part(floor, '/', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(split_part(floor, '/', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS floor,
  CASE WHEN CASE WHEN regexp_matches(trim(new_building, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(new_building, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END = 1 THEN 'New construction' ELSE 'Old construction' END AS building_type,
  data_date AS date
FROM baku_feed
