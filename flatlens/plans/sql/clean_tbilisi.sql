-- The Tbilisi feed cleaned into listings (ids are random UUIDs).
SELECT
  CAST(uuid() AS VARCHAR) AS id,
  CASE WHEN regexp_matches(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS original_price,
  'GEL' AS original_currency,
  (CASE WHEN regexp_matches(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) * 0.37 AS price,
  CASE WHEN regexp_matches(trim(area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS area,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS rooms,
  'Tbilisi' AS city,
  city_part AS neighborhood,
  CAST(ROUND(TRY_CAST(CAST(((CASE WHEN regexp_matches(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_gel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) * 0.37) / NULLIF(CASE WHEN regexp_matches(trim(area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(area, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS price_per_sqm,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(floor, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(floor, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS floor,
  CASE WHEN contains(status, 'Newly Constructed') THEN 'New construction' WHEN contains(status, 'Old') THEN 'Old construction' WHEN contains(status, 'Under Construction') THEN 'Under construction' ELSE 'Unknown' END AS building_type,
  data_date AS date
FROM tbilisi_feed
