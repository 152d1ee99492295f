-- The Yerevan feed cleaned into listings.
SELECT
  id AS id,
  CASE WHEN regexp_matches(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS original_price,
  'USD' AS original_currency,
  CASE WHEN regexp_matches(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS price,
  CASE WHEN regexp_matches(trim(area_sq_m, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(area_sq_m, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS area,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(rooms, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS rooms,
  'Yerevan' AS city,
  district AS neighborhood,
  CAST(ROUND(TRY_CAST(CAST((CASE WHEN regexp_matches(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(price_usd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) / NULLIF(CASE WHEN regexp_matches(trim(area_sq_m, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(area_sq_m, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS price_per_sqm,
  TRY_CAST(TRUNC(CASE WHEN regexp_matches(trim(floor, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(floor, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END) AS BIGINT) AS floor,
  building_type AS building_type,
  data_date AS date
FROM yerevan_feed
