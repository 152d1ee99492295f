-- History dates outside the feeds plus every feed date cleaned.
WITH cleaned AS (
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
UNION ALL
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
UNION ALL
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
)
SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood, price_per_sqm, floor, building_type, date FROM apartment_prices
WHERE date NOT IN (SELECT data_date FROM tbilisi_feed UNION SELECT data_date FROM yerevan_feed UNION SELECT data_date FROM baku_feed)
UNION ALL
SELECT * FROM cleaned
