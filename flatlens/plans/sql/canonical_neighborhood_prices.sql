-- Valid-listing prices per city and canonical neighborhood name.
WITH staged AS (
  SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood,
         price_per_sqm, floor, building_type, date,
         CASE city WHEN 'Tbilisi' THEN 'Georgia' WHEN 'Yerevan' THEN 'Armenia'
                   WHEN 'Baku' THEN 'Azerbaijan' END AS country,
         CASE WHEN area < 50 THEN 'Small' WHEN area < 100 THEN 'Medium'
              WHEN area < 150 THEN 'Large' ELSE 'Very Large' END AS size_category,
         CASE WHEN floor = 1 THEN 'Ground floor' WHEN floor BETWEEN 2 AND 10 THEN 'Middle floor'
              WHEN floor > 10 THEN 'High floor' ELSE 'Unknown' END AS floor_position
  FROM apartment_prices
  WHERE price > 0 AND area > 0
), n AS (
  SELECT city, neighborhood, price, price_per_sqm,
    lower(regexp_replace(regexp_replace(nfc_normalize(neighborhood), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
      AS canonical_name
  FROM staged WHERE neighborhood IS NOT NULL
)
SELECT city, canonical_name, COUNT(DISTINCT neighborhood) AS spellings, COUNT(*) AS listing_count,
  FAVG(CAST(price AS DOUBLE)) AS avg_price,
  FAVG(CAST(price_per_sqm AS DOUBLE)) AS avg_price_per_sqm
FROM n GROUP BY city, canonical_name
