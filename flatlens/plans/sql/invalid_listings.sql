-- History rows that fail staging, with the first failing check.
SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood, price_per_sqm, floor, building_type, date,
  CASE WHEN price IS NULL THEN 'price_missing' WHEN NOT price > 0 THEN 'price_not_positive'
       WHEN area IS NULL THEN 'area_missing' ELSE 'area_not_positive' END AS reason
FROM apartment_prices
WHERE NOT COALESCE(price > 0 AND area > 0, FALSE)
