-- Per city and batch date: counts of missing and invalid values.
SELECT city, date, COUNT(*) AS listing_count,
  COUNT(*) FILTER (WHERE price IS NULL) AS null_price,
  COUNT(*) FILTER (WHERE price <= 0) AS non_positive_price,
  COUNT(*) FILTER (WHERE area IS NULL) AS null_area,
  COUNT(*) FILTER (WHERE area <= 0) AS non_positive_area,
  COUNT(*) FILTER (WHERE rooms IS NULL) AS null_rooms,
  COUNT(*) FILTER (WHERE floor IS NULL OR floor < 1) AS unknown_floor,
  COUNT(*) FILTER (WHERE neighborhood IS NULL OR trim(neighborhood, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS null_neighborhood,
  COUNT(*) FILTER (WHERE building_type IS NULL OR trim(building_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS null_building_type
FROM apartment_prices GROUP BY city, date
