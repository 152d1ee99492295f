-- Stored neighborhood texts sharing a canonical form within a city.
WITH names AS (
  SELECT city, neighborhood, COUNT(*) AS listing_count,
    lower(regexp_replace(regexp_replace(nfc_normalize(neighborhood), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
      AS canonical_name
  FROM apartment_prices WHERE neighborhood IS NOT NULL GROUP BY city, neighborhood
)
SELECT city, canonical_name, neighborhood, listing_count
FROM (SELECT *, COUNT(*) OVER (PARTITION BY city, canonical_name) AS spellings FROM names)
WHERE spellings >= 2
