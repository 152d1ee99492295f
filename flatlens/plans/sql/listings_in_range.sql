-- The whole history (no date bound given).
SELECT id, original_price, original_currency, price, area, rooms, city, neighborhood, price_per_sqm, floor, building_type, date FROM apartment_prices
