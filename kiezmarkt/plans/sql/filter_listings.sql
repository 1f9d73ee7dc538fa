-- Distinct active Elektronik listings of at most 10 EUR (1000 cents).
SELECT id, seller_id, title, category, condition, price_cents, city, created_at
FROM (SELECT DISTINCT ON (id) * FROM listings)
WHERE status = 'active' AND category = 'Elektronik' AND price_cents <= 1000
