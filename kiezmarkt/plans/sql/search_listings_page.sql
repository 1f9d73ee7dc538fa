-- First page (five rows) of active Elektronik listings up to 1000 cents that have a seller, newest first.
WITH c AS (
  SELECT l.*, s.username AS seller_name, s.trust_score AS seller_trust
  FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
  WHERE l.status = 'active' AND l.category = 'Elektronik' AND l.price_cents <= 1000
), p AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position FROM c
)
SELECT position, id, title, category, subcategory, condition, city, listing_quality_score,
       is_european_product, is_sustainable, images_count, created_at, seller_name, seller_trust,
       price_cents::DOUBLE / 100 AS price_eur
FROM p WHERE position <= 5
