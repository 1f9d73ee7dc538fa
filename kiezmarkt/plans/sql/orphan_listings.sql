-- Distinct listings whose seller is null or unknown.
SELECT l.id, l.seller_id, l.status, CASE WHEN l.seller_id IS NULL THEN 'null_seller' ELSE 'unknown_seller' END AS reason
FROM (SELECT DISTINCT ON (id) * FROM listings) l
WHERE l.seller_id IS NULL OR l.seller_id NOT IN (SELECT id FROM sellers)
