-- Messages that get no reply, with the reason.
WITH m AS (SELECT DISTINCT ON (request_id) * FROM messages),
l AS (SELECT DISTINCT ON (id) * FROM listings)
SELECT m.request_id, m.listing_id,
       CASE WHEN l.id IS NULL THEN 'no_listing' WHEN coalesce(l.status, '') <> 'active' THEN 'inactive'
            ELSE 'no_seller' END AS reason,
       l.status AS listing_status
FROM m LEFT JOIN l ON l.id = m.listing_id
WHERE l.id IS NULL OR coalesce(l.status, '') <> 'active' OR l.seller_id IS NULL
   OR l.seller_id NOT IN (SELECT id FROM sellers)
