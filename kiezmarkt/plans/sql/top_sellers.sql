-- Five most trusted sellers with at least one active listing.
WITH n AS (SELECT seller_id, count(*) AS active_listings
           FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active' GROUP BY seller_id)
SELECT row_number() OVER (ORDER BY s.trust_score DESC NULLS FIRST, s.id)::INTEGER AS rank, s.id AS seller_id,
       s.username, s.trust_score, s.friendly_score, s.total_sales, n.active_listings
FROM sellers s JOIN n ON n.seller_id = s.id
ORDER BY s.trust_score DESC NULLS FIRST, s.id LIMIT 5
