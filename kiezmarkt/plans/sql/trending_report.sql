-- Newest, best-scored and most trusted-seller sections, five rows each.
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'),
nw AS (SELECT 'newest' AS section, row_number() OVER (ORDER BY a.created_at DESC, a.id)::INTEGER AS rank,
              a.id AS listing_id, a.title, a.price_cents, a.category, a.listing_quality_score, s.username,
              NULL::DOUBLE AS trust_score, NULL::BIGINT AS active_listings
       FROM a JOIN sellers s ON s.id = a.seller_id ORDER BY a.created_at DESC, a.id LIMIT 5),
tq AS (SELECT 'top_quality', row_number() OVER (ORDER BY listing_quality_score DESC NULLS FIRST, id)::INTEGER,
              id, title, price_cents, category, listing_quality_score, NULL::VARCHAR, NULL::DOUBLE, NULL::BIGINT
       FROM a ORDER BY listing_quality_score DESC NULLS FIRST, id LIMIT 5),
n AS (SELECT seller_id, count(*) AS c FROM a GROUP BY seller_id),
ts AS (SELECT 'top_sellers', row_number() OVER (ORDER BY s.trust_score DESC NULLS FIRST, s.id)::INTEGER,
              NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::VARCHAR, NULL::INTEGER, s.username, s.trust_score, n.c
       FROM sellers s JOIN n ON n.seller_id = s.id ORDER BY s.trust_score DESC NULLS FIRST, s.id LIMIT 5)
SELECT * FROM nw UNION ALL SELECT * FROM tq UNION ALL SELECT * FROM ts
