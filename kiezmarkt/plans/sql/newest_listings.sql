-- Five newest active listings whose seller exists.
SELECT row_number() OVER (ORDER BY l.created_at DESC, l.id)::INTEGER AS rank, l.id, l.title, l.price_cents,
       l.category, l.condition, l.listing_quality_score, s.username
FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
WHERE l.status = 'active'
ORDER BY l.created_at DESC, l.id LIMIT 5
