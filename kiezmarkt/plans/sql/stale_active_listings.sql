-- Per seller: active listings with no buyer message, created before the newest listing's day minus 90 days.
WITH cut AS (SELECT (max(created_at)::DATE - INTERVAL 90 DAY)::TIMESTAMP AS c FROM listings),
a AS (SELECT DISTINCT ON (id) * FROM listings WHERE status = 'active' AND seller_id IS NOT NULL
      AND created_at < (SELECT c FROM cut))
SELECT a.seller_id, any_value(s.username) AS username, count(*) AS stale_listings, min(a.created_at) AS oldest_created_at
FROM a LEFT JOIN sellers s ON s.id = a.seller_id
WHERE a.id NOT IN (SELECT listing_id FROM messages WHERE listing_id IS NOT NULL)
GROUP BY a.seller_id
