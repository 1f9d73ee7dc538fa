-- Each lookup's seller profile with the ids of the seller's ten newest active listings.
WITH m AS (
  SELECT k.request_id,
         CASE WHEN k.seller_id IS NOT NULL AND k.seller_id <> 0
              THEN (SELECT min(s.id) FROM sellers s WHERE s.id = k.seller_id)
              WHEN coalesce(k.username, '') <> ''
              THEN (SELECT min(s.id) FROM sellers s WHERE lower(s.username) LIKE lower(k.username))
         END AS sid
  FROM lookups k
), a AS (
  SELECT seller_id, id, row_number() OVER (PARTITION BY seller_id ORDER BY created_at DESC, id) AS r
  FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'
), agg AS (
  SELECT seller_id, list(id ORDER BY r) FILTER (WHERE r <= 10) AS recent, count(*) AS n FROM a GROUP BY seller_id
)
SELECT m.request_id, m.sid IS NOT NULL AS found, m.sid AS seller_id, s.username, s.trust_score,
       s.friendly_score, s.total_sales, s.total_purchases, s.avg_response_time_min, s.city, s.created_at,
       CASE WHEN m.sid IS NOT NULL THEN coalesce(agg.recent, []::BIGINT[]) END AS recent_listing_ids,
       CASE WHEN m.sid IS NOT NULL THEN coalesce(agg.n, 0) END AS active_listings
FROM m LEFT JOIN sellers s ON s.id = m.sid LEFT JOIN agg ON agg.seller_id = m.sid
