-- Each lookup resolved by id (non-zero) or else by case-insensitive username pattern, lowest id winning.
WITH m AS (
  SELECT k.request_id,
         CASE WHEN k.seller_id IS NOT NULL AND k.seller_id <> 0
              THEN (SELECT min(s.id) FROM sellers s WHERE s.id = k.seller_id)
              WHEN coalesce(k.username, '') <> ''
              THEN (SELECT min(s.id) FROM sellers s WHERE lower(s.username) LIKE lower(k.username))
         END AS sid,
         CASE WHEN k.seller_id IS NOT NULL AND k.seller_id <> 0 THEN 'id' ELSE 'username' END AS how
  FROM lookups k
)
SELECT m.request_id, m.sid IS NOT NULL AS found, CASE WHEN m.sid IS NOT NULL THEN m.how END AS matched_by,
       m.sid AS seller_id, s.username
FROM m LEFT JOIN sellers s ON s.id = m.sid
