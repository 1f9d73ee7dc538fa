-- Every username searched in vain compared with every seller's.
SELECT k.request_id, s.id AS seller_id, k.username AS searched, s.username
FROM lookups k JOIN sellers s ON levenshtein(lower(k.username), lower(s.username)) = 1
WHERE coalesce(k.seller_id, 0) = 0 AND k.username <> ''
  AND NOT EXISTS (SELECT 1 FROM sellers t WHERE lower(t.username) LIKE lower(k.username))
