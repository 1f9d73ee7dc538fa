-- The twenty listings with the most distinct messages.
WITH m AS (SELECT DISTINCT ON (request_id) * FROM messages),
g AS (SELECT listing_id, count(*) AS messages, count(DISTINCT sent_at::DATE) AS active_days FROM m GROUP BY listing_id),
t AS (SELECT *, row_number() OVER (ORDER BY messages DESC, listing_id)::INTEGER AS rank FROM g)
SELECT t.rank, t.listing_id, t.messages, t.active_days, l.status
FROM t LEFT JOIN (SELECT DISTINCT ON (id) * FROM listings) l ON l.id = t.listing_id
WHERE t.rank <= 20
