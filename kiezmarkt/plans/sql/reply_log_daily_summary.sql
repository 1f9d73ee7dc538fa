-- Replies per calendar day and reply type, retried duplicates left out.
WITH r AS (
  SELECT *, min(id) OVER (PARTITION BY listing_id, buyer_message, reply, reply_type, confidence) AS first_id
  FROM reply_log WHERE id IS NOT NULL
)
SELECT created_at::DATE AS day, reply_type, count(*) AS replies, count(DISTINCT listing_id) AS listings,
       avg(confidence) AS mean_confidence
FROM r WHERE first_id >= id GROUP BY ALL
