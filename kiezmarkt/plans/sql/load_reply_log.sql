-- Every reply-log row with the smallest id of an identical earlier reply (same listing, message, reply, type, confidence).
SELECT id, listing_id, buyer_message, reply, reply_type, confidence, created_at,
       CASE WHEN first_id < id THEN first_id END AS dup_of
FROM (SELECT *, min(id) OVER (PARTITION BY listing_id, buyer_message, reply, reply_type, confidence) AS first_id
      FROM reply_log WHERE id IS NOT NULL)
