-- Per seller: replies about their listings (retries once), listings with replies, mean confidence, price share.
WITH r AS (
  SELECT listing_id, reply_type, confidence FROM (
    SELECT *, min(id) OVER (PARTITION BY listing_id, buyer_message, reply, reply_type, confidence) AS first_id
    FROM reply_log) WHERE id = first_id
), l AS (SELECT DISTINCT ON (id) id, seller_id FROM listings)
SELECT l.seller_id, any_value(s.username) AS username, count(*) AS replies,
       count(DISTINCT r.listing_id) AS listings_with_replies, avg(r.confidence) AS mean_confidence,
       (count(*) FILTER (WHERE r.reply_type = 'price_negotiation'))::DOUBLE / count(*) AS price_negotiation_share
FROM r JOIN l ON l.id = r.listing_id LEFT JOIN sellers s ON s.id = l.seller_id
WHERE l.seller_id IS NOT NULL
GROUP BY l.seller_id
