WITH m AS (SELECT DISTINCT request_id, listing_id, sent_at, buyer_id
           FROM messages JOIN message_senders USING (request_id) WHERE buyer_id IS NOT NULL),
spans AS (SELECT a.buyer_id, a.sent_at, count(DISTINCT b.listing_id) AS n
          FROM m a JOIN m b ON b.buyer_id = a.buyer_id AND b.sent_at >= a.sent_at AND b.sent_at < a.sent_at + INTERVAL 24 HOURS
          GROUP BY ALL),
peaks AS (SELECT buyer_id, max(n) AS peak_listings FROM spans GROUP BY ALL)
SELECT buyer_id, (SELECT count(*) FROM m WHERE m.buyer_id = peaks.buyer_id) AS messages, peak_listings, min(sent_at) AS peak_from
FROM peaks JOIN spans USING (buyer_id) WHERE n = peak_listings GROUP BY ALL
