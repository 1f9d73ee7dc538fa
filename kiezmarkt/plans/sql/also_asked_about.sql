WITH asked AS (SELECT DISTINCT listing_id, buyer_id FROM messages JOIN message_senders USING (request_id) WHERE buyer_id IS NOT NULL),
available AS (SELECT DISTINCT id FROM listings WHERE status = 'active' AND seller_id IN (SELECT id FROM sellers)),
shared AS (SELECT a.listing_id, b.listing_id AS recommended_id, count(*) AS buyers
           FROM asked a JOIN asked b ON a.buyer_id = b.buyer_id AND a.listing_id <> b.listing_id
           WHERE b.listing_id IN (SELECT id FROM available) GROUP BY ALL HAVING count(*) >= 2)
SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY buyers DESC, recommended_id) AS INTEGER) AS rank,
       recommended_id, buyers
FROM shared QUALIFY rank <= 5
