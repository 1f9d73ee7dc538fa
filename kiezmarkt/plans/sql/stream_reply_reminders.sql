SELECT DISTINCT m.request_id, m.listing_id, l.seller_id, m.sent_at + INTERVAL 24 HOURS AS due_at
FROM messages m JOIN listings l ON l.id = m.listing_id AND l.status = 'active'
WHERE l.seller_id IN (SELECT id FROM sellers)
  AND NOT EXISTS (SELECT 1 FROM reply_log r WHERE r.listing_id = m.listing_id AND r.buyer_message = coalesce(m.buyer_message, '')
                  AND r.created_at BETWEEN m.sent_at AND m.sent_at + INTERVAL 24 HOURS)
