-- Each distinct message with its active listing and existing seller, or found = false.
WITH m AS (SELECT DISTINCT ON (request_id) * FROM messages),
c AS (SELECT l.*, s.username AS seller_name FROM (SELECT DISTINCT ON (id) * FROM listings) l
      JOIN sellers s ON s.id = l.seller_id WHERE l.status = 'active')
SELECT m.request_id, m.listing_id, m.buyer_message, m.seller_style, m.min_price_eur, c.id IS NOT NULL AS found,
       c.title, c.price_cents, c.condition, c.city, c.description, c.category, c.detected_brand, c.tags, c.seller_name
FROM m LEFT JOIN c ON c.id = m.listing_id
