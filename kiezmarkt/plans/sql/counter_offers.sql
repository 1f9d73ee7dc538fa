-- Counter-offer decision for every message that reaches an active listing with a seller.
WITH m AS (SELECT DISTINCT ON (request_id) * FROM messages),
c AS (SELECT l.* FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
      WHERE l.status = 'active'),
x AS (SELECT m.request_id, c.price_cents::DOUBLE / 100 AS price_eur, m.min_price_eur FROM m JOIN c ON c.id = m.listing_id),
y AS (SELECT *, coalesce(min_price_eur IS NOT NULL AND min_price_eur <> 0 AND price_eur IS NOT NULL
                         AND price_eur > min_price_eur, false) AS negotiable FROM x)
SELECT request_id, price_eur, min_price_eur, negotiable,
       CASE WHEN negotiable THEN greatest(price_eur * 0.9, min_price_eur) END AS offer_eur
FROM y
