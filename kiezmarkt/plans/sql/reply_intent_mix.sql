-- Messages that reach an active listing with a seller, per listing category and reply type.
WITH m AS (SELECT DISTINCT ON (request_id) * FROM messages),
c AS (SELECT l.* FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
      WHERE l.status = 'active'),
x AS (SELECT c.category, CASE WHEN (contains(lower(coalesce(buyer_message, '')), 'preis') OR contains(lower(coalesce(buyer_message, '')), 'verhandel') OR contains(lower(coalesce(buyer_message, '')), 'rabatt') OR contains(lower(coalesce(buyer_message, '')), 'weniger') OR contains(lower(coalesce(buyer_message, '')), 'günstiger') OR contains(lower(coalesce(buyer_message, '')), 'letzte preis') OR contains(lower(coalesce(buyer_message, '')), 'vhb') OR contains(lower(coalesce(buyer_message, '')), 'was letzte')) THEN 'price_negotiation' WHEN (contains(lower(coalesce(buyer_message, '')), 'verfügbar') OR contains(lower(coalesce(buyer_message, '')), 'noch da') OR contains(lower(coalesce(buyer_message, '')), 'noch haben') OR contains(lower(coalesce(buyer_message, '')), 'reserv')) THEN 'availability' WHEN (contains(lower(coalesce(buyer_message, '')), 'versand') OR contains(lower(coalesce(buyer_message, '')), 'liefern') OR contains(lower(coalesce(buyer_message, '')), 'schicken') OR contains(lower(coalesce(buyer_message, '')), 'post') OR contains(lower(coalesce(buyer_message, '')), 'dhl')) THEN 'shipping' WHEN (contains(lower(coalesce(buyer_message, '')), 'zustand') OR contains(lower(coalesce(buyer_message, '')), 'mangel') OR contains(lower(coalesce(buyer_message, '')), 'defekt') OR contains(lower(coalesce(buyer_message, '')), 'kratzer') OR contains(lower(coalesce(buyer_message, '')), 'kaputt') OR contains(lower(coalesce(buyer_message, '')), 'funktioniert')) THEN 'condition_inquiry' WHEN (contains(lower(coalesce(buyer_message, '')), 'maße') OR contains(lower(coalesce(buyer_message, '')), 'größe') OR contains(lower(coalesce(buyer_message, '')), 'dimension') OR contains(lower(coalesce(buyer_message, '')), 'gewicht') OR contains(lower(coalesce(buyer_message, '')), 'farbe')) THEN 'details' ELSE 'custom' END AS reply_type, c.price_cents::DOUBLE / 100 AS price_eur, m.min_price_eur
      FROM m JOIN c ON c.id = m.listing_id),
y AS (SELECT *, reply_type = 'price_negotiation' AND coalesce(min_price_eur IS NOT NULL AND min_price_eur <> 0
             AND price_eur IS NOT NULL AND price_eur > min_price_eur, false) AS negotiable FROM x)
SELECT category, reply_type, count(*) AS messages, count(*) FILTER (WHERE negotiable) AS negotiable,
       avg(CASE reply_type WHEN 'price_negotiation' THEN CASE WHEN negotiable THEN 0.85 ELSE 0.80 END
                           WHEN 'availability' THEN 0.90 WHEN 'shipping' THEN 0.80 WHEN 'condition_inquiry' THEN 0.80
                           WHEN 'details' THEN 0.65 ELSE 0.55 END::DOUBLE) AS mean_confidence
FROM y GROUP BY ALL
