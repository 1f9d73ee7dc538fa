-- For each message about a listing that is gone, all active listings of its kind ranked by their distance in price.
WITH l AS (SELECT DISTINCT ON (id) * FROM listings),
m AS (SELECT DISTINCT request_id, listing_id FROM messages),
offered AS (SELECT * FROM l WHERE status = 'active' AND seller_id IN (SELECT id FROM sellers)),
gone AS (SELECT m.request_id, l.* FROM m JOIN l ON l.id = m.listing_id WHERE l.id NOT IN (SELECT id FROM offered)),
r AS (
  SELECT g.request_id, g.id AS listing_id, o.id AS alternative_id, o.price_cents,
         row_number() OVER (PARTITION BY g.request_id ORDER BY abs(o.price_cents - g.price_cents), o.id) AS rank
  FROM gone g JOIN offered o ON o.category = g.category AND o.subcategory = g.subcategory
  WHERE o.price_cents IS NOT NULL AND g.price_cents IS NOT NULL
)
SELECT request_id, rank::INTEGER AS rank, listing_id, alternative_id, price_cents FROM r WHERE rank <= 5
