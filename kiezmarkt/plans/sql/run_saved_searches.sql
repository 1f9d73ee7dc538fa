-- Every saved search compared with every active listing: its total and its twenty newest matches with a seller.
WITH l AS (SELECT DISTINCT ON (id) * FROM listings WHERE status = 'active'),
p AS (
  SELECT *, (condition IS NULL OR condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel'))
         AND (your_price_eur IS NULL OR (isfinite(your_price_eur) AND your_price_eur >= 0)) AS valid
  FROM probes
), m AS (
  SELECT p.request_id, l.id, l.created_at, l.seller_id IN (SELECT id FROM sellers) AS owned
  FROM p JOIN l ON p.valid
   AND (coalesce(p.subcategory, '') = '' OR l.title ILIKE '%' || p.subcategory || '%' OR l.description ILIKE '%' || p.subcategory || '%')
   AND (coalesce(p.category, '') = '' OR l.category = p.category)
   AND (p.condition IS NULL OR l.condition = p.condition)
   AND (p.your_price_eur IS NULL OR l.price_cents <= trunc(p.your_price_eur * 100))
)
SELECT p.request_id, p.valid, count(m.id) AS total,
       coalesce(list(m.id ORDER BY m.created_at DESC, m.id) FILTER (m.owned), [])[1:20] AS listing_ids
FROM p LEFT JOIN m USING (request_id) GROUP BY ALL
