-- For each active listing, the saved searches that find it, now and if it cost a tenth less.
WITH l AS (SELECT DISTINCT ON (id) * FROM listings WHERE status = 'active'),
p AS (
  SELECT *, trunc(your_price_eur * 100) AS cents FROM probes
  WHERE (condition IS NULL OR condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel'))
    AND (your_price_eur IS NULL OR (isfinite(your_price_eur) AND your_price_eur >= 0))
)
SELECT l.id, l.seller_id, count(*) FILTER (p.request_id IS NOT NULL AND (p.cents IS NULL OR l.price_cents <= p.cents)) AS searches,
       count(*) FILTER (p.request_id IS NOT NULL AND (p.cents IS NULL OR floor(l.price_cents * 90 / 100) <= p.cents)) AS searches_after_cut
FROM l LEFT JOIN p
  ON (coalesce(p.subcategory, '') = '' OR l.title ILIKE '%' || p.subcategory || '%' OR l.description ILIKE '%' || p.subcategory || '%')
 AND (coalesce(p.category, '') = '' OR l.category = p.category)
 AND (p.condition IS NULL OR l.condition = p.condition)
GROUP BY ALL
