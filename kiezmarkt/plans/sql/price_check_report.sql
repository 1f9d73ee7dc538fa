-- Per probe: statistics of comparable active listings (same category, subcategory fragment, condition) and the verdict.
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'),
p AS (SELECT *, coalesce((condition IS NULL OR condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel'))
                         AND (your_price_eur IS NULL OR your_price_eur >= 0), false) AS valid FROM probes),
s AS (
  SELECT p.request_id, count(a.id) AS comparables, avg(a.price_cents)::DOUBLE / 100 AS avg_eur,
         min(a.price_cents)::DOUBLE / 100 AS min_eur, max(a.price_cents)::DOUBLE / 100 AS max_eur,
         quantile_cont(a.price_cents, 0.5)::DOUBLE / 100 AS median_eur
  FROM p LEFT JOIN a ON p.valid AND a.category = p.category
       AND (coalesce(p.subcategory, '') = '' OR a.subcategory ILIKE '%' || p.subcategory || '%')
       AND (coalesce(p.condition, '') = '' OR a.condition = p.condition)
  GROUP BY p.request_id
), r AS (
  SELECT p.request_id, p.valid, s.comparables, s.avg_eur, s.min_eur, s.max_eur, s.median_eur,
         CASE WHEN p.valid AND s.avg_eur <> 0 THEN (p.your_price_eur - s.avg_eur) / s.avg_eur * 100 END AS deviation_pct
  FROM p JOIN s USING (request_id)
)
SELECT request_id, valid, comparables, avg_eur, min_eur, max_eur, median_eur, deviation_pct,
       CASE WHEN deviation_pct < -15 THEN 'bargain' WHEN deviation_pct < 5 THEN 'fair'
            WHEN deviation_pct < 20 THEN 'slightly_above' WHEN deviation_pct IS NOT NULL THEN 'well_above' END AS verdict
FROM r
