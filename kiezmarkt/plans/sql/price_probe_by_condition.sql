-- Every valid probe priced once per condition code.
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'),
p AS (SELECT * FROM probes WHERE coalesce((condition IS NULL OR condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel'))
                                          AND (your_price_eur IS NULL OR your_price_eur >= 0), false)),
pc AS (SELECT p.request_id, p.category, p.subcategory, c.cond
       FROM p CROSS JOIN (VALUES ('neu'), ('wie_neu'), ('gut'), ('akzeptabel')) c(cond))
SELECT pc.request_id, pc.cond AS condition, count(a.id) AS comparables, avg(a.price_cents)::DOUBLE / 100 AS avg_eur,
       quantile_cont(a.price_cents, 0.5)::DOUBLE / 100 AS median_eur
FROM pc LEFT JOIN a ON a.category = pc.category AND a.condition = pc.cond
     AND (coalesce(pc.subcategory, '') = '' OR a.subcategory ILIKE '%' || pc.subcategory || '%')
GROUP BY pc.request_id, pc.cond
