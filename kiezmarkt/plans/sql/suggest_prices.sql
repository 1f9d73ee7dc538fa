-- Per draft: median of comparable active listings times the condition factor, else 1500 cents.
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'),
s AS (
  SELECT d.request_id, any_value(d.condition) AS condition, count(a.id) AS comparables,
         quantile_cont(a.price_cents, 0.5)::DOUBLE AS median_cents
  FROM drafts d LEFT JOIN a ON a.category = d.category
       AND (coalesce(d.subcategory, '') = '' OR a.subcategory ILIKE '%' || d.subcategory || '%')
  GROUP BY d.request_id
), f AS (
  SELECT *, CASE WHEN median_cents IS NULL THEN NULL
                 WHEN condition = 'neu' THEN 1.15::DOUBLE WHEN condition = 'wie_neu' THEN 1.0::DOUBLE
                 WHEN condition = 'akzeptabel' THEN 0.65::DOUBLE ELSE 0.85::DOUBLE END AS factor
  FROM s
)
SELECT request_id, comparables, median_cents, factor,
       CASE WHEN median_cents IS NULL THEN 1500 ELSE trunc(median_cents * factor)::BIGINT END AS suggested_price_cents
FROM f
