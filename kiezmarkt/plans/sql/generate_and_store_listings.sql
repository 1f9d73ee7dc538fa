-- Generated listings for the drafts with new ids after the current maximum (by request id) and the batch time.
WITH gen AS (
WITH txt AS (
WITH d AS (
  SELECT request_id, nullif(brand, '') AS b, coalesce(nullif(subcategory, ''), nullif(title_hint, ''), nullif(category, '')) AS noun,
         CASE coalesce(nullif(condition, ''), 'gut') WHEN 'neu' THEN 'NEU' WHEN 'wie_neu' THEN 'Wie Neu'
              WHEN 'gut' THEN 'Gut erhalten' WHEN 'akzeptabel' THEN 'Mit Gebrauchsspuren' ELSE condition END AS label,
         coalesce(nullif(city, ''), 'Hannover-Mitte') AS c, coalesce(defects, []::VARCHAR[]) AS defects,
         nullif(description_extra, '') AS extra
  FROM drafts
)
SELECT request_id,
       concat_ws(' ', b, noun) || ' – ' || label || ' | ' || replace(c, 'Hannover-', '') AS title,
       concat_ws(chr(10), CASE WHEN b IS NOT NULL THEN 'Marke: ' || b END, 'Zustand: ' || label,
                 CASE WHEN len(defects) > 0 THEN 'Hinweis: ' || array_to_string(defects, ', ') END, extra,
                 'Standort: ' || c, 'Versand oder Abholung möglich.') AS description
FROM d
), tg AS (
WITH d AS (
  SELECT request_id, lower(nullif(brand, '')) AS b, lower(nullif(subcategory, '')) AS s, lower(nullif(category, '')) AS c,
         nullif(lower(replace(coalesce(nullif(city, ''), 'Hannover-Mitte'), 'Hannover-', '')), '') AS district,
         coalesce(nullif(condition, ''), 'gut') AS cond
  FROM drafts
), t AS (
  SELECT request_id, b,
         list_sort(list_distinct(list_filter(
           [b, s, c, district, cond, 'hannover', 'secondhand']
           || CASE WHEN b IN ('fjällräven', 'patagonia', 'vaude', 'deuter', 'ortlieb')
                   THEN ['europäisch', 'nachhaltig'] ELSE []::VARCHAR[] END,
           lambda x: x IS NOT NULL))) AS tags
  FROM d
)
SELECT request_id, tags,
       CASE WHEN b IS NULL THEN NULL
            ELSE b IN ('fjällräven', 'patagonia', 'vaude', 'deuter', 'ortlieb', 'ikea', 'bosch', 'siemens', 'wmf',
                       'braun', 'tefal', 'philips') END AS is_european_product,
       list_contains(tags, 'nachhaltig') OR list_contains(tags, 'europäisch') AS is_sustainable
FROM t
), sp AS (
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
)
SELECT dr.request_id, dr.seller_id, txt.title, txt.description, dr.category, nullif(dr.subcategory, '') AS subcategory,
       sp.suggested_price_cents AS price_cents, coalesce(nullif(dr.condition, ''), 'gut') AS condition,
       coalesce(nullif(dr.city, ''), 'Hannover-Mitte') AS city, 'Niedersachsen' AS region, 'active' AS status,
       1 AS images_count, 7 AS listing_quality_score, tg.is_european_product, tg.is_sustainable,
       true AS auto_generated, 0.75::DOUBLE AS auto_confidence, 'medium' AS original_photo_quality,
       nullif(dr.brand, '') AS detected_brand, coalesce(dr.defects, []::VARCHAR[]) AS detected_defects,
       sp.suggested_price_cents, tg.tags
FROM drafts dr JOIN txt USING (request_id) JOIN tg USING (request_id) JOIN sp USING (request_id)
)
SELECT request_id, (SELECT max(id) FROM listings) + row_number() OVER (ORDER BY request_id) AS id, seller_id, title,
       description, category, subcategory, condition, price_cents, suggested_price_cents, tags, is_european_product,
       is_sustainable, TIMESTAMP '2027-01-01 12:00:00' AS created_at
FROM gen
