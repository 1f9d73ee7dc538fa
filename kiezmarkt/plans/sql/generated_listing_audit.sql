-- Text-rule findings of the listings the drafts would produce, per draft.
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
), g AS (
  SELECT dr.request_id, txt.title, txt.description, nullif(dr.brand, '') AS detected_brand,
         coalesce(nullif(dr.condition, ''), 'gut') AS condition, tg.tags, 1 AS images_count
  FROM drafts dr JOIN txt USING (request_id) JOIN tg USING (request_id)
), f AS (
  SELECT request_id,
         length(coalesce(title, '')) < 15 AS r1,
         coalesce(detected_brand IS NOT NULL AND NOT contains(lower(coalesce(title, '')), lower(detected_brand)), false) AS r2,
         coalesce(condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel')
                  AND NOT contains(lower(coalesce(title, '')), condition)
                  AND NOT contains(lower(coalesce(title, '')),
                                   CASE condition WHEN 'neu' THEN 'neu' WHEN 'wie_neu' THEN 'wie neu'
                                                  WHEN 'gut' THEN 'gut erhalten' ELSE 'gebraucht' END), false) AS r3,
         length(coalesce(description, '')) < 50 AS r4,
         NOT contains(lower(coalesce(description, '')), 'versand')
           AND NOT contains(lower(coalesce(description, '')), 'abholung') AS r5,
         len(coalesce(tags, []::VARCHAR[])) < 3 AS r8,
         coalesce(images_count < 3, false) AS r9
  FROM g
)
SELECT request_id, ord, rule, boost FROM (
  SELECT request_id, 1 AS ord, 'title_short' AS rule, 1.0::DOUBLE AS boost, r1 AS hit FROM f
  UNION ALL SELECT request_id, 2, 'brand_missing', 1.0, r2 FROM f
  UNION ALL SELECT request_id, 3, 'condition_missing', 0.5, r3 FROM f
  UNION ALL SELECT request_id, 4, 'description_short', 1.0, r4 FROM f
  UNION ALL SELECT request_id, 5, 'delivery_missing', 0.5, r5 FROM f
  UNION ALL SELECT request_id, 8, 'few_tags', 0.5, r8 FROM f
  UNION ALL SELECT request_id, 9, 'few_images', 1.0, r9 FROM f
) WHERE hit
