-- Sorted distinct tag set and the European and sustainable flags of each draft.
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
