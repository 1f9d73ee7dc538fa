-- Listings that get a fix: new title, tags and truncated potential score.
WITH d AS (SELECT DISTINCT ON (id) * FROM listings),
a AS (SELECT id, category, price_cents FROM d WHERE status = 'active' AND category IS NOT NULL),
p AS (
  SELECT d.id, count(a.id) AS peers, quantile_cont(a.price_cents, 0.5)::DOUBLE AS med, any_value(d.price_cents) AS price
  FROM d LEFT JOIN a ON a.category = d.category AND a.id <> d.id GROUP BY d.id
), pos AS (
  SELECT id, CASE WHEN peers >= 3 AND med IS NOT NULL AND price IS NOT NULL
                  THEN CASE WHEN med <= 0 THEN 0.0 ELSE (price - med) / med * 100 END END AS dev
  FROM p
), f AS (
  SELECT d.*, pos.dev,
         length(coalesce(title, '')) < 15 AS r1,
         coalesce(nullif(detected_brand, '') IS NOT NULL
                  AND NOT contains(lower(coalesce(title, '')), lower(detected_brand)), false) AS r2,
         coalesce(condition IN ('neu', 'wie_neu', 'gut', 'akzeptabel')
                  AND NOT contains(lower(coalesce(title, '')), condition)
                  AND NOT contains(lower(coalesce(title, '')),
                                   CASE condition WHEN 'neu' THEN 'neu' WHEN 'wie_neu' THEN 'wie neu'
                                                  WHEN 'gut' THEN 'gut erhalten' ELSE 'gebraucht' END), false) AS r3,
         length(coalesce(description, '')) < 50 AS r4,
         NOT contains(lower(coalesce(description, '')), 'versand')
           AND NOT contains(lower(coalesce(description, '')), 'abholung') AS r5,
         coalesce(pos.dev > 30, false) AS r6, coalesce(pos.dev < -30, false) AS r7,
         len(coalesce(tags, []::VARCHAR[])) < 3 AS r8,
         coalesce(images_count < 3, false) AS r9
  FROM d JOIN sellers s ON s.id = d.seller_id JOIN pos ON pos.id = d.id
), g AS (
  SELECT *, (r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT + r8::INT + r9::INT)::BIGINT AS findings,
         coalesce(nullif(listing_quality_score, 0), 5)::INTEGER AS current_score,
         (r1::INT * 1.0 + r2::INT * 1.0 + r3::INT * 0.5 + r4::INT * 1.0 + r5::INT * 0.5 + r8::INT * 0.5
          + r9::INT * 1.0)::DOUBLE AS boosts
  FROM f
)
SELECT id, title, tags, listing_quality_score FROM (
  SELECT id, coalesce(CASE WHEN r2 THEN detected_brand || ' ' || coalesce(title, '') END, title) AS title,
         coalesce(CASE WHEN r8 THEN list_sort(list_distinct(coalesce(tags, []::VARCHAR[]) || ['hannover', 'secondhand']
                     || list_filter([lower(nullif(category, '')), lower(nullif(detected_brand, '')),
                                     lower(nullif(subcategory, ''))], lambda x: x IS NOT NULL))) END, tags) AS tags,
         trunc(least(10.0, current_score + boosts))::INTEGER AS listing_quality_score, r2 OR r8 AS fixed
  FROM g
) WHERE fixed
