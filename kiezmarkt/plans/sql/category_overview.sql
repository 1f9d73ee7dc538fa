-- Per category: active count, mean price, distinct subcategories and the 'name (count)' digest.
WITH a AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'),
g AS (SELECT category, coalesce(subcategory, '(none)') AS name, count(*) AS n FROM a GROUP BY category, subcategory)
SELECT c.category, c.listings, c.avg_price_cents, c.subcategories, d.digest
FROM (SELECT category, count(*) AS listings, avg(price_cents)::DOUBLE AS avg_price_cents,
             count(DISTINCT subcategory) AS subcategories FROM a GROUP BY category) c
JOIN (SELECT category, string_agg(name || ' (' || n || ')', ', ' ORDER BY n DESC, name COLLATE "binary") AS digest
      FROM g GROUP BY category) d ON c.category IS NOT DISTINCT FROM d.category
