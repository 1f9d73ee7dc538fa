-- Every page (20 rows each) of active listings mentioning 'rucksack' from 5 EUR up, cheapest first.
WITH c AS (
  SELECT l.* FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
  WHERE l.status = 'active' AND (l.title ILIKE '%rucksack%' OR l.description ILIKE '%rucksack%')
    AND l.price_cents >= 500
), p AS (
  SELECT *, row_number() OVER (ORDER BY price_cents ASC NULLS LAST, id) AS position FROM c
)
SELECT ((position - 1) // 20 + 1)::INTEGER AS page, position, id, price_cents::DOUBLE / 100 AS price_eur,
       created_at, listing_quality_score
FROM p
