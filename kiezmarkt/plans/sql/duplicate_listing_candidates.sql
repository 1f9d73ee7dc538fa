-- All pairs of one seller's listings with alike titles and prices.
WITH t AS (
  SELECT DISTINCT ON (id) id, seller_id, price_cents, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title FROM listings
  WHERE seller_id IS NOT NULL AND price_cents IS NOT NULL
), p AS (
  SELECT *, CASE WHEN length(title) < 3 THEN [title]
                 ELSE list_distinct([substr(title, i, 3) FOR i IN range(1, length(title) - 1)]) END AS pieces
  FROM t WHERE title <> ''
), m AS (
  SELECT a.id, a.seller_id, b.id AS other, len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS both_sizes
  FROM p a JOIN p b ON a.seller_id = b.seller_id AND a.id <> b.id
   AND abs(a.price_cents - b.price_cents) * 20 <= greatest(a.price_cents, b.price_cents)
), s AS (
  SELECT id, seller_id, other, shared / (both_sizes - shared) AS similarity FROM m WHERE 10 * shared >= 7 * (both_sizes - shared)
)
SELECT id, seller_id, count(*) AS matches, first(other ORDER BY similarity DESC, other) AS best_match_id, max(similarity) AS similarity
FROM s GROUP BY ALL
