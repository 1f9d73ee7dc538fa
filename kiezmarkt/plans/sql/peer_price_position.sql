-- Every distinct listing against the median of the other distinct active listings of its category (brute force).
WITH d AS (SELECT DISTINCT ON (id) * FROM listings),
a AS (SELECT id, category, price_cents FROM d WHERE status = 'active' AND category IS NOT NULL),
s AS (
  SELECT d.id, d.category, d.price_cents, count(a.id) AS peers, quantile_cont(a.price_cents, 0.5)::DOUBLE AS median_cents
  FROM d LEFT JOIN a ON a.category = d.category AND a.id <> d.id
  GROUP BY d.id, d.category, d.price_cents
), v AS (
  SELECT *, CASE WHEN peers >= 3 AND median_cents IS NOT NULL AND price_cents IS NOT NULL
                 THEN CASE WHEN median_cents <= 0 THEN 0.0 ELSE (price_cents - median_cents) / median_cents * 100 END
            END AS deviation_pct
  FROM s
)
SELECT id, category, price_cents, peers, median_cents, deviation_pct,
       CASE WHEN deviation_pct > 30 THEN 'over' WHEN deviation_pct < -30 THEN 'under'
            WHEN deviation_pct IS NOT NULL THEN 'in_range' END AS position
FROM v
