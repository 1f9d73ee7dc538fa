-- Per seller: active listings, median and total price, categories and share priced over market.
WITH d AS (SELECT DISTINCT ON (id) * FROM listings),
a AS (SELECT * FROM d WHERE status = 'active'),
pp AS (
  SELECT x.id, count(y.id) AS peers, quantile_cont(y.price_cents, 0.5)::DOUBLE AS med, any_value(x.price_cents) AS price
  FROM a x LEFT JOIN a y ON y.category = x.category AND y.id <> x.id
  GROUP BY x.id
), ov AS (
  SELECT id, peers >= 3 AND med IS NOT NULL AND price IS NOT NULL
             AND CASE WHEN med <= 0 THEN 0.0 ELSE (price - med) / med * 100 END > 30 AS over
  FROM pp
)
SELECT a.seller_id, any_value(s.username) AS username, count(*) AS active_listings,
       quantile_cont(a.price_cents, 0.5)::DOUBLE AS median_price_cents, sum(a.price_cents)::BIGINT AS total_price_cents,
       count(DISTINCT a.category) AS categories, (count(*) FILTER (WHERE ov.over))::DOUBLE / count(*) AS over_share
FROM a JOIN ov USING (id) LEFT JOIN sellers s ON s.id = a.seller_id
WHERE a.seller_id IS NOT NULL
GROUP BY a.seller_id
