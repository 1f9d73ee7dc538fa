-- Interpolated price percentiles and mean per (category, condition) over distinct active priced listings.
SELECT category, condition, count(*) AS listings,
       quantile_cont(price_cents, 0.1)::DOUBLE AS p10, quantile_cont(price_cents, 0.25)::DOUBLE AS p25,
       quantile_cont(price_cents, 0.5)::DOUBLE AS p50, quantile_cont(price_cents, 0.75)::DOUBLE AS p75,
       quantile_cont(price_cents, 0.9)::DOUBLE AS p90, avg(price_cents)::DOUBLE AS mean
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active' AND price_cents IS NOT NULL
GROUP BY category, condition
