-- Per month of creation and category: distinct listings, priced ones, mean and median price.
SELECT date_trunc('month', created_at)::DATE AS month, category, count(*) AS listings,
       count(price_cents) AS priced, avg(price_cents)::DOUBLE AS mean_price_cents,
       quantile_cont(price_cents, 0.5)::DOUBLE AS median_price_cents
FROM (SELECT DISTINCT ON (id) * FROM listings) GROUP BY ALL
