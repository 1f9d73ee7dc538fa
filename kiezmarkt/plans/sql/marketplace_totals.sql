-- One row of totals over distinct active listings.
SELECT count(*) AS total, avg(price_cents)::DOUBLE AS avg_price_cents, count(DISTINCT seller_id) AS sellers,
       count(DISTINCT category) AS categories
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'
