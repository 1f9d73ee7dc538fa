-- Active listings per stored city value with European and sustainable counts.
SELECT city, count(*) AS listings, count(*) FILTER (WHERE is_european_product) AS european,
       count(*) FILTER (WHERE is_sustainable) AS sustainable
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active' GROUP BY city
