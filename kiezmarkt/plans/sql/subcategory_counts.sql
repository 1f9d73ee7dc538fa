-- Distinct active listings per (category, subcategory) as stored.
SELECT category, subcategory, count(*) AS listings
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'
GROUP BY ALL
