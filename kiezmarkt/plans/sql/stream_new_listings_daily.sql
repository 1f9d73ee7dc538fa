-- Distinct listings per calendar day of created_at and category, with the active ones.
SELECT created_at::DATE AS day, category, count(*) AS new_listings, count(*) FILTER (WHERE status = 'active') AS active
FROM (SELECT DISTINCT ON (id) * FROM listings) GROUP BY ALL
