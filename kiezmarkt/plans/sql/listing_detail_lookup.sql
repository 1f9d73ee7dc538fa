-- Each requested listing id with its listing (any status) and its existing seller, else not found.
WITH d AS (
  SELECT l.*, s.username, s.trust_score, s.friendly_score, s.total_sales, s.total_purchases,
         s.avg_response_time_min, s.city AS seller_city
  FROM (SELECT DISTINCT ON (id) * FROM listings) l JOIN sellers s ON s.id = l.seller_id
)
SELECT i.request_id, i.listing_id, d.id IS NOT NULL AS found, d.title, d.description, d.category,
       d.subcategory, d.condition, d.status, d.city, d.price_cents::DOUBLE / 100 AS price_eur, d.tags,
       d.created_at, d.username, d.trust_score, d.friendly_score, d.total_sales, d.total_purchases,
       d.avg_response_time_min, d.seller_city
FROM ids i LEFT JOIN d ON d.id = i.listing_id
