-- Page envelope of the same search: total before the seller join, page size 5 at offset 0.
WITH f AS (
  SELECT * FROM (SELECT DISTINCT ON (id) * FROM listings)
  WHERE status = 'active' AND category = 'Elektronik' AND price_cents <= 1000
), t AS (
  SELECT (SELECT count(*) FROM f) AS total,
         least(5, greatest(0, (SELECT count(*) FROM f JOIN sellers s ON s.id = f.seller_id) - 0)) AS count,
         0::BIGINT AS "offset"
)
SELECT total, count, "offset", total > "offset" + count AS has_more,
       CASE WHEN total > "offset" + count THEN "offset" + count END AS next_offset
FROM t
