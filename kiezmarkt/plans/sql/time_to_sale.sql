WITH priced AS (SELECT DISTINCT id, category, price_cents, created_at FROM listings WHERE price_cents IS NOT NULL),
last AS (
  SELECT c.listing_id, c.new_status, c.changed_at
  FROM status_changes c JOIN priced p ON p.id = c.listing_id
  WHERE c.new_status IS NOT NULL AND c.changed_at >= p.created_at
  QUALIFY row_number() OVER (PARTITION BY c.listing_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1),
timed AS (
  SELECT category, CASE WHEN price_cents >= 20000 THEN 200 WHEN price_cents >= 5000 THEN 50
                        WHEN price_cents >= 1000 THEN 10 ELSE 0 END AS band_from_eur,
         CASE WHEN new_status = 'sold' THEN date_diff('microsecond', created_at, changed_at) / 86400e6 END AS days
  FROM priced LEFT JOIN last ON listing_id = id)
SELECT category, band_from_eur, count(*) AS listings, count(days) AS sold, avg(days) AS mean_days,
       median(days) AS median_days
FROM timed GROUP BY ALL
