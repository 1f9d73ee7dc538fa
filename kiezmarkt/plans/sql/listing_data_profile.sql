-- Per listing column: rows, distinct ids, nulls, empty values and values outside the documented sets.
SELECT 'id' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE id IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'seller_id' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE seller_id IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'title' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE title IS NULL) AS nulls, (count(*) FILTER (WHERE title = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'description' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE description IS NULL) AS nulls, (count(*) FILTER (WHERE description = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'category' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE category IS NULL) AS nulls, (count(*) FILTER (WHERE category = ''))::BIGINT AS empty, (count(*) FILTER (WHERE category NOT IN ('Elektronik', 'Kleidung', 'Möbel', 'Sport', 'Haushalt', 'Bücher', 'Kinder')))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'subcategory' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE subcategory IS NULL) AS nulls, (count(*) FILTER (WHERE subcategory = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'price_cents' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE price_cents IS NULL) AS nulls, (0)::BIGINT AS empty, (count(*) FILTER (WHERE price_cents < 0))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'condition' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE condition IS NULL) AS nulls, (count(*) FILTER (WHERE condition = ''))::BIGINT AS empty, (count(*) FILTER (WHERE condition NOT IN ('neu', 'wie_neu', 'gut', 'akzeptabel')))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'city' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE city IS NULL) AS nulls, (count(*) FILTER (WHERE city = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'region' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE region IS NULL) AS nulls, (count(*) FILTER (WHERE region = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'status' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE status IS NULL) AS nulls, (count(*) FILTER (WHERE status = ''))::BIGINT AS empty, (count(*) FILTER (WHERE status NOT IN ('active', 'sold', 'reserved', 'deleted')))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'images_count' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE images_count IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'listing_quality_score' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE listing_quality_score IS NULL) AS nulls, (0)::BIGINT AS empty, (count(*) FILTER (WHERE listing_quality_score < 0 OR listing_quality_score > 10))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'is_european_product' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE is_european_product IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'is_sustainable' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE is_sustainable IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'auto_generated' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE auto_generated IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'auto_confidence' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE auto_confidence IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'original_photo_quality' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE original_photo_quality IS NULL) AS nulls, (count(*) FILTER (WHERE original_photo_quality = ''))::BIGINT AS empty, (count(*) FILTER (WHERE original_photo_quality NOT IN ('low', 'medium', 'high')))::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'detected_brand' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE detected_brand IS NULL) AS nulls, (count(*) FILTER (WHERE detected_brand = ''))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'detected_defects' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE detected_defects IS NULL) AS nulls, (count(*) FILTER (WHERE len(detected_defects) = 0))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'suggested_price_cents' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE suggested_price_cents IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'tags' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE tags IS NULL) AS nulls, (count(*) FILTER (WHERE len(tags) = 0))::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
UNION ALL SELECT 'created_at' AS column_name, count(*) AS rows, (SELECT count(DISTINCT id) FROM listings) AS distinct_rows, count(*) FILTER (WHERE created_at IS NULL) AS nulls, (0)::BIGINT AS empty, (0)::BIGINT AS off_domain FROM listings
