-- Five best-scored active listings, unscored first.
SELECT row_number() OVER (ORDER BY listing_quality_score DESC NULLS FIRST, id)::INTEGER AS rank, id, title,
       price_cents, listing_quality_score, category
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active'
ORDER BY listing_quality_score DESC NULLS FIRST, id LIMIT 5
