-- Each seller's ten newest active listings.
SELECT seller_id, rank, id, title, price_cents, condition, category FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY created_at DESC, id)::INTEGER AS rank
  FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active' AND seller_id IS NOT NULL
) WHERE rank <= 10
