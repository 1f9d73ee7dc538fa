-- Request rows their request model would reject, with the reason.
SELECT DISTINCT * FROM (
  SELECT 'probes' AS "table", request_id, 'missing_field' AS reason FROM probes WHERE category IS NULL
  UNION ALL SELECT 'probes', request_id, 'negative_price' FROM probes WHERE your_price_eur < 0
  UNION ALL SELECT 'probes', request_id, 'bad_condition' FROM probes
            WHERE condition IS NOT NULL AND condition NOT IN ('neu', 'wie_neu', 'gut', 'akzeptabel')
  UNION ALL SELECT 'descriptions', request_id, 'missing_field' FROM descriptions WHERE photo_description IS NULL
  UNION ALL SELECT 'drafts', request_id, 'missing_field' FROM drafts WHERE category IS NULL OR seller_id IS NULL
  UNION ALL SELECT 'messages', request_id, 'missing_field' FROM messages WHERE listing_id IS NULL OR buyer_message IS NULL
  UNION ALL SELECT 'lookups', request_id, 'no_key' FROM lookups WHERE seller_id IS NULL AND username IS NULL
)
