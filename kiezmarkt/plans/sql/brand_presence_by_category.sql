-- Distinct active listings per category and brand found in title and description.
SELECT category, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'nike') THEN 'Nike' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'adidas') THEN 'Adidas' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'samsung') THEN 'Samsung' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'apple') THEN 'Apple' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sony') THEN 'Sony' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bosch') THEN 'Bosch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'siemens') THEN 'Siemens' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'philips') THEN 'Philips' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'braun') THEN 'Braun' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tefal') THEN 'Tefal' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wmf') THEN 'Wmf' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'playmobil') THEN 'Playmobil' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'patagonia') THEN 'Patagonia' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'north face') THEN 'North Face' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puma') THEN 'Puma' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'new balance') THEN 'New Balance' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaude') THEN 'Vaude' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'deuter') THEN 'Deuter' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ortlieb') THEN 'Ortlieb' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'canyon') THEN 'Canyon' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cube') THEN 'Cube' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'specialized') THEN 'Specialized' END AS brand, count(*) AS listings, (count(*) FILTER (WHERE is_european_product))::DOUBLE / count(*) AS european_share
FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE status = 'active' GROUP BY ALL
