-- First known brand in each photo description, title-cased.
SELECT request_id, CASE WHEN contains(lower(coalesce(photo_description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(photo_description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(photo_description, '')), 'nike') THEN 'Nike' WHEN contains(lower(coalesce(photo_description, '')), 'adidas') THEN 'Adidas' WHEN contains(lower(coalesce(photo_description, '')), 'samsung') THEN 'Samsung' WHEN contains(lower(coalesce(photo_description, '')), 'apple') THEN 'Apple' WHEN contains(lower(coalesce(photo_description, '')), 'sony') THEN 'Sony' WHEN contains(lower(coalesce(photo_description, '')), 'bosch') THEN 'Bosch' WHEN contains(lower(coalesce(photo_description, '')), 'siemens') THEN 'Siemens' WHEN contains(lower(coalesce(photo_description, '')), 'philips') THEN 'Philips' WHEN contains(lower(coalesce(photo_description, '')), 'braun') THEN 'Braun' WHEN contains(lower(coalesce(photo_description, '')), 'tefal') THEN 'Tefal' WHEN contains(lower(coalesce(photo_description, '')), 'wmf') THEN 'Wmf' WHEN contains(lower(coalesce(photo_description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(photo_description, '')), 'playmobil') THEN 'Playmobil' WHEN contains(lower(coalesce(photo_description, '')), 'patagonia') THEN 'Patagonia' WHEN contains(lower(coalesce(photo_description, '')), 'north face') THEN 'North Face' WHEN contains(lower(coalesce(photo_description, '')), 'puma') THEN 'Puma' WHEN contains(lower(coalesce(photo_description, '')), 'new balance') THEN 'New Balance' WHEN contains(lower(coalesce(photo_description, '')), 'vaude') THEN 'Vaude' WHEN contains(lower(coalesce(photo_description, '')), 'deuter') THEN 'Deuter' WHEN contains(lower(coalesce(photo_description, '')), 'ortlieb') THEN 'Ortlieb' WHEN contains(lower(coalesce(photo_description, '')), 'canyon') THEN 'Canyon' WHEN contains(lower(coalesce(photo_description, '')), 'cube') THEN 'Cube' WHEN contains(lower(coalesce(photo_description, '')), 'specialized') THEN 'Specialized' END AS brand FROM descriptions
