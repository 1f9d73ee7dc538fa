-- Stored brand and defects of auto-generated listings against a fresh rule run on title and description.
WITH x AS (SELECT id, detected_brand, coalesce(detected_defects, []::VARCHAR[]) AS stored, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'nike') THEN 'Nike' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'adidas') THEN 'Adidas' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'samsung') THEN 'Samsung' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'apple') THEN 'Apple' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sony') THEN 'Sony' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bosch') THEN 'Bosch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'siemens') THEN 'Siemens' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'philips') THEN 'Philips' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'braun') THEN 'Braun' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tefal') THEN 'Tefal' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wmf') THEN 'Wmf' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'playmobil') THEN 'Playmobil' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'patagonia') THEN 'Patagonia' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'north face') THEN 'North Face' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puma') THEN 'Puma' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'new balance') THEN 'New Balance' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaude') THEN 'Vaude' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'deuter') THEN 'Deuter' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ortlieb') THEN 'Ortlieb' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'canyon') THEN 'Canyon' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cube') THEN 'Cube' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'specialized') THEN 'Specialized' END AS rb, list_filter([CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kratzer') THEN 'Kratzer sichtbar' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'riss') THEN 'Riss/Beschädigung' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fleck') THEN 'Flecken vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'abnutzung') THEN 'Abnutzungsspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gebrauchssp') THEN 'Gebrauchsspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'defekt') THEN 'Defekt vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaputt') THEN 'Beschädigt' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'löch') THEN 'Löcher vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vergilb') THEN 'Vergilbung' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rost') THEN 'Rostspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'delle') THEN 'Dellen vorhanden' END], lambda x: x IS NOT NULL) AS rd
  FROM (SELECT DISTINCT ON (id) * FROM listings) WHERE auto_generated)
SELECT id, detected_brand, rb AS redetected_brand, lower(detected_brand) IS NOT DISTINCT FROM lower(rb) AS brand_match, rd AS redetected_defects,
  list_sort(list_distinct(stored)) = list_sort(list_distinct(rd)) AS defects_match FROM x
