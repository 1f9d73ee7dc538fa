-- Defect labels found in each photo description, in fixed order.
SELECT request_id, list_filter([CASE WHEN contains(lower(coalesce(photo_description, '')), 'kratzer') THEN 'Kratzer sichtbar' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'riss') THEN 'Riss/Beschädigung' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'fleck') THEN 'Flecken vorhanden' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'abnutzung') THEN 'Abnutzungsspuren' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'gebrauchssp') THEN 'Gebrauchsspuren' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'defekt') THEN 'Defekt vorhanden' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'kaputt') THEN 'Beschädigt' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'löch') THEN 'Löcher vorhanden' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'vergilb') THEN 'Vergilbung' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'rost') THEN 'Rostspuren' END, CASE WHEN contains(lower(coalesce(photo_description, '')), 'delle') THEN 'Dellen vorhanden' END], lambda x: x IS NOT NULL) AS defects FROM descriptions
