-- Condition grade of each photo description by the six-step rule.
WITH x AS (SELECT request_id, lower(coalesce(photo_description, '')) AS t FROM descriptions),
y AS (SELECT request_id, t, list_filter([CASE WHEN contains(t, 'kratzer') THEN 'Kratzer sichtbar' END, CASE WHEN contains(t, 'riss') THEN 'Riss/Beschädigung' END, CASE WHEN contains(t, 'fleck') THEN 'Flecken vorhanden' END, CASE WHEN contains(t, 'abnutzung') THEN 'Abnutzungsspuren' END, CASE WHEN contains(t, 'gebrauchssp') THEN 'Gebrauchsspuren' END, CASE WHEN contains(t, 'defekt') THEN 'Defekt vorhanden' END, CASE WHEN contains(t, 'kaputt') THEN 'Beschädigt' END, CASE WHEN contains(t, 'löch') THEN 'Löcher vorhanden' END, CASE WHEN contains(t, 'vergilb') THEN 'Vergilbung' END, CASE WHEN contains(t, 'rost') THEN 'Rostspuren' END, CASE WHEN contains(t, 'delle') THEN 'Dellen vorhanden' END], lambda x: x IS NOT NULL) AS d FROM x),
z AS (SELECT request_id, CASE WHEN (contains(t, 'neu') OR contains(t, 'originalverpack') OR contains(t, 'unbenutzt') OR contains(t, 'ovp') OR contains(t, 'versiegelt')) THEN {'c': 'neu', 'p': 0.85::DOUBLE} WHEN (contains(t, 'wie neu') OR contains(t, 'kaum benutzt') OR contains(t, 'fast neu') OR contains(t, 'top zustand')) THEN {'c': 'wie_neu', 'p': 0.80::DOUBLE} WHEN len(d) >= 3 THEN {'c': 'akzeptabel', 'p': 0.70::DOUBLE} WHEN len(d) >= 1 THEN {'c': 'gut', 'p': 0.70::DOUBLE} WHEN (contains(t, 'gut') OR contains(t, 'funktioniert') OR contains(t, 'intakt') OR contains(t, 'gepflegt')) THEN {'c': 'gut', 'p': 0.75::DOUBLE} ELSE {'c': 'gut', 'p': 0.60::DOUBLE} END AS g FROM y)
SELECT request_id, g.c AS condition, g.p AS condition_confidence FROM z
