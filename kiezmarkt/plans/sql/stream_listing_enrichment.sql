-- Rule results for every distinct listing from its title and description joined by a space.
WITH l AS (SELECT DISTINCT ON (id) * FROM listings),
x AS (SELECT *, list_filter([CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kratzer') THEN 'Kratzer sichtbar' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'riss') THEN 'Riss/Beschädigung' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fleck') THEN 'Flecken vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'abnutzung') THEN 'Abnutzungsspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gebrauchssp') THEN 'Gebrauchsspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'defekt') THEN 'Defekt vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaputt') THEN 'Beschädigt' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'löch') THEN 'Löcher vorhanden' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vergilb') THEN 'Vergilbung' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rost') THEN 'Rostspuren' END, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'delle') THEN 'Dellen vorhanden' END], lambda x: x IS NOT NULL) AS rule_defects FROM l)
SELECT id, CASE WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'smartphone') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laptop') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tablet') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kopfhörer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kabel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ladegerät') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'monitor') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tastatur') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'maus') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'konsole') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'controller') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fernseher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tv') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kamera') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drucker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lautsprecher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'router')) THEN 'Elektronik' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jacke') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hose') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hemd') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kleid') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sneaker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pullover') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mantel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rucksack') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mütze') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kånken') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 't-shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jeans') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stiefel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bluse')) THEN 'Kleidung' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'regal') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tisch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schrank') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bett') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sofa') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'couch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kommode') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kallax') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'billy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lampe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spiegel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'matratze')) THEN 'Möbel' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fahrrad') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mountainbike') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'yogamatte') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hanteln') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fitness') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ski') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skateboard') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'helm') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ball') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schläger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laufschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trainingsgerät')) THEN 'Sport' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'toaster') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mixer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaffeemaschine') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'staubsauger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bügeleisen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pfanne') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'topf') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'geschirr') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'besteck') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wasserkocher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mikrowelle')) THEN 'Haushalt' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'buch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'roman') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sachbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lehrbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'comic') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'manga') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'zeitschrift')) THEN 'Bücher' WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spielzeug') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderwagen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puppe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hochstuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'babykleidung') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schultasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ranzen')) THEN 'Kinder' ELSE 'Sonstiges' END AS rule_category, CASE WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'smartphone') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laptop') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tablet') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kopfhörer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kabel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ladegerät') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'monitor') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tastatur') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'maus') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'konsole') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'controller') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fernseher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tv') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kamera') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drucker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lautsprecher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'router')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'smartphone') THEN 'Smartphone' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handy') THEN 'Handy' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laptop') THEN 'Laptop' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tablet') THEN 'Tablet' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kopfhörer') THEN 'Kopfhörer' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kabel') THEN 'Kabel' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ladegerät') THEN 'Ladegerät' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'monitor') THEN 'Monitor' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tastatur') THEN 'Tastatur' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'maus') THEN 'Maus' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'konsole') THEN 'Konsole' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'controller') THEN 'Controller' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fernseher') THEN 'Fernseher' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tv') THEN 'Tv' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kamera') THEN 'Kamera' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drucker') THEN 'Drucker' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lautsprecher') THEN 'Lautsprecher' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'router') THEN 'Router' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jacke') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hose') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hemd') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kleid') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sneaker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pullover') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mantel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rucksack') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mütze') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kånken') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 't-shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jeans') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stiefel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bluse')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jacke') THEN 'Jacke' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hose') THEN 'Hose' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hemd') THEN 'Hemd' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kleid') THEN 'Kleid' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schuhe') THEN 'Schuhe' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sneaker') THEN 'Sneaker' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pullover') THEN 'Pullover' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mantel') THEN 'Mantel' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rucksack') THEN 'Rucksack' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tasche') THEN 'Tasche' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mütze') THEN 'Mütze' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handschuhe') THEN 'Handschuhe' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kånken') THEN 'Kånken' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'shirt') THEN 'Shirt' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 't-shirt') THEN 'T-shirt' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jeans') THEN 'Jeans' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stiefel') THEN 'Stiefel' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bluse') THEN 'Bluse' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'regal') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tisch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schrank') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bett') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sofa') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'couch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kommode') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kallax') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'billy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lampe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spiegel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'matratze')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'regal') THEN 'Regal' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tisch') THEN 'Tisch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stuhl') THEN 'Stuhl' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schrank') THEN 'Schrank' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bett') THEN 'Bett' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sofa') THEN 'Sofa' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'couch') THEN 'Couch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kommode') THEN 'Kommode' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kallax') THEN 'Kallax' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'billy') THEN 'Billy' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lampe') THEN 'Lampe' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spiegel') THEN 'Spiegel' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'matratze') THEN 'Matratze' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fahrrad') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mountainbike') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'yogamatte') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hanteln') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fitness') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ski') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skateboard') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'helm') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ball') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schläger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laufschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trainingsgerät')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fahrrad') THEN 'Fahrrad' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mountainbike') THEN 'Mountainbike' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'yogamatte') THEN 'Yogamatte' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hanteln') THEN 'Hanteln' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fitness') THEN 'Fitness' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ski') THEN 'Ski' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skateboard') THEN 'Skateboard' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'helm') THEN 'Helm' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ball') THEN 'Ball' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schläger') THEN 'Schläger' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laufschuhe') THEN 'Laufschuhe' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trainingsgerät') THEN 'Trainingsgerät' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'toaster') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mixer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaffeemaschine') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'staubsauger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bügeleisen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pfanne') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'topf') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'geschirr') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'besteck') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wasserkocher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mikrowelle')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'toaster') THEN 'Toaster' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mixer') THEN 'Mixer' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaffeemaschine') THEN 'Kaffeemaschine' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'staubsauger') THEN 'Staubsauger' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bügeleisen') THEN 'Bügeleisen' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pfanne') THEN 'Pfanne' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'topf') THEN 'Topf' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'geschirr') THEN 'Geschirr' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'besteck') THEN 'Besteck' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wasserkocher') THEN 'Wasserkocher' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mikrowelle') THEN 'Mikrowelle' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'buch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'roman') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sachbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lehrbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'comic') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'manga') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'zeitschrift')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'buch') THEN 'Buch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'roman') THEN 'Roman' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sachbuch') THEN 'Sachbuch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lehrbuch') THEN 'Lehrbuch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'comic') THEN 'Comic' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'manga') THEN 'Manga' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'zeitschrift') THEN 'Zeitschrift' END WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spielzeug') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderwagen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puppe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hochstuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'babykleidung') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schultasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ranzen')) THEN CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spielzeug') THEN 'Spielzeug' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderwagen') THEN 'Kinderwagen' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puppe') THEN 'Puppe' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderbuch') THEN 'Kinderbuch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hochstuhl') THEN 'Hochstuhl' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'babykleidung') THEN 'Babykleidung' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schultasche') THEN 'Schultasche' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ranzen') THEN 'Ranzen' END END AS rule_subcategory, CASE WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'smartphone') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laptop') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tablet') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kopfhörer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kabel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ladegerät') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'monitor') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tastatur') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'maus') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'konsole') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'controller') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fernseher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tv') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kamera') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drucker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lautsprecher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'router')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'smartphone')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handy')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laptop')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tablet')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kopfhörer')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kabel')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ladegerät')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'monitor')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tastatur')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'maus')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'konsole')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'controller')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fernseher')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tv')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kamera')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'drucker')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lautsprecher')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'router')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jacke') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hose') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hemd') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kleid') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sneaker') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pullover') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mantel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rucksack') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mütze') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kånken') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 't-shirt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jeans') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stiefel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bluse')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jacke')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hose')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hemd')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kleid')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schuhe')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sneaker')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pullover')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mantel')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'rucksack')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tasche')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mütze')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'handschuhe')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kånken')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'shirt')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 't-shirt')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'jeans')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stiefel')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bluse')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'regal') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tisch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schrank') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bett') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sofa') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'couch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kommode') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kallax') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'billy') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lampe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spiegel') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'matratze')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'regal')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tisch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'stuhl')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schrank')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bett')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sofa')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'couch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kommode')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kallax')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'billy')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lampe')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spiegel')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'matratze')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fahrrad') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mountainbike') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'yogamatte') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hanteln') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fitness') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ski') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skateboard') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'helm') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ball') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schläger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laufschuhe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trainingsgerät')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fahrrad')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mountainbike')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'yogamatte')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hanteln')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fitness')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ski')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'skateboard')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'helm')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ball')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schläger')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'laufschuhe')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'trainingsgerät')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'toaster') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mixer') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaffeemaschine') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'staubsauger') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bügeleisen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pfanne') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'topf') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'geschirr') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'besteck') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wasserkocher') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mikrowelle')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'toaster')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mixer')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaffeemaschine')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'staubsauger')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bügeleisen')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'pfanne')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'topf')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'geschirr')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'besteck')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wasserkocher')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'mikrowelle')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'buch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'roman') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sachbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lehrbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'comic') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'manga') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'zeitschrift')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'buch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'roman')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sachbuch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lehrbuch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'comic')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'manga')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'zeitschrift')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spielzeug') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderwagen') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puppe') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderbuch') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hochstuhl') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'babykleidung') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schultasche') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ranzen')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'spielzeug')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderwagen')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puppe')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kinderbuch')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'hochstuhl')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'babykleidung')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'schultasche')::INTEGER + contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ranzen')::INTEGER), 0.95::DOUBLE) ELSE 0.5::DOUBLE END AS rule_confidence, CASE WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'nike') THEN 'Nike' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'adidas') THEN 'Adidas' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'samsung') THEN 'Samsung' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'apple') THEN 'Apple' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'sony') THEN 'Sony' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'bosch') THEN 'Bosch' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'siemens') THEN 'Siemens' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'philips') THEN 'Philips' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'braun') THEN 'Braun' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'tefal') THEN 'Tefal' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wmf') THEN 'Wmf' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'playmobil') THEN 'Playmobil' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'patagonia') THEN 'Patagonia' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'north face') THEN 'North Face' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'puma') THEN 'Puma' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'new balance') THEN 'New Balance' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'vaude') THEN 'Vaude' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'deuter') THEN 'Deuter' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ortlieb') THEN 'Ortlieb' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'canyon') THEN 'Canyon' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'cube') THEN 'Cube' WHEN contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'specialized') THEN 'Specialized' END AS rule_brand, rule_defects, (CASE WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'neu') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'originalverpack') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'unbenutzt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'ovp') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'versiegelt')) THEN {'c': 'neu', 'p': 0.85::DOUBLE} WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'wie neu') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'kaum benutzt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'fast neu') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'top zustand')) THEN {'c': 'wie_neu', 'p': 0.80::DOUBLE} WHEN len(rule_defects) >= 3 THEN {'c': 'akzeptabel', 'p': 0.70::DOUBLE} WHEN len(rule_defects) >= 1 THEN {'c': 'gut', 'p': 0.70::DOUBLE} WHEN (contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gut') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'funktioniert') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'intakt') OR contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'gepflegt')) THEN {'c': 'gut', 'p': 0.75::DOUBLE} ELSE {'c': 'gut', 'p': 0.60::DOUBLE} END).c AS rule_condition FROM x
