-- Category, subcategory and confidence of each photo description by ordered keywords.
SELECT request_id, CASE WHEN (contains(lower(coalesce(photo_description, '')), 'smartphone') OR contains(lower(coalesce(photo_description, '')), 'handy') OR contains(lower(coalesce(photo_description, '')), 'laptop') OR contains(lower(coalesce(photo_description, '')), 'tablet') OR contains(lower(coalesce(photo_description, '')), 'kopfhörer') OR contains(lower(coalesce(photo_description, '')), 'kabel') OR contains(lower(coalesce(photo_description, '')), 'ladegerät') OR contains(lower(coalesce(photo_description, '')), 'monitor') OR contains(lower(coalesce(photo_description, '')), 'tastatur') OR contains(lower(coalesce(photo_description, '')), 'maus') OR contains(lower(coalesce(photo_description, '')), 'konsole') OR contains(lower(coalesce(photo_description, '')), 'controller') OR contains(lower(coalesce(photo_description, '')), 'fernseher') OR contains(lower(coalesce(photo_description, '')), 'tv') OR contains(lower(coalesce(photo_description, '')), 'kamera') OR contains(lower(coalesce(photo_description, '')), 'drucker') OR contains(lower(coalesce(photo_description, '')), 'lautsprecher') OR contains(lower(coalesce(photo_description, '')), 'router')) THEN 'Elektronik' WHEN (contains(lower(coalesce(photo_description, '')), 'jacke') OR contains(lower(coalesce(photo_description, '')), 'hose') OR contains(lower(coalesce(photo_description, '')), 'hemd') OR contains(lower(coalesce(photo_description, '')), 'kleid') OR contains(lower(coalesce(photo_description, '')), 'schuhe') OR contains(lower(coalesce(photo_description, '')), 'sneaker') OR contains(lower(coalesce(photo_description, '')), 'pullover') OR contains(lower(coalesce(photo_description, '')), 'mantel') OR contains(lower(coalesce(photo_description, '')), 'rucksack') OR contains(lower(coalesce(photo_description, '')), 'tasche') OR contains(lower(coalesce(photo_description, '')), 'mütze') OR contains(lower(coalesce(photo_description, '')), 'handschuhe') OR contains(lower(coalesce(photo_description, '')), 'fjällräven') OR contains(lower(coalesce(photo_description, '')), 'kånken') OR contains(lower(coalesce(photo_description, '')), 'shirt') OR contains(lower(coalesce(photo_description, '')), 't-shirt') OR contains(lower(coalesce(photo_description, '')), 'jeans') OR contains(lower(coalesce(photo_description, '')), 'stiefel') OR contains(lower(coalesce(photo_description, '')), 'bluse')) THEN 'Kleidung' WHEN (contains(lower(coalesce(photo_description, '')), 'regal') OR contains(lower(coalesce(photo_description, '')), 'tisch') OR contains(lower(coalesce(photo_description, '')), 'stuhl') OR contains(lower(coalesce(photo_description, '')), 'schrank') OR contains(lower(coalesce(photo_description, '')), 'bett') OR contains(lower(coalesce(photo_description, '')), 'sofa') OR contains(lower(coalesce(photo_description, '')), 'couch') OR contains(lower(coalesce(photo_description, '')), 'kommode') OR contains(lower(coalesce(photo_description, '')), 'ikea') OR contains(lower(coalesce(photo_description, '')), 'kallax') OR contains(lower(coalesce(photo_description, '')), 'billy') OR contains(lower(coalesce(photo_description, '')), 'lampe') OR contains(lower(coalesce(photo_description, '')), 'spiegel') OR contains(lower(coalesce(photo_description, '')), 'matratze')) THEN 'Möbel' WHEN (contains(lower(coalesce(photo_description, '')), 'fahrrad') OR contains(lower(coalesce(photo_description, '')), 'mountainbike') OR contains(lower(coalesce(photo_description, '')), 'yogamatte') OR contains(lower(coalesce(photo_description, '')), 'hanteln') OR contains(lower(coalesce(photo_description, '')), 'fitness') OR contains(lower(coalesce(photo_description, '')), 'ski') OR contains(lower(coalesce(photo_description, '')), 'skateboard') OR contains(lower(coalesce(photo_description, '')), 'helm') OR contains(lower(coalesce(photo_description, '')), 'ball') OR contains(lower(coalesce(photo_description, '')), 'schläger') OR contains(lower(coalesce(photo_description, '')), 'laufschuhe') OR contains(lower(coalesce(photo_description, '')), 'trainingsgerät')) THEN 'Sport' WHEN (contains(lower(coalesce(photo_description, '')), 'toaster') OR contains(lower(coalesce(photo_description, '')), 'mixer') OR contains(lower(coalesce(photo_description, '')), 'kaffeemaschine') OR contains(lower(coalesce(photo_description, '')), 'staubsauger') OR contains(lower(coalesce(photo_description, '')), 'bügeleisen') OR contains(lower(coalesce(photo_description, '')), 'pfanne') OR contains(lower(coalesce(photo_description, '')), 'topf') OR contains(lower(coalesce(photo_description, '')), 'geschirr') OR contains(lower(coalesce(photo_description, '')), 'besteck') OR contains(lower(coalesce(photo_description, '')), 'wasserkocher') OR contains(lower(coalesce(photo_description, '')), 'mikrowelle')) THEN 'Haushalt' WHEN (contains(lower(coalesce(photo_description, '')), 'buch') OR contains(lower(coalesce(photo_description, '')), 'roman') OR contains(lower(coalesce(photo_description, '')), 'sachbuch') OR contains(lower(coalesce(photo_description, '')), 'lehrbuch') OR contains(lower(coalesce(photo_description, '')), 'comic') OR contains(lower(coalesce(photo_description, '')), 'manga') OR contains(lower(coalesce(photo_description, '')), 'zeitschrift')) THEN 'Bücher' WHEN (contains(lower(coalesce(photo_description, '')), 'spielzeug') OR contains(lower(coalesce(photo_description, '')), 'kinderwagen') OR contains(lower(coalesce(photo_description, '')), 'lego') OR contains(lower(coalesce(photo_description, '')), 'puppe') OR contains(lower(coalesce(photo_description, '')), 'kinderbuch') OR contains(lower(coalesce(photo_description, '')), 'hochstuhl') OR contains(lower(coalesce(photo_description, '')), 'babykleidung') OR contains(lower(coalesce(photo_description, '')), 'schultasche') OR contains(lower(coalesce(photo_description, '')), 'ranzen')) THEN 'Kinder' ELSE 'Sonstiges' END AS category, CASE WHEN (contains(lower(coalesce(photo_description, '')), 'smartphone') OR contains(lower(coalesce(photo_description, '')), 'handy') OR contains(lower(coalesce(photo_description, '')), 'laptop') OR contains(lower(coalesce(photo_description, '')), 'tablet') OR contains(lower(coalesce(photo_description, '')), 'kopfhörer') OR contains(lower(coalesce(photo_description, '')), 'kabel') OR contains(lower(coalesce(photo_description, '')), 'ladegerät') OR contains(lower(coalesce(photo_description, '')), 'monitor') OR contains(lower(coalesce(photo_description, '')), 'tastatur') OR contains(lower(coalesce(photo_description, '')), 'maus') OR contains(lower(coalesce(photo_description, '')), 'konsole') OR contains(lower(coalesce(photo_description, '')), 'controller') OR contains(lower(coalesce(photo_description, '')), 'fernseher') OR contains(lower(coalesce(photo_description, '')), 'tv') OR contains(lower(coalesce(photo_description, '')), 'kamera') OR contains(lower(coalesce(photo_description, '')), 'drucker') OR contains(lower(coalesce(photo_description, '')), 'lautsprecher') OR contains(lower(coalesce(photo_description, '')), 'router')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'smartphone') THEN 'Smartphone' WHEN contains(lower(coalesce(photo_description, '')), 'handy') THEN 'Handy' WHEN contains(lower(coalesce(photo_description, '')), 'laptop') THEN 'Laptop' WHEN contains(lower(coalesce(photo_description, '')), 'tablet') THEN 'Tablet' WHEN contains(lower(coalesce(photo_description, '')), 'kopfhörer') THEN 'Kopfhörer' WHEN contains(lower(coalesce(photo_description, '')), 'kabel') THEN 'Kabel' WHEN contains(lower(coalesce(photo_description, '')), 'ladegerät') THEN 'Ladegerät' WHEN contains(lower(coalesce(photo_description, '')), 'monitor') THEN 'Monitor' WHEN contains(lower(coalesce(photo_description, '')), 'tastatur') THEN 'Tastatur' WHEN contains(lower(coalesce(photo_description, '')), 'maus') THEN 'Maus' WHEN contains(lower(coalesce(photo_description, '')), 'konsole') THEN 'Konsole' WHEN contains(lower(coalesce(photo_description, '')), 'controller') THEN 'Controller' WHEN contains(lower(coalesce(photo_description, '')), 'fernseher') THEN 'Fernseher' WHEN contains(lower(coalesce(photo_description, '')), 'tv') THEN 'Tv' WHEN contains(lower(coalesce(photo_description, '')), 'kamera') THEN 'Kamera' WHEN contains(lower(coalesce(photo_description, '')), 'drucker') THEN 'Drucker' WHEN contains(lower(coalesce(photo_description, '')), 'lautsprecher') THEN 'Lautsprecher' WHEN contains(lower(coalesce(photo_description, '')), 'router') THEN 'Router' END WHEN (contains(lower(coalesce(photo_description, '')), 'jacke') OR contains(lower(coalesce(photo_description, '')), 'hose') OR contains(lower(coalesce(photo_description, '')), 'hemd') OR contains(lower(coalesce(photo_description, '')), 'kleid') OR contains(lower(coalesce(photo_description, '')), 'schuhe') OR contains(lower(coalesce(photo_description, '')), 'sneaker') OR contains(lower(coalesce(photo_description, '')), 'pullover') OR contains(lower(coalesce(photo_description, '')), 'mantel') OR contains(lower(coalesce(photo_description, '')), 'rucksack') OR contains(lower(coalesce(photo_description, '')), 'tasche') OR contains(lower(coalesce(photo_description, '')), 'mütze') OR contains(lower(coalesce(photo_description, '')), 'handschuhe') OR contains(lower(coalesce(photo_description, '')), 'fjällräven') OR contains(lower(coalesce(photo_description, '')), 'kånken') OR contains(lower(coalesce(photo_description, '')), 'shirt') OR contains(lower(coalesce(photo_description, '')), 't-shirt') OR contains(lower(coalesce(photo_description, '')), 'jeans') OR contains(lower(coalesce(photo_description, '')), 'stiefel') OR contains(lower(coalesce(photo_description, '')), 'bluse')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'jacke') THEN 'Jacke' WHEN contains(lower(coalesce(photo_description, '')), 'hose') THEN 'Hose' WHEN contains(lower(coalesce(photo_description, '')), 'hemd') THEN 'Hemd' WHEN contains(lower(coalesce(photo_description, '')), 'kleid') THEN 'Kleid' WHEN contains(lower(coalesce(photo_description, '')), 'schuhe') THEN 'Schuhe' WHEN contains(lower(coalesce(photo_description, '')), 'sneaker') THEN 'Sneaker' WHEN contains(lower(coalesce(photo_description, '')), 'pullover') THEN 'Pullover' WHEN contains(lower(coalesce(photo_description, '')), 'mantel') THEN 'Mantel' WHEN contains(lower(coalesce(photo_description, '')), 'rucksack') THEN 'Rucksack' WHEN contains(lower(coalesce(photo_description, '')), 'tasche') THEN 'Tasche' WHEN contains(lower(coalesce(photo_description, '')), 'mütze') THEN 'Mütze' WHEN contains(lower(coalesce(photo_description, '')), 'handschuhe') THEN 'Handschuhe' WHEN contains(lower(coalesce(photo_description, '')), 'fjällräven') THEN 'Fjällräven' WHEN contains(lower(coalesce(photo_description, '')), 'kånken') THEN 'Kånken' WHEN contains(lower(coalesce(photo_description, '')), 'shirt') THEN 'Shirt' WHEN contains(lower(coalesce(photo_description, '')), 't-shirt') THEN 'T-shirt' WHEN contains(lower(coalesce(photo_description, '')), 'jeans') THEN 'Jeans' WHEN contains(lower(coalesce(photo_description, '')), 'stiefel') THEN 'Stiefel' WHEN contains(lower(coalesce(photo_description, '')), 'bluse') THEN 'Bluse' END WHEN (contains(lower(coalesce(photo_description, '')), 'regal') OR contains(lower(coalesce(photo_description, '')), 'tisch') OR contains(lower(coalesce(photo_description, '')), 'stuhl') OR contains(lower(coalesce(photo_description, '')), 'schrank') OR contains(lower(coalesce(photo_description, '')), 'bett') OR contains(lower(coalesce(photo_description, '')), 'sofa') OR contains(lower(coalesce(photo_description, '')), 'couch') OR contains(lower(coalesce(photo_description, '')), 'kommode') OR contains(lower(coalesce(photo_description, '')), 'ikea') OR contains(lower(coalesce(photo_description, '')), 'kallax') OR contains(lower(coalesce(photo_description, '')), 'billy') OR contains(lower(coalesce(photo_description, '')), 'lampe') OR contains(lower(coalesce(photo_description, '')), 'spiegel') OR contains(lower(coalesce(photo_description, '')), 'matratze')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'regal') THEN 'Regal' WHEN contains(lower(coalesce(photo_description, '')), 'tisch') THEN 'Tisch' WHEN contains(lower(coalesce(photo_description, '')), 'stuhl') THEN 'Stuhl' WHEN contains(lower(coalesce(photo_description, '')), 'schrank') THEN 'Schrank' WHEN contains(lower(coalesce(photo_description, '')), 'bett') THEN 'Bett' WHEN contains(lower(coalesce(photo_description, '')), 'sofa') THEN 'Sofa' WHEN contains(lower(coalesce(photo_description, '')), 'couch') THEN 'Couch' WHEN contains(lower(coalesce(photo_description, '')), 'kommode') THEN 'Kommode' WHEN contains(lower(coalesce(photo_description, '')), 'ikea') THEN 'Ikea' WHEN contains(lower(coalesce(photo_description, '')), 'kallax') THEN 'Kallax' WHEN contains(lower(coalesce(photo_description, '')), 'billy') THEN 'Billy' WHEN contains(lower(coalesce(photo_description, '')), 'lampe') THEN 'Lampe' WHEN contains(lower(coalesce(photo_description, '')), 'spiegel') THEN 'Spiegel' WHEN contains(lower(coalesce(photo_description, '')), 'matratze') THEN 'Matratze' END WHEN (contains(lower(coalesce(photo_description, '')), 'fahrrad') OR contains(lower(coalesce(photo_description, '')), 'mountainbike') OR contains(lower(coalesce(photo_description, '')), 'yogamatte') OR contains(lower(coalesce(photo_description, '')), 'hanteln') OR contains(lower(coalesce(photo_description, '')), 'fitness') OR contains(lower(coalesce(photo_description, '')), 'ski') OR contains(lower(coalesce(photo_description, '')), 'skateboard') OR contains(lower(coalesce(photo_description, '')), 'helm') OR contains(lower(coalesce(photo_description, '')), 'ball') OR contains(lower(coalesce(photo_description, '')), 'schläger') OR contains(lower(coalesce(photo_description, '')), 'laufschuhe') OR contains(lower(coalesce(photo_description, '')), 'trainingsgerät')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'fahrrad') THEN 'Fahrrad' WHEN contains(lower(coalesce(photo_description, '')), 'mountainbike') THEN 'Mountainbike' WHEN contains(lower(coalesce(photo_description, '')), 'yogamatte') THEN 'Yogamatte' WHEN contains(lower(coalesce(photo_description, '')), 'hanteln') THEN 'Hanteln' WHEN contains(lower(coalesce(photo_description, '')), 'fitness') THEN 'Fitness' WHEN contains(lower(coalesce(photo_description, '')), 'ski') THEN 'Ski' WHEN contains(lower(coalesce(photo_description, '')), 'skateboard') THEN 'Skateboard' WHEN contains(lower(coalesce(photo_description, '')), 'helm') THEN 'Helm' WHEN contains(lower(coalesce(photo_description, '')), 'ball') THEN 'Ball' WHEN contains(lower(coalesce(photo_description, '')), 'schläger') THEN 'Schläger' WHEN contains(lower(coalesce(photo_description, '')), 'laufschuhe') THEN 'Laufschuhe' WHEN contains(lower(coalesce(photo_description, '')), 'trainingsgerät') THEN 'Trainingsgerät' END WHEN (contains(lower(coalesce(photo_description, '')), 'toaster') OR contains(lower(coalesce(photo_description, '')), 'mixer') OR contains(lower(coalesce(photo_description, '')), 'kaffeemaschine') OR contains(lower(coalesce(photo_description, '')), 'staubsauger') OR contains(lower(coalesce(photo_description, '')), 'bügeleisen') OR contains(lower(coalesce(photo_description, '')), 'pfanne') OR contains(lower(coalesce(photo_description, '')), 'topf') OR contains(lower(coalesce(photo_description, '')), 'geschirr') OR contains(lower(coalesce(photo_description, '')), 'besteck') OR contains(lower(coalesce(photo_description, '')), 'wasserkocher') OR contains(lower(coalesce(photo_description, '')), 'mikrowelle')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'toaster') THEN 'Toaster' WHEN contains(lower(coalesce(photo_description, '')), 'mixer') THEN 'Mixer' WHEN contains(lower(coalesce(photo_description, '')), 'kaffeemaschine') THEN 'Kaffeemaschine' WHEN contains(lower(coalesce(photo_description, '')), 'staubsauger') THEN 'Staubsauger' WHEN contains(lower(coalesce(photo_description, '')), 'bügeleisen') THEN 'Bügeleisen' WHEN contains(lower(coalesce(photo_description, '')), 'pfanne') THEN 'Pfanne' WHEN contains(lower(coalesce(photo_description, '')), 'topf') THEN 'Topf' WHEN contains(lower(coalesce(photo_description, '')), 'geschirr') THEN 'Geschirr' WHEN contains(lower(coalesce(photo_description, '')), 'besteck') THEN 'Besteck' WHEN contains(lower(coalesce(photo_description, '')), 'wasserkocher') THEN 'Wasserkocher' WHEN contains(lower(coalesce(photo_description, '')), 'mikrowelle') THEN 'Mikrowelle' END WHEN (contains(lower(coalesce(photo_description, '')), 'buch') OR contains(lower(coalesce(photo_description, '')), 'roman') OR contains(lower(coalesce(photo_description, '')), 'sachbuch') OR contains(lower(coalesce(photo_description, '')), 'lehrbuch') OR contains(lower(coalesce(photo_description, '')), 'comic') OR contains(lower(coalesce(photo_description, '')), 'manga') OR contains(lower(coalesce(photo_description, '')), 'zeitschrift')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'buch') THEN 'Buch' WHEN contains(lower(coalesce(photo_description, '')), 'roman') THEN 'Roman' WHEN contains(lower(coalesce(photo_description, '')), 'sachbuch') THEN 'Sachbuch' WHEN contains(lower(coalesce(photo_description, '')), 'lehrbuch') THEN 'Lehrbuch' WHEN contains(lower(coalesce(photo_description, '')), 'comic') THEN 'Comic' WHEN contains(lower(coalesce(photo_description, '')), 'manga') THEN 'Manga' WHEN contains(lower(coalesce(photo_description, '')), 'zeitschrift') THEN 'Zeitschrift' END WHEN (contains(lower(coalesce(photo_description, '')), 'spielzeug') OR contains(lower(coalesce(photo_description, '')), 'kinderwagen') OR contains(lower(coalesce(photo_description, '')), 'lego') OR contains(lower(coalesce(photo_description, '')), 'puppe') OR contains(lower(coalesce(photo_description, '')), 'kinderbuch') OR contains(lower(coalesce(photo_description, '')), 'hochstuhl') OR contains(lower(coalesce(photo_description, '')), 'babykleidung') OR contains(lower(coalesce(photo_description, '')), 'schultasche') OR contains(lower(coalesce(photo_description, '')), 'ranzen')) THEN CASE WHEN contains(lower(coalesce(photo_description, '')), 'spielzeug') THEN 'Spielzeug' WHEN contains(lower(coalesce(photo_description, '')), 'kinderwagen') THEN 'Kinderwagen' WHEN contains(lower(coalesce(photo_description, '')), 'lego') THEN 'Lego' WHEN contains(lower(coalesce(photo_description, '')), 'puppe') THEN 'Puppe' WHEN contains(lower(coalesce(photo_description, '')), 'kinderbuch') THEN 'Kinderbuch' WHEN contains(lower(coalesce(photo_description, '')), 'hochstuhl') THEN 'Hochstuhl' WHEN contains(lower(coalesce(photo_description, '')), 'babykleidung') THEN 'Babykleidung' WHEN contains(lower(coalesce(photo_description, '')), 'schultasche') THEN 'Schultasche' WHEN contains(lower(coalesce(photo_description, '')), 'ranzen') THEN 'Ranzen' END END AS subcategory, CASE WHEN (contains(lower(coalesce(photo_description, '')), 'smartphone') OR contains(lower(coalesce(photo_description, '')), 'handy') OR contains(lower(coalesce(photo_description, '')), 'laptop') OR contains(lower(coalesce(photo_description, '')), 'tablet') OR contains(lower(coalesce(photo_description, '')), 'kopfhörer') OR contains(lower(coalesce(photo_description, '')), 'kabel') OR contains(lower(coalesce(photo_description, '')), 'ladegerät') OR contains(lower(coalesce(photo_description, '')), 'monitor') OR contains(lower(coalesce(photo_description, '')), 'tastatur') OR contains(lower(coalesce(photo_description, '')), 'maus') OR contains(lower(coalesce(photo_description, '')), 'konsole') OR contains(lower(coalesce(photo_description, '')), 'controller') OR contains(lower(coalesce(photo_description, '')), 'fernseher') OR contains(lower(coalesce(photo_description, '')), 'tv') OR contains(lower(coalesce(photo_description, '')), 'kamera') OR contains(lower(coalesce(photo_description, '')), 'drucker') OR contains(lower(coalesce(photo_description, '')), 'lautsprecher') OR contains(lower(coalesce(photo_description, '')), 'router')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'smartphone')::INTEGER + contains(lower(coalesce(photo_description, '')), 'handy')::INTEGER + contains(lower(coalesce(photo_description, '')), 'laptop')::INTEGER + contains(lower(coalesce(photo_description, '')), 'tablet')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kopfhörer')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kabel')::INTEGER + contains(lower(coalesce(photo_description, '')), 'ladegerät')::INTEGER + contains(lower(coalesce(photo_description, '')), 'monitor')::INTEGER + contains(lower(coalesce(photo_description, '')), 'tastatur')::INTEGER + contains(lower(coalesce(photo_description, '')), 'maus')::INTEGER + contains(lower(coalesce(photo_description, '')), 'konsole')::INTEGER + contains(lower(coalesce(photo_description, '')), 'controller')::INTEGER + contains(lower(coalesce(photo_description, '')), 'fernseher')::INTEGER + contains(lower(coalesce(photo_description, '')), 'tv')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kamera')::INTEGER + contains(lower(coalesce(photo_description, '')), 'drucker')::INTEGER + contains(lower(coalesce(photo_description, '')), 'lautsprecher')::INTEGER + contains(lower(coalesce(photo_description, '')), 'router')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'jacke') OR contains(lower(coalesce(photo_description, '')), 'hose') OR contains(lower(coalesce(photo_description, '')), 'hemd') OR contains(lower(coalesce(photo_description, '')), 'kleid') OR contains(lower(coalesce(photo_description, '')), 'schuhe') OR contains(lower(coalesce(photo_description, '')), 'sneaker') OR contains(lower(coalesce(photo_description, '')), 'pullover') OR contains(lower(coalesce(photo_description, '')), 'mantel') OR contains(lower(coalesce(photo_description, '')), 'rucksack') OR contains(lower(coalesce(photo_description, '')), 'tasche') OR contains(lower(coalesce(photo_description, '')), 'mütze') OR contains(lower(coalesce(photo_description, '')), 'handschuhe') OR contains(lower(coalesce(photo_description, '')), 'fjällräven') OR contains(lower(coalesce(photo_description, '')), 'kånken') OR contains(lower(coalesce(photo_description, '')), 'shirt') OR contains(lower(coalesce(photo_description, '')), 't-shirt') OR contains(lower(coalesce(photo_description, '')), 'jeans') OR contains(lower(coalesce(photo_description, '')), 'stiefel') OR contains(lower(coalesce(photo_description, '')), 'bluse')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'jacke')::INTEGER + contains(lower(coalesce(photo_description, '')), 'hose')::INTEGER + contains(lower(coalesce(photo_description, '')), 'hemd')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kleid')::INTEGER + contains(lower(coalesce(photo_description, '')), 'schuhe')::INTEGER + contains(lower(coalesce(photo_description, '')), 'sneaker')::INTEGER + contains(lower(coalesce(photo_description, '')), 'pullover')::INTEGER + contains(lower(coalesce(photo_description, '')), 'mantel')::INTEGER + contains(lower(coalesce(photo_description, '')), 'rucksack')::INTEGER + contains(lower(coalesce(photo_description, '')), 'tasche')::INTEGER + contains(lower(coalesce(photo_description, '')), 'mütze')::INTEGER + contains(lower(coalesce(photo_description, '')), 'handschuhe')::INTEGER + contains(lower(coalesce(photo_description, '')), 'fjällräven')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kånken')::INTEGER + contains(lower(coalesce(photo_description, '')), 'shirt')::INTEGER + contains(lower(coalesce(photo_description, '')), 't-shirt')::INTEGER + contains(lower(coalesce(photo_description, '')), 'jeans')::INTEGER + contains(lower(coalesce(photo_description, '')), 'stiefel')::INTEGER + contains(lower(coalesce(photo_description, '')), 'bluse')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'regal') OR contains(lower(coalesce(photo_description, '')), 'tisch') OR contains(lower(coalesce(photo_description, '')), 'stuhl') OR contains(lower(coalesce(photo_description, '')), 'schrank') OR contains(lower(coalesce(photo_description, '')), 'bett') OR contains(lower(coalesce(photo_description, '')), 'sofa') OR contains(lower(coalesce(photo_description, '')), 'couch') OR contains(lower(coalesce(photo_description, '')), 'kommode') OR contains(lower(coalesce(photo_description, '')), 'ikea') OR contains(lower(coalesce(photo_description, '')), 'kallax') OR contains(lower(coalesce(photo_description, '')), 'billy') OR contains(lower(coalesce(photo_description, '')), 'lampe') OR contains(lower(coalesce(photo_description, '')), 'spiegel') OR contains(lower(coalesce(photo_description, '')), 'matratze')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'regal')::INTEGER + contains(lower(coalesce(photo_description, '')), 'tisch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'stuhl')::INTEGER + contains(lower(coalesce(photo_description, '')), 'schrank')::INTEGER + contains(lower(coalesce(photo_description, '')), 'bett')::INTEGER + contains(lower(coalesce(photo_description, '')), 'sofa')::INTEGER + contains(lower(coalesce(photo_description, '')), 'couch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kommode')::INTEGER + contains(lower(coalesce(photo_description, '')), 'ikea')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kallax')::INTEGER + contains(lower(coalesce(photo_description, '')), 'billy')::INTEGER + contains(lower(coalesce(photo_description, '')), 'lampe')::INTEGER + contains(lower(coalesce(photo_description, '')), 'spiegel')::INTEGER + contains(lower(coalesce(photo_description, '')), 'matratze')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'fahrrad') OR contains(lower(coalesce(photo_description, '')), 'mountainbike') OR contains(lower(coalesce(photo_description, '')), 'yogamatte') OR contains(lower(coalesce(photo_description, '')), 'hanteln') OR contains(lower(coalesce(photo_description, '')), 'fitness') OR contains(lower(coalesce(photo_description, '')), 'ski') OR contains(lower(coalesce(photo_description, '')), 'skateboard') OR contains(lower(coalesce(photo_description, '')), 'helm') OR contains(lower(coalesce(photo_description, '')), 'ball') OR contains(lower(coalesce(photo_description, '')), 'schläger') OR contains(lower(coalesce(photo_description, '')), 'laufschuhe') OR contains(lower(coalesce(photo_description, '')), 'trainingsgerät')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'fahrrad')::INTEGER + contains(lower(coalesce(photo_description, '')), 'mountainbike')::INTEGER + contains(lower(coalesce(photo_description, '')), 'yogamatte')::INTEGER + contains(lower(coalesce(photo_description, '')), 'hanteln')::INTEGER + contains(lower(coalesce(photo_description, '')), 'fitness')::INTEGER + contains(lower(coalesce(photo_description, '')), 'ski')::INTEGER + contains(lower(coalesce(photo_description, '')), 'skateboard')::INTEGER + contains(lower(coalesce(photo_description, '')), 'helm')::INTEGER + contains(lower(coalesce(photo_description, '')), 'ball')::INTEGER + contains(lower(coalesce(photo_description, '')), 'schläger')::INTEGER + contains(lower(coalesce(photo_description, '')), 'laufschuhe')::INTEGER + contains(lower(coalesce(photo_description, '')), 'trainingsgerät')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'toaster') OR contains(lower(coalesce(photo_description, '')), 'mixer') OR contains(lower(coalesce(photo_description, '')), 'kaffeemaschine') OR contains(lower(coalesce(photo_description, '')), 'staubsauger') OR contains(lower(coalesce(photo_description, '')), 'bügeleisen') OR contains(lower(coalesce(photo_description, '')), 'pfanne') OR contains(lower(coalesce(photo_description, '')), 'topf') OR contains(lower(coalesce(photo_description, '')), 'geschirr') OR contains(lower(coalesce(photo_description, '')), 'besteck') OR contains(lower(coalesce(photo_description, '')), 'wasserkocher') OR contains(lower(coalesce(photo_description, '')), 'mikrowelle')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'toaster')::INTEGER + contains(lower(coalesce(photo_description, '')), 'mixer')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kaffeemaschine')::INTEGER + contains(lower(coalesce(photo_description, '')), 'staubsauger')::INTEGER + contains(lower(coalesce(photo_description, '')), 'bügeleisen')::INTEGER + contains(lower(coalesce(photo_description, '')), 'pfanne')::INTEGER + contains(lower(coalesce(photo_description, '')), 'topf')::INTEGER + contains(lower(coalesce(photo_description, '')), 'geschirr')::INTEGER + contains(lower(coalesce(photo_description, '')), 'besteck')::INTEGER + contains(lower(coalesce(photo_description, '')), 'wasserkocher')::INTEGER + contains(lower(coalesce(photo_description, '')), 'mikrowelle')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'buch') OR contains(lower(coalesce(photo_description, '')), 'roman') OR contains(lower(coalesce(photo_description, '')), 'sachbuch') OR contains(lower(coalesce(photo_description, '')), 'lehrbuch') OR contains(lower(coalesce(photo_description, '')), 'comic') OR contains(lower(coalesce(photo_description, '')), 'manga') OR contains(lower(coalesce(photo_description, '')), 'zeitschrift')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'buch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'roman')::INTEGER + contains(lower(coalesce(photo_description, '')), 'sachbuch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'lehrbuch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'comic')::INTEGER + contains(lower(coalesce(photo_description, '')), 'manga')::INTEGER + contains(lower(coalesce(photo_description, '')), 'zeitschrift')::INTEGER), 0.95::DOUBLE) WHEN (contains(lower(coalesce(photo_description, '')), 'spielzeug') OR contains(lower(coalesce(photo_description, '')), 'kinderwagen') OR contains(lower(coalesce(photo_description, '')), 'lego') OR contains(lower(coalesce(photo_description, '')), 'puppe') OR contains(lower(coalesce(photo_description, '')), 'kinderbuch') OR contains(lower(coalesce(photo_description, '')), 'hochstuhl') OR contains(lower(coalesce(photo_description, '')), 'babykleidung') OR contains(lower(coalesce(photo_description, '')), 'schultasche') OR contains(lower(coalesce(photo_description, '')), 'ranzen')) THEN least(0.6::DOUBLE + 0.1::DOUBLE * (contains(lower(coalesce(photo_description, '')), 'spielzeug')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kinderwagen')::INTEGER + contains(lower(coalesce(photo_description, '')), 'lego')::INTEGER + contains(lower(coalesce(photo_description, '')), 'puppe')::INTEGER + contains(lower(coalesce(photo_description, '')), 'kinderbuch')::INTEGER + contains(lower(coalesce(photo_description, '')), 'hochstuhl')::INTEGER + contains(lower(coalesce(photo_description, '')), 'babykleidung')::INTEGER + contains(lower(coalesce(photo_description, '')), 'schultasche')::INTEGER + contains(lower(coalesce(photo_description, '')), 'ranzen')::INTEGER), 0.95::DOUBLE) ELSE 0.5::DOUBLE END AS category_confidence FROM descriptions
