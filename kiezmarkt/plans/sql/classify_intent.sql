-- Reply type of each distinct buyer message by keyword priority.
SELECT request_id, CASE WHEN (contains(lower(coalesce(buyer_message, '')), 'preis') OR contains(lower(coalesce(buyer_message, '')), 'verhandel') OR contains(lower(coalesce(buyer_message, '')), 'rabatt') OR contains(lower(coalesce(buyer_message, '')), 'weniger') OR contains(lower(coalesce(buyer_message, '')), 'günstiger') OR contains(lower(coalesce(buyer_message, '')), 'letzte preis') OR contains(lower(coalesce(buyer_message, '')), 'vhb') OR contains(lower(coalesce(buyer_message, '')), 'was letzte')) THEN 'price_negotiation' WHEN (contains(lower(coalesce(buyer_message, '')), 'verfügbar') OR contains(lower(coalesce(buyer_message, '')), 'noch da') OR contains(lower(coalesce(buyer_message, '')), 'noch haben') OR contains(lower(coalesce(buyer_message, '')), 'reserv')) THEN 'availability' WHEN (contains(lower(coalesce(buyer_message, '')), 'versand') OR contains(lower(coalesce(buyer_message, '')), 'liefern') OR contains(lower(coalesce(buyer_message, '')), 'schicken') OR contains(lower(coalesce(buyer_message, '')), 'post') OR contains(lower(coalesce(buyer_message, '')), 'dhl')) THEN 'shipping' WHEN (contains(lower(coalesce(buyer_message, '')), 'zustand') OR contains(lower(coalesce(buyer_message, '')), 'mangel') OR contains(lower(coalesce(buyer_message, '')), 'defekt') OR contains(lower(coalesce(buyer_message, '')), 'kratzer') OR contains(lower(coalesce(buyer_message, '')), 'kaputt') OR contains(lower(coalesce(buyer_message, '')), 'funktioniert')) THEN 'condition_inquiry' WHEN (contains(lower(coalesce(buyer_message, '')), 'maße') OR contains(lower(coalesce(buyer_message, '')), 'größe') OR contains(lower(coalesce(buyer_message, '')), 'dimension') OR contains(lower(coalesce(buyer_message, '')), 'gewicht') OR contains(lower(coalesce(buyer_message, '')), 'farbe')) THEN 'details' ELSE 'custom' END AS reply_type FROM (SELECT DISTINCT ON (request_id) * FROM messages)
