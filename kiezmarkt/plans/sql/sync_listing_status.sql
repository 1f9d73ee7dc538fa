-- Listings whose latest status change since their creation names another status than the stored one.
WITH l AS (SELECT DISTINCT ON (id) id, status, created_at FROM listings),
c AS (
  SELECT DISTINCT ON (l.id) l.id, l.status AS old_status, lower(s.new_status) AS new_status, s.changed_at
  FROM l JOIN status_changes s ON s.listing_id = l.id AND s.changed_at >= l.created_at
  ORDER BY l.id, s.changed_at DESC, s.change_id DESC
)
SELECT * FROM c WHERE new_status IN ('active', 'sold', 'reserved', 'deleted') AND old_status IS DISTINCT FROM new_status
