-- For each day, the listings whose latest event up to its end left them on offer.
WITH l AS (SELECT DISTINCT ON (id) id, category, price_cents, created_at FROM listings),
c AS (
  SELECT DISTINCT l.id, s.changed_at AS since, s.change_id, lower(s.new_status) = 'active' AS offered
  FROM status_changes s JOIN l ON l.id = s.listing_id WHERE s.new_status IS NOT NULL AND s.changed_at >= l.created_at
), e AS (SELECT * FROM c UNION ALL SELECT id, created_at AS since, -1, true FROM l),
spans AS (SELECT *, coalesce(lead(since) OVER (PARTITION BY id ORDER BY since, change_id), TIMESTAMP '9999-01-01') AS until FROM e),
days AS (SELECT unnest(generate_series(min(since)::DATE, max(since)::DATE, INTERVAL 1 DAY))::DATE AS day FROM e),
counted AS (
  SELECT d.day, l.category, count(*) AS n, sum(l.price_cents) AS cents
  FROM spans s JOIN l USING (id) JOIN days d ON s.since < d.day + INTERVAL 1 DAY AND s.until >= d.day + INTERVAL 1 DAY
  WHERE s.offered GROUP BY ALL
)
SELECT g.day, g.category, coalesce(n, 0) AS on_offer, coalesce(cents, 0)::BIGINT AS value_cents
FROM (SELECT * FROM days, (SELECT DISTINCT category FROM l)) g
LEFT JOIN counted c ON c.day = g.day AND c.category IS NOT DISTINCT FROM g.category
