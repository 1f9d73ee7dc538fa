-- One row per seller id whose rows are all copies of one version.
WITH d AS (SELECT DISTINCT * FROM sellers WHERE id IS NOT NULL)
SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
