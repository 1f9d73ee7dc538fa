-- Title and multi-line description of each draft.
WITH d AS (
  SELECT request_id, nullif(brand, '') AS b, coalesce(nullif(subcategory, ''), nullif(title_hint, ''), nullif(category, '')) AS noun,
         CASE coalesce(nullif(condition, ''), 'gut') WHEN 'neu' THEN 'NEU' WHEN 'wie_neu' THEN 'Wie Neu'
              WHEN 'gut' THEN 'Gut erhalten' WHEN 'akzeptabel' THEN 'Mit Gebrauchsspuren' ELSE condition END AS label,
         coalesce(nullif(city, ''), 'Hannover-Mitte') AS c, coalesce(defects, []::VARCHAR[]) AS defects,
         nullif(description_extra, '') AS extra
  FROM drafts
)
SELECT request_id,
       concat_ws(' ', b, noun) || ' – ' || label || ' | ' || replace(c, 'Hannover-', '') AS title,
       concat_ws(chr(10), CASE WHEN b IS NOT NULL THEN 'Marke: ' || b END, 'Zustand: ' || label,
                 CASE WHEN len(defects) > 0 THEN 'Hinweis: ' || array_to_string(defects, ', ') END, extra,
                 'Standort: ' || c, 'Versand oder Abholung möglich.') AS description
FROM d
