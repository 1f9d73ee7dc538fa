-- Every draft scored against every active listing that shares a word with it.
WITH l AS (
  SELECT DISTINCT ON (id) id, regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{Nd}]+') AS words
  FROM listings WHERE status = 'active' AND seller_id IN (SELECT id FROM sellers)
), stats AS (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM l),
tf AS (SELECT id, len, word, count(*) AS f FROM (SELECT id, len(words) AS len, unnest(words) AS word FROM l) GROUP BY ALL),
df AS (SELECT word, count(*) AS n FROM tf GROUP BY word),
q AS (
  SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(concat_ws(' ', brand, title_hint, subcategory)), '[\p{L}\p{Nd}]+')) AS word
  FROM drafts
), s AS (
  SELECT request_id, id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM q JOIN df USING (word) JOIN tf USING (word), stats GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM s)
SELECT request_id, rank::INTEGER AS rank, id AS listing_id, score FROM r WHERE rank <= 10
