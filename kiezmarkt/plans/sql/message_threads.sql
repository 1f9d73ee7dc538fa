WITH m AS (
  SELECT DISTINCT request_id, listing_id, sent_at, buyer_id
  FROM messages LEFT JOIN message_senders USING (request_id)),
p AS (
  SELECT *, row_number() OVER thread AS n, lag(request_id) OVER thread AS previous,
         row_number() OVER (PARTITION BY buyer_id ORDER BY sent_at, request_id) AS of_buyer
  FROM m WINDOW thread AS (PARTITION BY buyer_id, listing_id ORDER BY sent_at, request_id))
SELECT request_id, listing_id, buyer_id,
       CASE WHEN buyer_id IS NULL THEN 'unknown' WHEN n > 1 THEN 'follow_up'
            WHEN of_buyer > 1 THEN 'repeat_buyer' ELSE 'new_buyer' END AS kind,
       CASE WHEN buyer_id IS NOT NULL THEN n END AS position,
       CASE WHEN buyer_id IS NOT NULL THEN previous END AS previous_request_id
FROM p
