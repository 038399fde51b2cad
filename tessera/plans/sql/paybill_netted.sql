-- Every record with the least record reachable over shared trade numbers, then sums per group.
WITH RECURSIVE records AS (
  SELECT account_detail_id AS id, any_value(upper(balance_type)) AS kind, coalesce(any_value(detail_amount), 0) AS amount,
         any_value(nullif(out_trade_no, '')) AS own, any_value(nullif(original_out_trade_no, '')) AS earlier
  FROM paybill_details GROUP BY 1
),
held AS (
  SELECT id, own AS number FROM records WHERE own IS NOT NULL
  UNION SELECT id, earlier FROM records WHERE earlier IS NOT NULL
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (number) WHERE a.id <> b.id),
reached AS (
  SELECT id, id AS other FROM records
  UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
groups AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT group_id, count(*) AS records, sum(CASE WHEN kind = 'IN' THEN amount ELSE 0 END) AS amount_in,
       sum(CASE WHEN kind = 'OUT' THEN amount ELSE 0 END) AS amount_out,
       sum(CASE WHEN kind = 'IN' THEN amount WHEN kind = 'OUT' THEN -amount ELSE 0 END) AS net
FROM records JOIN groups USING (id) GROUP BY 1
