-- Ledger and payment totals per member and month, joined on both; a side without entries is 0.
WITH split AS (
  SELECT DISTINCT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ledger_lines
),
ledger AS (
  SELECT f[3] AS member_id, f[1] AS month, count(*) AS n,
         sum(CASE WHEN regexp_full_match(f[8], '[0-9]{1,18}([.][0-9]{1,2})?') THEN f[8]::DECIMAL(20,2) ELSE 0 END) AS i,
         sum(CASE WHEN regexp_full_match(f[9], '[0-9]{1,18}([.][0-9]{1,2})?') THEN f[9]::DECIMAL(20,2) ELSE 0 END) AS o
  FROM split WHERE len(f) = 13 GROUP BY 1, 2
),
records AS (
  SELECT account_detail_id, any_value(coalesce(member_id, '')) AS member_id,
         any_value(replace(left(coalesce(detail_create_date, ''), 7), '/', '-')) AS month,
         any_value(upper(coalesce(balance_type, ''))) AS kind, any_value(coalesce(detail_amount, 0)) AS amount
  FROM paybill_details GROUP BY 1
),
payments AS (
  SELECT member_id, month, count(*) AS n, sum(CASE WHEN kind = 'IN' THEN amount ELSE 0 END) AS i,
         sum(CASE WHEN kind = 'OUT' THEN amount ELSE 0 END) AS o
  FROM records GROUP BY 1, 2
)
SELECT member_id, month, coalesce(l.n, 0) AS ledger_entries, coalesce(p.n, 0) AS payment_records,
       coalesce(l.i, 0) AS ledger_in, coalesce(l.o, 0) AS ledger_out,
       coalesce(p.i, 0) AS payment_in, coalesce(p.o, 0) AS payment_out,
       coalesce(l.i, 0) - coalesce(l.o, 0) - coalesce(p.i, 0) + coalesce(p.o, 0) AS difference
FROM ledger l FULL JOIN payments p USING (member_id, month)
