-- Money in, money out and closing balance per member and month; lines sent twice count once.
WITH split AS (
  SELECT DISTINCT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ledger_lines
),
amounts AS (
  SELECT f[3] AS member_id, f[1] AS month, f[5] AS made, f[7] AS balance,
         CASE WHEN regexp_full_match(f[8], '[0-9]{1,18}([.][0-9]{1,2})?') THEN f[8]::DECIMAL(20,2) ELSE 0 END AS amount_in,
         CASE WHEN regexp_full_match(f[9], '[0-9]{1,18}([.][0-9]{1,2})?') THEN f[9]::DECIMAL(20,2) ELSE 0 END AS amount_out
  FROM split WHERE len(f) = 13
)
SELECT member_id, month, count(*) AS lines, sum(amount_in) AS total_in, sum(amount_out) AS total_out,
       arg_max(balance, struct_pack(a := made, b := balance)) AS closing_balance
FROM amounts GROUP BY 1, 2
