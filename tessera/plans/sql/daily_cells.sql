-- Winning line per (source, day, member) key as 12 family-b cells.
, winners AS (
  SELECT f[8] || '_' || substr(f[3], 1, 10) || '_' || f[2] AS row_key, f FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY f[8] || '_' || substr(f[3], 1, 10) || '_' || f[2]
                             ORDER BY source_file DESC, byte_offset DESC) = 1
), named AS (
  SELECT row_key, f[1] AS account_detail_id, f[2] AS member_id, f[3] AS detail_create_date, f[4] AS balance_type,
         f[5] AS detail_amount, f[6] AS out_trade_no, f[7] AS trade_no, f[8] AS source_id, f[9] AS trade_desc,
         f[10] AS detail_desc, f[11] AS accountreqcode, coalesce(f[12], '') AS trade_type
  FROM winners
)
SELECT row_key, 'b' AS family, qualifier, value
FROM (UNPIVOT named ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)
