-- The 12 basic fields of typed records in family b, keyed by source, day and member.
WITH text AS (
  SELECT year, month, account_detail_id AS id,
         account_detail_id::VARCHAR AS account_detail_id, coalesce(member_id, '') AS member_id,
         coalesce(detail_create_date, '') AS detail_create_date, coalesce(balance_type, '') AS balance_type,
         coalesce(detail_amount::VARCHAR, '') AS detail_amount, coalesce(out_trade_no, '') AS out_trade_no,
         coalesce(trade_no, '') AS trade_no, coalesce(source_id, '') AS source_id,
         coalesce(trade_desc, '') AS trade_desc, coalesce(detail_desc, '') AS detail_desc,
         coalesce(accountreqcode, '') AS accountreqcode, coalesce(trade_type, '') AS trade_type
  FROM paybill_details
), winners AS (
  SELECT source_id || '_' || substr(detail_create_date, 1, 10) || '_' || member_id AS row_key, *
  FROM text
  WHERE member_id <> '' AND detail_create_date <> '' AND source_id <> '' AND length(detail_create_date) >= 10
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY year DESC, month DESC, id DESC) = 1
)
SELECT row_key, 'b' AS family, qualifier, value
FROM (UNPIVOT (SELECT * EXCLUDE (year, month, id) FROM winners)
      ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)
