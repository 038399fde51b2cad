-- Stored wide cells (loads before 2026-06) of the keys the 2026-06 records write.
SELECT * FROM (
  SELECT row_key,
         CASE WHEN qualifier IN ('account_detail_id', 'member_id', 'detail_create_date', 'balance_type',
                                 'detail_amount', 'out_trade_no', 'trade_no', 'source_id', 'trade_desc',
                                 'detail_desc', 'accountreqcode', 'trade_type') THEN 'b' ELSE 'd' END AS family,
         qualifier, value
  FROM (UNPIVOT text ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value))
WHERE row_key IN (SELECT source_id || '_' || member_id FROM paybill_details
                  WHERE year = 2026 AND month = 6 AND source_id <> '' AND member_id <> '')
