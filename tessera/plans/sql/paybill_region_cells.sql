-- Resolved wide cells with the existing key range of their key.
SELECT (SELECT arg_max(region_id, start_key) FROM paybill_regions r WHERE r.start_key <= c.row_key) AS region_id,
       c.row_key, c.family, c.qualifier, c.value
FROM (
  SELECT row_key,
         CASE WHEN qualifier IN ('account_detail_id', 'member_id', 'detail_create_date', 'balance_type',
                                 'detail_amount', 'out_trade_no', 'trade_no', 'source_id', 'trade_desc',
                                 'detail_desc', 'accountreqcode', 'trade_type') THEN 'b' ELSE 'd' END AS family,
         qualifier, value
  FROM (UNPIVOT text ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)) c
