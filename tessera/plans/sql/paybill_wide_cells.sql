-- The resolved wide payment table as cells: 48 per natural key, basic fields in b, the rest in d.
SELECT row_key,
       CASE WHEN qualifier IN ('account_detail_id', 'member_id', 'detail_create_date', 'balance_type',
                               'detail_amount', 'out_trade_no', 'trade_no', 'source_id', 'trade_desc',
                               'detail_desc', 'accountreqcode', 'trade_type') THEN 'b' ELSE 'd' END AS family,
       qualifier, value
FROM (UNPIVOT text ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)
