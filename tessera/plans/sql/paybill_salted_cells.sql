-- Resolved wide cells under salted keys (modulus 45).
, cells AS (
  SELECT row_key,
         CASE WHEN qualifier IN ('account_detail_id', 'member_id', 'detail_create_date', 'balance_type',
                                 'detail_amount', 'out_trade_no', 'trade_no', 'source_id', 'trade_desc',
                                 'detail_desc', 'accountreqcode', 'trade_type') THEN 'b' ELSE 'd' END AS family,
         qualifier, value
  FROM (UNPIVOT text ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)
), hashed AS (
  SELECT DISTINCT row_key,
         list_reduce(list_prepend(0::BIGINT, list_transform(range(1, length(row_key) + 1),
                     lambda i: unicode(row_key[i])::BIGINT)),
                     lambda h, u: (h * 31 + u) % 4294967296) AS h
  FROM cells
), salted AS (
  SELECT row_key, lpad((abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 45)::VARCHAR, 2, '0') AS salt
  FROM hashed
)
SELECT s.salt, s.salt || ':' || c.row_key AS row_key, c.family, c.qualifier, c.value
FROM cells c JOIN salted s USING (row_key)
