-- Ledger cells with the key range they fall in under 10 equal-depth splits of the distinct keys.
, ranked AS (
  SELECT row_key_hex, row_number() OVER (ORDER BY row_key_hex) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT row_key_hex FROM keyed)
), splits AS (
  SELECT row_key_hex AS split FROM ranked WHERE r % (n // 10) = 0 AND r // (n // 10) BETWEEN 1 AND 9
)
SELECT (SELECT count(*) FROM splits WHERE split <= k.row_key_hex) AS region,
       k.row_key_hex, m.family, m.qualifier, k.f[m.position + 1] AS value
FROM keyed k CROSS JOIN mapping m
