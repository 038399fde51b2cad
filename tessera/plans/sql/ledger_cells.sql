-- One cell per accepted ledger line and mapping entry.
SELECT k.row_key_hex, m.family, m.qualifier, k.f[m.position + 1] AS value
FROM keyed k CROSS JOIN mapping m
