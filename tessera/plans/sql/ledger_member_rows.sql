-- All cells of the ledger rows whose f:member_id cell is one of the members asked for.
, cells AS (
  SELECT k.row_key_hex, m.family, m.qualifier, k.f[m.position + 1] AS value FROM keyed k CROSS JOIN mapping m
)
SELECT o.value AS member_id, c.* FROM cells c
JOIN cells o ON o.row_key_hex = c.row_key_hex AND o.family = 'f' AND o.qualifier = 'member_id' AND o.value IN ({members})
