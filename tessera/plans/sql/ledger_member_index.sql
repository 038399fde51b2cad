-- Non-unique member_id index over the loaded ledger lines.
SELECT 'dmbout-member_id' AS index_table, k.f[m.position + 1] AS member_id, k.row_key_hex
FROM keyed k JOIN mapping m ON m.family = 'f' AND m.qualifier = 'member_id'
WHERE k.f[m.position + 1] <> ''
