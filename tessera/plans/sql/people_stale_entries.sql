-- Non-unique index entries of the stored table made stale by the incoming batch.
, merged AS (
  SELECT row_key, family, qualifier, value FROM (SELECT * FROM contact_cells UNION ALL SELECT * FROM contact_puts)
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch DESC, seq DESC, value DESC) = 1
), old_index AS (
  SELECT DISTINCT 'people-' || qualifier AS index_table, value AS indexed_value, row_key AS source_key, qualifier
  FROM resolved WHERE family = 'attribute' AND qualifier IN ('email', 'phone') AND value <> ''
)
SELECT o.index_table, o.indexed_value, o.source_key, coalesce(m.value, '') AS current_value
FROM old_index o LEFT JOIN merged m ON m.row_key = o.source_key AND m.family = 'attribute' AND m.qualifier = o.qualifier
WHERE m.value IS NULL OR m.value <> o.indexed_value
