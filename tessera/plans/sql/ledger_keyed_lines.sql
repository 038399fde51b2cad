-- Shared prefix: accepted 13-field ledger lines, numbered in (source_file, byte_offset) order,
-- with the upper-case hex of their hashed key (load time 1767225600000 ms).
WITH split AS (
  SELECT source_file, byte_offset, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM {lines}
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY source_file, byte_offset) AS id FROM split WHERE len(f) = 13
), keyed AS (
  SELECT *, hex(substr(md5(unhex(printf('%08x%08x', id & 4294967295, 1767225600000 & 4294967295))), 1, 8))
            || printf('%016X', id) AS row_key_hex
  FROM numbered
), mapping AS (
  SELECT family, qualifier, position FROM column_mapping WHERE target_table = 'dmbout'
)
