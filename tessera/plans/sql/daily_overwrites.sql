-- Accepted daily lines lost to a later line of the same key, with the winning line's position.
, keyed AS (
  SELECT source_file, byte_offset, f[8] || '_' || substr(f[3], 1, 10) || '_' || f[2] AS row_key
  FROM classified WHERE reason IS NULL
), winners AS (
  SELECT row_key, arg_max(source_file, (source_file, byte_offset)) AS winner_file,
         arg_max(byte_offset, (source_file, byte_offset)) AS winner_offset
  FROM keyed GROUP BY row_key
)
SELECT k.source_file, k.byte_offset, k.row_key, w.winner_file, w.winner_offset
FROM keyed k JOIN winners w USING (row_key)
WHERE (k.source_file, k.byte_offset) <> (w.winner_file, w.winner_offset)
