-- Winning line per category id as seven family-f cells.
, winners AS (
  SELECT f[1] AS row_key, f FROM split WHERE n = 7
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY f[6] DESC, source_file DESC, byte_offset DESC) = 1
), named AS (
  SELECT row_key, f[1] AS id, f[2] AS name, f[3] AS level, f[4] AS pid, f[5] AS ctime, f[6] AS utime, f[7] AS remark
  FROM winners
)
SELECT row_key, 'f' AS family, qualifier, value
FROM (UNPIVOT named ON COLUMNS(* EXCLUDE (row_key)) INTO NAME qualifier VALUE value)
