-- Shared prefix: basic payment lines split and classified by the first load rule they break.
WITH split AS (
  SELECT source_file, byte_offset, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM daily_lines
), classified AS (
  SELECT *, CASE WHEN len(f) < 11 THEN 'too_few_fields'
                 WHEN coalesce(f[2], '') = '' THEN 'empty_member'
                 WHEN coalesce(f[3], '') = '' THEN 'empty_time'
                 WHEN coalesce(f[8], '') = '' THEN 'empty_source'
                 WHEN length(f[3]) < 10 THEN 'short_time' END AS reason
  FROM split
)
