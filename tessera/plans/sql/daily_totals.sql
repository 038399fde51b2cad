-- Distinct lines that came in time in at least one file, summed per source and day.
WITH split AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f,
         regexp_extract(source_file, 'year=([0-9]+)', 1)::INT * 12 + regexp_extract(source_file, 'month=([0-9]+)', 1)::INT AS file_month
  FROM daily_lines
),
timed AS (
  SELECT DISTINCT line, f FROM split
  WHERE len(f) >= 11 AND f[2] <> '' AND f[8] <> '' AND regexp_matches(f[3], '^[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}')
    AND file_month - (try_cast(f[3][1:4] AS INT) * 12 + try_cast(f[3][6:7] AS INT)) <= 3
),
amounts AS (
  SELECT f[8] AS source_id, f[3][1:10] AS day, upper(f[4]) AS kind,
         CASE WHEN regexp_full_match(f[5], '[0-9]{1,18}([.][0-9]{1,2})?') THEN f[5]::DECIMAL(20,2) ELSE 0 END AS amount
  FROM timed
)
SELECT source_id, day, count(*) AS lines, sum(CASE WHEN kind = 'IN' THEN amount ELSE 0 END) AS amount_in,
       sum(CASE WHEN kind = 'OUT' THEN amount ELSE 0 END) AS amount_out
FROM amounts GROUP BY 1, 2
