-- Per category file: lines read, kept and dropped by the seven-field rule, and distinct kept ids.
SELECT source_file, count(*) AS lines_read, count(*) FILTER (WHERE n = 7) AS lines_kept,
       count(*) FILTER (WHERE n <> 7) AS lines_dropped, count(DISTINCT f[1]) FILTER (WHERE n = 7) AS distinct_ids
FROM split GROUP BY source_file
