-- Per month folder and member (third field), ledger lines read, accepted and rejected.
SELECT TRY_CAST(regexp_extract(source_file, 'year=(\d{4})', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(source_file, 'month=(\d{2})', 1) AS INTEGER) AS month,
       coalesce(f[3], '') AS member_id,
       count(*) AS lines_read,
       count(*) FILTER (WHERE len(f) = 13) AS lines_accepted,
       count(*) FILTER (WHERE len(f) <> 13) AS lines_rejected
FROM (SELECT source_file, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ledger_lines)
GROUP BY ALL
