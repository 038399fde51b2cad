-- Per ledger file: lines read, accepted and rejected by the 13-field rule.
SELECT source_file, count(*) AS lines_read,
       count(*) FILTER (WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) = 13) AS lines_accepted,
       count(*) FILTER (WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) <> 13) AS lines_rejected
FROM ledger_lines GROUP BY source_file
