-- Per basic payment file: lines read, accepted, dropped, and dropped for each rule.
SELECT source_file, count(*) AS lines_read, count(*) FILTER (WHERE reason IS NULL) AS lines_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS lines_dropped,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'empty_member') AS empty_member,
       count(*) FILTER (WHERE reason = 'empty_time') AS empty_time,
       count(*) FILTER (WHERE reason = 'empty_source') AS empty_source,
       count(*) FILTER (WHERE reason = 'short_time') AS short_time
FROM classified GROUP BY source_file
