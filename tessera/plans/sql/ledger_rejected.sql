-- Ledger lines the 13-field rule rejects, with their field count.
SELECT source_file, byte_offset, line, len(string_split(regexp_replace(line, ',+$', ''), ','))::INTEGER AS fields
FROM ledger_lines WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) <> 13
