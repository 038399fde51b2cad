-- Basic payment lines the daily load drops, with the first rule broken.
SELECT source_file, byte_offset, line, reason FROM classified WHERE reason IS NOT NULL
