-- Category lines giving fewer than seven fields, with their field count.
SELECT source_file, byte_offset, line, n::INTEGER AS fields FROM split WHERE n < 7
