-- Shared prefix: category lines cut at tabs into at most seven fields (the seventh keeps the rest).
WITH parts AS (
  SELECT source_file, byte_offset, line, string_split(line, chr(9)) AS p FROM category_lines
), split AS (
  SELECT source_file, byte_offset, line, least(len(p), 7) AS n,
         CASE WHEN len(p) > 7 THEN list_concat(p[1:6], [array_to_string(p[7:], chr(9))]) ELSE p END AS f
  FROM parts
)
