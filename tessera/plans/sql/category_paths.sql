-- Each category's way up to its top ancestor, walked step by step.
WITH RECURSIVE parts AS (
  SELECT source_file, byte_offset, string_split(line, chr(9)) AS p FROM category_lines
), nodes AS (
  SELECT p[1] AS id, p[2] AS name, p[4] AS pid FROM parts WHERE len(p) >= 7
  QUALIFY row_number() OVER (PARTITION BY p[1] ORDER BY p[6] DESC, source_file DESC, byte_offset DESC) = 1
), walk AS (
  SELECT id AS start, id, pid, 1 AS depth, name AS path, [id] AS seen FROM nodes
  UNION ALL
  SELECT w.start, n.id, n.pid, w.depth + 1, n.name || ' > ' || w.path, list_append(w.seen, n.id)
  FROM walk w JOIN nodes n ON n.id = w.pid WHERE w.pid <> '0' AND NOT list_contains(w.seen, n.id)
), ends AS (
  SELECT *, CASE WHEN pid = '0' THEN 'rooted' WHEN pid IN (SELECT id FROM nodes) THEN 'cycle' ELSE 'orphan' END AS status
  FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1
)
SELECT start AS id, status, CASE WHEN status <> 'cycle' THEN id END AS top_id,
       CASE WHEN status <> 'cycle' THEN depth END AS depth, CASE WHEN status <> 'cycle' THEN path END AS path
FROM ends
