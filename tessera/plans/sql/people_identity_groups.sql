-- Everyone with the least row key reachable over emails or phones that 2 to 10 people hold.
SELECT row_key, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
  WITH RECURSIVE held AS (
    SELECT qualifier, value, row_key FROM resolved
    WHERE family = 'attribute' AND qualifier IN ('email', 'phone') AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY qualifier, value) BETWEEN 2 AND 10
  ),
  links AS (SELECT DISTINCT a.row_key AS a, b.row_key AS b FROM held a JOIN held b USING (qualifier, value)),
  reached AS (
    SELECT DISTINCT row_key, row_key AS other FROM resolved
    UNION
    SELECT reached.row_key, links.b FROM reached JOIN links ON links.a = reached.other
  )
  SELECT row_key, min(other) AS group_id FROM reached GROUP BY row_key
)
