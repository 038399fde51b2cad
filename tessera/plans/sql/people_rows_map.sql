-- One row per key: the attribute family as a map of qualifier to value.
SELECT row_key, map_from_entries(list((qualifier, value) ORDER BY qualifier) FILTER (WHERE family = 'attribute')) AS attribute
FROM resolved GROUP BY row_key
