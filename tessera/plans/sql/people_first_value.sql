-- Per key, the value of the least (family, qualifier) cell.
SELECT row_key, arg_min(value, family || chr(0) || qualifier) AS value FROM resolved GROUP BY row_key
