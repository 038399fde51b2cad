-- Cells that only one of two tables holds, or whose values differ.
SELECT row_key, family, qualifier, o.value AS original_value, c.value AS copy_value
FROM ({original}) o FULL JOIN ({copy}) c USING (row_key, family, qualifier)
WHERE o.value IS DISTINCT FROM c.value
