-- Cells of the table of now that the earlier table lacks or holds with another value.
SELECT n.row_key, n.family, n.qualifier, o.value AS old_value, n.value
FROM ({now}) n LEFT JOIN ({before}) o USING (row_key, family, qualifier)
WHERE o.value IS DISTINCT FROM n.value
