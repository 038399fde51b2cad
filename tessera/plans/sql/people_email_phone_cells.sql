-- The visible email and phone cells.
SELECT row_key, family, qualifier, value FROM resolved
WHERE family = 'attribute' AND qualifier IN ('email', 'phone')
