-- Every distinct cell version with its place in the total order, newest version of a cell first.
SELECT row_number() OVER (ORDER BY row_key, family, qualifier, batch DESC, seq DESC) AS position,
       row_key, family, qualifier, batch, seq, value
FROM (SELECT DISTINCT row_key, family, qualifier, batch, seq, value FROM {cells})
