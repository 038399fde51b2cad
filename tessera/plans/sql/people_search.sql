-- Every cell compared with every term; only A-Z and a-z match in either case.
, terms AS (SELECT * FROM (VALUES {terms}) t(term))
SELECT term, row_key, qualifier, value FROM resolved, terms
WHERE family = 'attribute'
  AND contains(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
