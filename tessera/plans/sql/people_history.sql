-- Each person's values after every load that touched them, then one row for each run without a change.
WITH cells AS (
  SELECT * FROM contact_cells UNION SELECT * FROM contact_puts
), own AS (
  SELECT * FROM cells WHERE family = 'attribute' AND qualifier IN ('email', 'phone', 'name', 'city', 'note', 'nickname')
), held AS (
  SELECT p.row_key, p.batch,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'email'), 'v') AS email,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'phone'), 'v') AS phone,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'name'), 'v') AS name,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'city'), 'v') AS city,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'note'), 'v') AS note,
         struct_extract(max({'b': c.batch, 's': c.seq, 'v': c.value}) FILTER (c.qualifier = 'nickname'), 'v') AS nickname
  FROM (SELECT DISTINCT row_key, batch FROM own) p JOIN own c ON c.row_key = p.row_key AND c.batch <= p.batch
  GROUP BY p.row_key, p.batch
), compared AS (
  SELECT *, [email, phone, name, city, note, nickname] AS now, lag([email, phone, name, city, note, nickname]) OVER w AS before
  FROM held WINDOW w AS (PARTITION BY row_key ORDER BY batch)
)
SELECT row_key, batch AS valid_from, lead(batch) OVER (PARTITION BY row_key ORDER BY batch) AS valid_to,
       email, phone, name, city, note, nickname
FROM compared WHERE now IS DISTINCT FROM before
