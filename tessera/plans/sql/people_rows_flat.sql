-- One row per key with email, phone, name and city as columns.
SELECT row_key,
       max(value) FILTER (WHERE family = 'attribute' AND qualifier = 'email') AS email,
       max(value) FILTER (WHERE family = 'attribute' AND qualifier = 'phone') AS phone,
       max(value) FILTER (WHERE family = 'attribute' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'attribute' AND qualifier = 'city') AS city
FROM resolved GROUP BY row_key
