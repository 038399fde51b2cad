-- Stored people whose email equals an email of the incoming batch.
SELECT p.email, e.row_key, n.value AS name
FROM (SELECT DISTINCT value AS email FROM contact_puts WHERE qualifier = 'email' AND value <> '') p
JOIN resolved e ON e.family = 'attribute' AND e.qualifier = 'email' AND e.value = p.email
LEFT JOIN resolved n ON n.row_key = e.row_key AND n.family = 'attribute' AND n.qualifier = 'name'
