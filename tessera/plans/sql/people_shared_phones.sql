-- Phone numbers held by at least two people.
SELECT value AS phone, count(DISTINCT row_key) AS holders, min(row_key) AS first_key, max(row_key) AS last_key
FROM resolved WHERE family = 'attribute' AND qualifier = 'phone' AND value <> ''
GROUP BY value HAVING count(DISTINCT row_key) >= 2
