-- Unique email and phone indexes: the greatest source key per value.
SELECT 'people-' || qualifier AS index_table, value AS row_key, 'INDEX' AS family, 'ROW' AS qualifier,
       max(row_key) AS value
FROM resolved WHERE family = 'attribute' AND qualifier IN ('email', 'phone') AND value <> ''
GROUP BY ALL
