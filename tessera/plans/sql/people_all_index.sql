-- Non-unique email and phone indexes: every distinct (value, source key).
SELECT DISTINCT 'people-' || qualifier AS index_table, value AS row_key, 'INDEX' AS family, 'ROW' AS qualifier,
       row_key AS value
FROM resolved WHERE family = 'attribute' AND qualifier IN ('email', 'phone') AND value <> ''
