-- Non-unique index of the wide payment table by member_id: every (member, row key).
SELECT DISTINCT 'paybill-member_id' AS index_table, member_id AS row_key, 'INDEX' AS family, 'ROW' AS qualifier,
       row_key AS value
FROM text WHERE member_id <> ''
