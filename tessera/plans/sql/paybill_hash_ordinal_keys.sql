-- Per accepted record id: spread key, natural key, then the id's ordinal within its key.
SELECT account_detail_id, ordinal::INTEGER AS ordinal,
       hex(substr(md5(unhex(printf('%08x%08x', account_detail_id & 4294967295, t & 4294967295))), 1, 8))
       || printf('%016X', account_detail_id) || hex(natural_key) || printf('%08X', ordinal) AS row_key_hex
FROM (SELECT *, row_number() OVER (PARTITION BY natural_key ORDER BY account_detail_id) AS ordinal FROM records)
