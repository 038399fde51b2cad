-- Per accepted record id: spread key followed by the natural key's UTF-8 bytes, in hex.
SELECT account_detail_id,
       hex(substr(md5(unhex(printf('%08x%08x', account_detail_id & 4294967295, t & 4294967295))), 1, 8))
       || printf('%016X', account_detail_id) || hex(natural_key) AS row_key_hex
FROM records
