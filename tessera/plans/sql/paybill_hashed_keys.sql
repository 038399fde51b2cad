-- Per distinct record id: its 16-byte spread key from (id, modify time in ms) in hex.
SELECT DISTINCT account_detail_id,
       hex(substr(md5(unhex(printf('%08x%08x', account_detail_id & 4294967295, t & 4294967295))), 1, 8))
       || printf('%016X', account_detail_id) AS row_key_hex
FROM (SELECT account_detail_id, coalesce(epoch_us(detail_modify_date) // 1000, 0) AS t FROM paybill_details)
