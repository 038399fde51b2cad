-- Every accepted record with the partition numbered by its key's salt.
SELECT r.account_detail_id, r.natural_key, s.salt::INTEGER AS partition_id
FROM records r JOIN salted s USING (natural_key)
