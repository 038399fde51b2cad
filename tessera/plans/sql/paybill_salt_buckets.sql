-- Records and keys per salt bucket, all 45 buckets.
SELECT b.salt, coalesce(sum(s.records), 0)::BIGINT AS records, count(s.natural_key)::BIGINT AS keys
FROM (SELECT lpad(i::VARCHAR, 2, '0') AS salt FROM range(45) t(i)) b LEFT JOIN salted s USING (salt)
GROUP BY b.salt
