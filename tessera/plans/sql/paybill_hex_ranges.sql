-- Distinct keys per equal-width range of the 64-bit md5-prefix space (4 ranges).
SELECT b.region::INTEGER AS region, b.start_hex, count(k.natural_key)::BIGINT AS keys
FROM (VALUES (0, '0000000000000000'), (1, '3fffffffffffffff'), (2, '7ffffffffffffffe'), (3, 'bffffffffffffffd'))
     b(region, start_hex)
LEFT JOIN (
  SELECT natural_key,
         (p >= '3fffffffffffffff')::INTEGER + (p >= '7ffffffffffffffe')::INTEGER + (p >= 'bffffffffffffffd')::INTEGER
           AS region
  FROM (SELECT natural_key, substr(md5(natural_key), 1, 16) AS p FROM keys)) k USING (region)
GROUP BY ALL
