-- Exact equal-depth split keys for 10 regions over the distinct natural keys.
SELECT (r // (n // 10))::INTEGER AS split_no, natural_key AS split_key
FROM (SELECT natural_key, row_number() OVER (ORDER BY natural_key) AS r, count(*) OVER () AS n FROM keys)
WHERE r % (n // 10) = 0 AND r // (n // 10) BETWEEN 1 AND 9
