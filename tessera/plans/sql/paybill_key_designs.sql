-- Keys and records in ten equal-depth ranges of the keys of each of four designs (keys as hex, which sorts like bytes).
, designs AS (
  SELECT 'natural' AS design, hex(natural_key) AS k, records FROM keys
  UNION ALL SELECT 'digest', hex(md5(natural_key) || '|' || natural_key), records FROM keys
  UNION ALL SELECT 'salted', hex(salt || ':' || natural_key), records FROM salted
  UNION ALL SELECT 'hashed', hex(substr(md5(unhex(printf('%08x%08x', account_detail_id & 4294967295, t & 4294967295))), 1, 8))
                             || printf('%016X', account_detail_id), 1 FROM records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY design ORDER BY k) AS r, count(*) OVER (PARTITION BY design) // 10 AS step FROM designs
), counted AS (
  SELECT design, least(r // step, 9) AS region, count(*) AS keys, sum(records) AS records FROM ranked GROUP BY ALL
)
SELECT design, region::INTEGER AS region, coalesce(keys, 0)::BIGINT AS keys, coalesce(records, 0)::BIGINT AS records
FROM (SELECT DISTINCT design FROM designs) CROSS JOIN range(10) t(region) LEFT JOIN counted USING (design, region)
