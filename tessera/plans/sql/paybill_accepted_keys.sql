-- Shared prefix: distinct accepted payment records with their natural key, record counts per
-- key, and the string-hash salt (modulus 45) and key range of each key.
WITH records AS (
  SELECT DISTINCT account_detail_id, source_id || '_' || member_id AS natural_key,
         coalesce(epoch_us(detail_modify_date) // 1000, 0) AS t
  FROM paybill_details
  WHERE source_id IS NOT NULL AND source_id <> '' AND member_id IS NOT NULL AND member_id <> ''
), keys AS (
  SELECT natural_key, count(DISTINCT account_detail_id) AS records FROM records GROUP BY natural_key
), hashed AS (
  SELECT natural_key, records,
         list_reduce(list_prepend(0::BIGINT, list_transform(range(1, length(natural_key) + 1),
                     lambda i: unicode(natural_key[i])::BIGINT)),
                     lambda h, u: (h * 31 + u) % 4294967296) AS h
  FROM keys
), salted AS (
  SELECT natural_key, records,
         lpad((abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 45)::VARCHAR, 2, '0') AS salt
  FROM hashed
), regions AS (
  SELECT natural_key, records,
         (SELECT arg_max(region_id, start_key) FROM paybill_regions r WHERE r.start_key <= k.natural_key) AS region_id
  FROM keys k
)
