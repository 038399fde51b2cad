-- Records, keys and share of records per existing key range.
SELECT p.region_id, coalesce(sum(r.records), 0)::BIGINT AS records, count(r.natural_key)::BIGINT AS keys,
       coalesce(coalesce(sum(r.records), 0) / nullif((SELECT sum(records) FROM keys), 0), 0)::DOUBLE AS share
FROM paybill_regions p LEFT JOIN regions r USING (region_id)
GROUP BY p.region_id
