-- Per (year, month): records read, accepted, rejected and distinct accepted keys.
SELECT year, month, count(*) AS records_read,
       count(*) FILTER (WHERE ok) AS records_accepted, count(*) FILTER (WHERE NOT ok) AS records_rejected,
       count(DISTINCT source_id || '_' || member_id) FILTER (WHERE ok) AS distinct_keys
FROM (SELECT *, coalesce(source_id <> '' AND member_id <> '', false) AS ok FROM paybill_details)
GROUP BY year, month
