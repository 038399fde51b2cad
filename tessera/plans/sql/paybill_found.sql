-- Records matching each search; a time of under 10 characters has no day.
WITH records AS (
  SELECT DISTINCT account_detail_id, member_id, detail_create_date, source_id, balance_type, detail_amount,
         CASE WHEN length(detail_create_date) >= 10 THEN replace(left(detail_create_date, 10), '/', '-') END AS day
  FROM paybill_details
)
SELECT 'member' AS search, * EXCLUDE (day) FROM records WHERE {member_search}
UNION ALL SELECT 'day', * EXCLUDE (day) FROM records WHERE {day_search}
UNION ALL SELECT 'both', * EXCLUDE (day) FROM records WHERE {both_search}
