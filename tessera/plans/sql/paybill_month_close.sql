-- Amounts per source and month of creation, in all and as far as they came in a later month's file.
WITH records AS (
  SELECT DISTINCT account_detail_id, coalesce(source_id, '') AS source_id, upper(balance_type) AS kind,
         coalesce(detail_amount, 0) AS amount, printf('%04d-%02d', year, month) AS file_month,
         CASE WHEN regexp_full_match(left(detail_create_date, 7), '[0-9]{4}[-/](0[1-9]|1[0-2])')
              THEN replace(left(detail_create_date, 7), '/', '-') ELSE '' END AS created_month
  FROM paybill_details
),
marked AS (SELECT *, created_month <> '' AND file_month > created_month AS late FROM records)
SELECT source_id, created_month, count(*) AS records,
       coalesce(sum(amount) FILTER (kind = 'IN'), 0) AS amount_in,
       coalesce(sum(amount) FILTER (kind = 'OUT'), 0) AS amount_out,
       count(*) FILTER (late) AS late_records,
       coalesce(sum(amount) FILTER (late AND kind = 'IN'), 0) AS late_in,
       coalesce(sum(amount) FILTER (late AND kind = 'OUT'), 0) AS late_out
FROM marked GROUP BY 1, 2
