-- Shared prefix: accepted payment records, their natural key, the winner per key rendered as text.
WITH accepted AS (
  SELECT *, source_id || '_' || member_id AS row_key
  FROM {records}
  WHERE source_id IS NOT NULL AND source_id <> '' AND member_id IS NOT NULL AND member_id <> ''
),
winners AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY year DESC, month DESC, account_detail_id DESC) = 1
),
typed AS (
  SELECT * EXCLUDE (year, month, row_key)
         REPLACE (strftime(detail_modify_date, '%Y-%m-%d %H:%M:%S.%f') AS detail_modify_date),
         row_key
  FROM winners
),
text AS (
  SELECT row_key, coalesce(COLUMNS(* EXCLUDE (row_key))::VARCHAR, '') FROM typed
)
