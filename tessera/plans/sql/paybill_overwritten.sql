-- Accepted records that lost to a later record of the same natural key.
WITH acc AS (
  SELECT DISTINCT account_detail_id, year, month, source_id || '_' || member_id AS row_key
  FROM paybill_details
  WHERE source_id IS NOT NULL AND source_id <> '' AND member_id IS NOT NULL AND member_id <> ''
), win AS (
  SELECT row_key, arg_max(account_detail_id, (year, month, account_detail_id)) AS winner_id FROM acc GROUP BY row_key
)
SELECT DISTINCT a.account_detail_id, a.row_key, w.winner_id
FROM acc a JOIN win w USING (row_key) WHERE a.account_detail_id <> w.winner_id
