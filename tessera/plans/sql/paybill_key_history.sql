-- Every accepted record version of each natural key in (year, month, id) order, winner marked.
SELECT natural_key, account_detail_id, year, month, version_no::INTEGER AS version_no, versions,
       version_no = versions AS is_winner
FROM (
  SELECT *, row_number() OVER (PARTITION BY natural_key ORDER BY year, month, account_detail_id) AS version_no,
         count(*) OVER (PARTITION BY natural_key) AS versions
  FROM (SELECT DISTINCT source_id || '_' || member_id AS natural_key, account_detail_id, year, month
        FROM paybill_details
        WHERE source_id IS NOT NULL AND source_id <> '' AND member_id IS NOT NULL AND member_id <> ''))
