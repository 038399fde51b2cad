-- Wide cells with the number of their range among ten of equal depth.
WITH cells AS ({wide_cells}),
ranked AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key) AS rank, count(*) OVER () // 10 AS step
  FROM (SELECT DISTINCT row_key FROM cells)
),
splits AS (SELECT row_key AS split FROM ranked WHERE rank % step = 0 AND rank // step BETWEEN 1 AND 9)
SELECT (SELECT count(*) FROM splits WHERE split <= cells.row_key)::INTEGER AS region, cells.* FROM cells
