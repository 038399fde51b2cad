-- Shared prefix: the newest version of every cell of a people cell table.
WITH resolved AS (
  SELECT row_key, family, qualifier, value, batch, seq FROM {cells}
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch DESC, seq DESC, value DESC) = 1
)
