"""tessera: load, key, lay out, index and read wide-column cell tables with Spark.

Records from CSV, TSV, ORC or Parquet become cells (row_key, family, qualifier, value) under
natural, dated, hashed or salted row keys. Repeated writes resolve to the latest version;
tables are written as key-sorted Parquet in balanced, non-overlapping key ranges; secondary
indexes map values back to row keys. Everything runs as DataFrame plans.
"""

__version__ = "0.1.0"
