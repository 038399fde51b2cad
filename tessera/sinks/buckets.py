"""Tables in buckets of their key, whose rows can be put together again without a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_buckets(df: DataFrame, path: str, key: str = "row_key", buckets: int | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in buckets of ``key``, sorted by it; returns the stored rows.

    Grouping or joining the result by ``key`` needs no exchange, as all rows of a key lie in one
    bucket. Use it for keys that few rows share, such as the cells of a resolved table. By default
    there is a bucket for each shuffle partition, so rows that an aggregate on ``key`` has just made
    are written where they are, with one file for each bucket.

    Only a catalog can tell Spark about buckets. The table's entry there is dropped once it is read;
    the files stay.
    """
    spark = df.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
