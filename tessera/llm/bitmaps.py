"""A bitmap of hashes, to tell which rows can have a partner before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 27  # 16 MB


def with_mark(rows: DataFrame, members: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with ``name``: true if ``column`` is one of those of ``members``, and seldom otherwise.

    ``column`` is a 64-bit hash. The bitmap has one bit for each remainder of it, in at most 4096
    rows of 4 KB, however many members there are; the more of them, the more other rows are marked.
    """
    slot = F.pmod(column, F.lit(BITMAP_BITS))
    bits = members.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    asked = rows.withColumns({"_bucket": F.bitmap_bucket_number(slot), "_bit": F.bitmap_bit_position(slot)})
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    mark = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return asked.join(F.broadcast(bits), "_bucket", "left").select(*rows.columns, mark.alias(name))
