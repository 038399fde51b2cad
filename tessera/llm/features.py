"""Hashed byte n-grams of a text, for the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ngram_buckets(text: bytes | None, sizes: Sequence[int], bits: int) -> np.ndarray:
    """The bucket, 0 to 2^bits - 1, of each n-gram of ``text`` between two spaces, repeats included.

    An empty text has the n-grams of two spaces, as far as they fit; a null text is empty.
    """
    b = np.frombuffer(b" " + (text or b"") + b" ", np.uint8).astype(np.uint32)
    found, rolling = [], np.zeros(len(b) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + b[size - 1 :] + np.uint32(1)
        if size in sizes:
            mixed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - bits))
    return np.concatenate(found).astype(np.int32)


def spread(values: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` of the values, taken at even steps over their whole length."""
    return values if len(values) <= most else values[np.linspace(0, len(values) - 1, most).astype(np.int64)]


def examples_of(texts: DataFrame, features: Callable[[bytes], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The int32 features and the labels of one text of each ``example`` in ``(example, text, label)``.

    Each task sends an example once, however often it is repeated, so what the driver gets depends on
    the number of examples and tasks, not of rows. The order is that of the example numbers.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = []
            for row, example in enumerate(batch.column(0).to_pylist()):
                if example not in seen:
                    seen.add(example)
                    new.append(row)
            own = batch.take(pa.array(new, pa.int64()))
            found = pa.array([features(t.as_py() or b"").astype(np.int32).tobytes() for t in own.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column(0), found, own.column(2)], ["example", "features", "label"])

    rows = texts.select("example", F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(compute, "example bigint, features binary, label int").toArrow()
    once = np.unique(found.column("example").to_numpy(), return_index=True)[1]
    found = found.take(pa.array(once, pa.int64()))
    return [np.frombuffer(x.as_py(), np.int32) for x in found.column("features")], found.column("label").to_numpy().astype(np.int32)
