"""Exact order statistics without sorting: the keys at given ranks, found by narrowing ranges."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import stored

PIVOTS = 512  # a range is cut into about so many parts at a time
SORTED_KEYS = 100_000  # ranges with at most so many keys are sorted


def keys_at_ranks(keys: DataFrame, group: str, key: str, ranks: Mapping[object, Sequence[int]]) -> dict[object, list]:
    """For each group, the keys at the given 1-based ``ranks`` of its keys, which must be distinct.

    Every pass cuts the ranges that hold a wanted rank at a few hundred of their own keys and counts the
    keys between them. Only the parts with a wanted rank go on to the next pass, so after the first pass
    hardly any key is read again. What is left, one short range for each rank, is sorted. The driver sees
    the counts and cuts, not the keys. A rank beyond the number of keys is an error.
    """
    spark = keys.sparkSession
    groups = list(ranks)
    wanted = {(k, rank): (k, rank) for k, g in enumerate(groups) for rank in ranks[g]}  # answer -> its range and the rank there
    if not wanted:
        return {g: [] for g in groups}
    types = {c: keys.schema[c].dataType.simpleString() for c in (group, key)}
    numbers = spark.createDataFrame(list(enumerate(groups)), f"_range int, _group {types[group]}")
    rows = keys.select(F.col(group).alias("_group"), F.col(key).alias("_key")).join(F.broadcast(numbers), "_group").select("_range", "_key")
    sizes = {r[0]: r[1] for r in rows.groupBy("_range").count().collect()}
    for k, rank in wanted:
        if not 1 <= rank <= sizes.get(k, 0):
            raise ValueError(f"no rank {rank} among {sizes.get(k, 0)} keys of group {groups[k]}")
    turn = 0
    while any(sizes[part] > SORTED_KEYS for part, _ in wanted.values()):
        open_ = sorted({part for part, _ in wanted.values()})
        steps = spark.createDataFrame([(part, max(1, sizes[part] // PIVOTS)) for part in open_ if sizes[part] > SORTED_KEYS], "_range int, _step bigint")
        picked = rows.join(F.broadcast(steps), "_range").where(F.pmod(F.xxhash64(F.lit(turn), "_key"), "_step") == 0)
        cuts = picked.groupBy("_range").agg(F.array_sort(F.collect_list("_key")).alias("_cuts"))
        # At most a few hundred keys of each range, and few ranges: both fit every task.
        cut = rows.join(F.broadcast(cuts), "_range", "left").withColumn("_part", parts_below("_key", "_cuts"))
        counts = defaultdict(dict)
        for r in cut.groupBy("_range", "_part").count().collect():
            counts[r["_range"]][r["_part"]] = r["count"]
        named, left = {}, {}
        for answer, (part, rank) in wanted.items():
            own = sorted(counts[part].items())
            sums = [0, *accumulate(n for _, n in own)]
            at = bisect_right(sums, rank - 1) - 1
            number = named.setdefault((part, own[at][0]), len(named))
            left[answer] = (number, rank - sums[at])
        sizes = {number: counts[part][piece] for (part, piece), number in named.items()}
        wanted = left
        names = spark.createDataFrame([(*place, number) for place, number in named.items()], "_range int, _part int, _next int")
        rows = stored(cut.join(F.broadcast(names), ["_range", "_part"]).select(F.col("_next").alias("_range"), "_key"), "narrowed-keys")
        turn += 1
    asked = spark.createDataFrame(sorted(set(wanted.values())), "_range int, _rank int")
    lists = rows.join(F.broadcast(asked.select("_range").distinct()), "_range").groupBy("_range").agg(F.array_sort(F.collect_list("_key")).alias("_keys"))
    found = lists.join(F.broadcast(asked), "_range").select("_range", "_rank", F.get("_keys", F.col("_rank") - 1)).collect()
    place = {(r[0], r[1]): r[2] for r in found}
    return {g: [place[wanted[k, rank]] for rank in ranks[g]] for k, g in enumerate(groups)}


def parts_below(key: str, cuts: str):
    """How many of the sorted ``cuts`` are <= the key; 0 if there are none."""
    steps = F.lit([1 << k for k in reversed(range(14))])
    fits = lambda at, step: (at + step <= F.size(cuts)) & (F.get(F.col(cuts), at + step - 1) <= F.col(key))
    return F.when(F.col(cuts).isNull(), 0).otherwise(F.aggregate(steps, F.lit(0), lambda at, step: F.when(fits(at, step), at + step).otherwise(at)))
