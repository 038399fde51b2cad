"""Keys at given ranks against a plain sort."""

import pytest

from tessera.operators import selection


@pytest.mark.parametrize("sorted_keys,pivots", [(100_000, 512), (20, 4)])
def test_keys_at_ranks(spark, monkeypatch, sorted_keys, pivots):
    monkeypatch.setattr(selection, "SORTED_KEYS", sorted_keys)
    monkeypatch.setattr(selection, "PIVOTS", pivots)
    keys = {"a": [f"{k * 7919 % 1000:03d}é{k}" for k in range(1000)], "b": [chr(0x20 + k) for k in range(30)], "c": ["only"]}
    rows = [(g, k.encode()) for g, own in keys.items() for k in own]
    ranks = {"a": [1, 2, 500, 1000], "b": [30, 7, 7], "c": [1]}
    got = selection.keys_at_ranks(spark.createDataFrame(rows, "g string, k binary"), "g", "k", ranks)
    assert {g: [bytes(k) for k in found] for g, found in got.items()} == {g: [sorted(k.encode() for k in keys[g])[r - 1] for r in ranks[g]] for g in keys}


def test_rank_beyond_the_keys(spark):
    with pytest.raises(ValueError):
        selection.keys_at_ranks(spark.createDataFrame([("a", 1)], "g string, k bigint"), "g", "k", {"a": [2]})
