"""Connected components of chains, stars and mixed links."""

import pytest

from tessera.operators.graph import connected_components


@pytest.mark.parametrize("links, wanted", [
    ([], {}),
    ([(None, 1), (2, 2)], {}),
    ([(i + 1, i) for i in range(70)], dict.fromkeys(range(71), 0)),
    ([(500, i) for i in range(40)] + [(90, 91), (91, 90)], dict.fromkeys([500, *range(40)], 0) | {90: 90, 91: 90}),
])
def test_components(spark, links, wanted):
    df = spark.createDataFrame(links, "x bigint, y bigint")
    assert {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()} == wanted


def test_text_nodes(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "z")], "x string, y string")
    got = {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}
