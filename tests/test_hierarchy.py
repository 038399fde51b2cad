"""Ways up a hierarchy against walking them one by one."""

import random

import pytest

from tessera.operators.hierarchy import climb


def walk(parents):
    out = {}
    for node in parents:
        seen, at = [node], parents[node]
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at]
        if at in seen:
            out[node] = (None, None, None, None)
        else:
            out[node] = (seen[-1], at, len(seen), " > ".join(reversed([f"n{s}" for s in seen])))
    return out


# A tree, a long chain, an orphan, nodes that lead into cycles, and a node that is its own parent.
TREE = {k: k // 3 if k > 2 else None for k in range(1, 90)}
CHAIN = {k: k - 1 for k in range(1001, 1100)}
CYCLES = {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 6, 8: 99, 9: None, 10: 9}
RANDOM = {k: random.Random(k).randrange(-50, 400) for k in range(400)}


@pytest.mark.parametrize("parents", [TREE, CHAIN, CYCLES, RANDOM, {}], ids=["tree", "chain", "cycles", "random", "none"])
def test_ways(spark, parents):
    df = spark.createDataFrame([(n, p, f"n{n}") for n, p in parents.items()], "id bigint, pid bigint, name string")
    got = {r["node"]: (r["top"], r["beyond"], r["depth"], r["path"]) for r in climb(df, "id", "pid", "name").collect()}
    assert got == walk(parents)
    plain = {r["node"]: (r["top"], r["beyond"], r["depth"]) for r in climb(df, "id", "pid").collect()}
    assert plain == {n: way[:3] for n, way in walk(parents).items()}
