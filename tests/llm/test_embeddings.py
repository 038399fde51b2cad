"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tessera.llm import embeddings


@pytest.mark.parametrize("cell, own, other", [(16, 8, 8), (4096, 4096, 32768)])
def test_all_pairs(spark, monkeypatch, cell, own, other):
    for name, value in (("CELL", cell), ("OWN_SLICE", own), ("OTHER_SLICE", other)):
        monkeypatch.setattr(embeddings, name, value)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 40))
    near = [b + rng.normal(size=40) * s for b in base[:20] for s in (0.05, 0.2, 0.25, 0.3)]
    vectors = [*base, *near, *[base[0]] * 30, base[1] * 1e-3, base[2] * 500]
    # Made-up odd vectors: they link with nothing, as does one of another length.
    odd = [None, [], [0.0] * 40, [None, *[1.0] * 39], [float("nan")] * 40, [float("inf"), *[0.0] * 39], [1.0, 2.0]]
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(vectors)] + [(1000 + k, v, 1) for k, v in enumerate(odd)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, row int")).collect()

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    wanted = {k: (int(linked[k].sum()) - 1, int(np.flatnonzero(reach[k])[0])) for k in range(len(vectors))}
    wanted |= {1000 + k: (0, 1000 + k) for k in range(len(odd))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == wanted
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embeddings.near_duplicate_vectors(none).count() == 0
