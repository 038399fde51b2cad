"""Estimates, range splitting and previews: checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from conftest import duck
from tessera.plans import paybill

ACCEPTED = """
SELECT DISTINCT account_detail_id, source_id || '_' || member_id AS k FROM paybill_details
WHERE source_id <> '' AND member_id <> ''
"""


def exact(folder):
    con = duck(folder)
    rows = con.sql(ACCEPTED).fetchall()
    return Counter(k for _, k in rows)


def test_hot_keys(spark, mid_dir):
    per_key = exact(mid_dir)
    n = sum(per_key.values())
    got = {r["natural_key"]: r["est_records"] for r in paybill.approx_hot_keys(spark, mid_dir).collect()}
    for k, f in per_key.items():
        if f >= 0.01 * n:
            assert k in got and abs(got[k] - f) <= 0.005 * n
        if f < 0.005 * n:
            assert k not in got


def test_distinct_members_within_five_percent(spark, mid_dir):
    con = duck(mid_dir)
    want = dict(con.sql(
        "SELECT source_id, count(DISTINCT member_id) FROM paybill_details "
        "WHERE source_id <> '' AND member_id <> '' GROUP BY 1"
    ).fetchall())
    got = {r["source_id"]: r["members"] for r in paybill.approx_distinct_members(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for s, m in want.items():
        assert abs(got[s] - m) <= 0.05 * m


def test_daily_key_estimate(spark, mid_dir):
    con = duck(mid_dir)
    want = {(y, m): n for y, m, n in con.sql(
        "SELECT year, month, count(DISTINCT source_id || '_' || substr(detail_create_date, 1, 10) || '_' || member_id) "
        "FROM paybill_details WHERE source_id <> '' AND member_id <> '' AND length(detail_create_date) >= 10 GROUP BY 1, 2"
    ).fetchall()}
    got = {(r["year"], r["month"]): r["est_keys"] for r in paybill.approx_daily_key_count(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_split_keys_rank_error(spark, mid_dir):
    keys = sorted(exact(mid_dir), key=lambda s: s.encode("utf-8"))
    n = len(keys)
    rank = {k: i + 1 for i, k in enumerate(keys)}
    got = sorted((r["split_no"], r["split_key"]) for r in paybill.approx_split_keys(spark, mid_dir).collect())
    assert [i for i, _ in got] == list(range(1, 10))
    prev = ""
    for i, k in got:
        assert abs(rank[k] - i * n / 10) <= 0.01 * n
        assert k.encode("utf-8") >= prev.encode("utf-8")
        prev = k


def test_approx_region_counts(spark, mid_dir):
    keys = [r["natural_key"].encode() for r in paybill.record_keys(paybill.read_paybill(spark, mid_dir)).collect()]
    starts = [(start.encode(), region) for start, region in paybill.read_regions(spark, mid_dir)]
    exact_rows = Counter(max(s for s in starts if s[0] <= key)[1] for key in keys)
    for r in paybill.approx_region_counts(spark, mid_dir).collect():
        assert abs(r["est_records"] - exact_rows[r["region_id"]]) <= 0.02 * len(keys)


def test_approx_split_keys_from_a_sample(spark, mid_dir):
    keys = sorted(r["natural_key"].encode() for r in paybill.natural_keys(paybill.read_paybill(spark, mid_dir)).collect())
    splits = paybill.approx_split_keys(spark, mid_dir, regions=4, sample_keys=len(keys) // 2).orderBy("split_no").collect()
    for k, row in enumerate(splits, 1):
        assert abs(keys.index(row["split_key"].encode()) / len(keys) - k / 4) < 0.1


def brute_force_split(per_key, starts, fraction):
    keys = sorted(per_key, key=lambda s: s.encode("utf-8"))
    total = sum(per_key.values())
    limit = math.ceil(total * fraction)
    bounds = sorted(starts, key=lambda s: s.encode("utf-8"))

    def members(i):
        lo = bounds[i].encode("utf-8")
        hi = bounds[i + 1].encode("utf-8") if i + 1 < len(bounds) else None
        return [k for k in keys if k.encode("utf-8") >= lo and (hi is None or k.encode("utf-8") < hi)]

    changed = True
    while changed:
        changed = False
        new = []
        for i in range(len(bounds)):
            m = members(i)
            if sum(per_key[k] for k in m) > limit and len(m) >= 2:
                new.append(m[math.ceil(len(m) / 2)])
        if new:
            bounds = sorted(set(bounds) | set(new), key=lambda s: s.encode("utf-8"))
            changed = True
    return [
        (b, bounds[i + 1] if i + 1 < len(bounds) else None, sum(per_key[k] for k in members(i)), len(members(i)))
        for i, b in enumerate(bounds)
    ]


def test_split_oversized_regions_brute_force(spark, mid_dir):
    con = duck(mid_dir)
    starts = [s for (s,) in con.sql("SELECT start_key FROM paybill_regions").fetchall()]
    want = brute_force_split(exact(mid_dir), starts, 0.1)
    got = sorted(
        ((r["start_key"], r["end_key"], r["records"], r["keys"]) for r in paybill.split_oversized_regions(spark, mid_dir).collect()),
        key=lambda t: t[0].encode("utf-8"),
    )
    assert got == want


def test_preview_returns_whole_input_rows(spark, small_dir):
    rows = paybill.preview_paybill(spark, small_dir).collect()
    assert len(rows) == 10
    assert len(rows[0]) == 50
    ids = {r["account_detail_id"] for r in rows}
    con = duck(small_dir)
    known = {i for (i,) in con.sql("SELECT account_detail_id FROM paybill_details").fetchall()}
    assert ids <= known
