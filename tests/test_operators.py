"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carestar.functions.ids import content_uuid
from carestar.operators.heavy import heavy_hitters
from carestar.operators.keys import dense_keys
from carestar.operators.latest import latest_by
from carestar.operators.timeline import gap_sessions, next_within

T0 = dt.datetime(2024, 1, 1)


def test_latest_by_ranks_null_last_and_breaks_ties(spark):
    rows = [("a", None, "x1", "s1"), ("a", T0, "x2", "s2"), ("a", T0, "x3", "s3"),
            ("b", None, "y1", "s1"), ("b", None, "y2", "s2")]
    df = spark.createDataFrame(rows, "k string, d timestamp_ntz, id string, s string")
    got = {r.k: (r.d, r.id) for r in latest_by(df, ["k"], ["d", "id"], ["s"]).collect()}
    assert got == {"a": (T0, "x3"), "b": (None, "y2")}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_keys_match_global_order_whatever_the_partitioning(spark, parts):
    rnd = random.Random(7)
    rows = [(rnd.choice(["p1", "p2", "p3", None]), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b int, c int").repartition(5)
    keyed = dense_keys(df, [F.col("a").asc_nulls_first(), "b", "c"], "k", after=41, partitions=parts)
    got = sorted((r.k, r.a, r.b, r.c) for r in keyed.collect())
    expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1], r[2]))
    assert [g[0] for g in got] == list(range(42, 42 + len(rows)))
    assert [g[1:] for g in got] == [tuple(e) for e in expected]


def _brute_next(rows, horizon):
    out = {}
    for rid, key, ts in rows:
        if ts is None or key is None:
            continue
        later = [t for (_, k, t) in rows if k == key and t is not None and t > ts]
        if later and min(later) - ts <= horizon:
            out[rid] = min(later)
    return out


def test_next_within_matches_brute_force_with_a_hot_key_and_ties(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        ts = None if i % 37 == 0 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 200))
        rows.append((f"r{i}", key, ts))
    rows.append(("tie1", "a", T0))
    rows.append(("tie2", "a", T0))
    rows.append(("edge", "solo", T0 + dt.timedelta(days=1)))
    rows.append(("edge2", "solo", T0 + dt.timedelta(days=31)))
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp_ntz")
    horizon = dt.timedelta(days=30)
    got = {r.id: r.next_ts for r in next_within(df, "k", "ts", 30 * 86400).collect()}
    assert got == _brute_next(rows, horizon)
    assert got["edge"] == T0 + dt.timedelta(days=31)


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for key, ts in rows:
        by.setdefault(key, []).append(ts)
    for key, ts_list in by.items():
        ts_list.sort()
        start = prev = ts_list[0]
        n = 1
        for t in ts_list[1:]:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("slice_seconds", [3600, 86400, 10 * 86400])
def test_gap_sessions_match_brute_force_across_slice_edges(spark, slice_seconds):
    rnd = random.Random(11)
    rows = []
    t = T0
    for _ in range(600):
        t = t + dt.timedelta(minutes=rnd.choice([1, 5, 20, 29, 30, 31, 45, 300]))
        rows.append(("hot", t))
    for i in range(150):
        rows.append((rnd.choice(["a", "b"]), T0 + dt.timedelta(minutes=rnd.randint(0, 20000))))
    rows.append(("a", T0 + dt.timedelta(minutes=5)))
    rows.append(("a", T0 + dt.timedelta(minutes=5)))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "ts", 1800, slice_seconds).collect())
    assert got == _brute_sessions(rows, dt.timedelta(minutes=30))


def test_heavy_hitters_report_exactly_the_keys_over_the_share(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 120 + [(f"p{i % 900}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "k string").repartition(6)
    total = len(rows)
    got = {r.k: r["count"] for r in heavy_hitters(df, "k", 0.01, counters=200).collect()}
    exact = {}
    for (k,) in rows:
        exact[k] = exact.get(k, 0) + 1
    assert got == {k: c for k, c in exact.items() if c >= 0.01 * total}


def test_content_uuid_sees_microseconds(spark):
    df = spark.sql("select timestamp_ntz'2025-01-01 08:00:00.123001' t union all select timestamp_ntz'2025-01-01 08:00:00.123002'")
    assert df.select(content_uuid("t")).distinct().count() == 2


def test_content_uuid_laws(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a", "", 1), ("A", None, 1), (None, "a", 1)]
    df = spark.createDataFrame(rows, "x string, y string, z int").repartition(3)
    out = df.select("x", "y", "z", content_uuid("x", "y", "z").alias("u")).collect()
    by_row = {}
    for r in out:
        by_row.setdefault((r.x, r.y, r.z), set()).add(r.u)
    assert all(len(v) == 1 for v in by_row.values())
    assert len({next(iter(v)) for v in by_row.values()}) == len(by_row)
    import re
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.u) for r in out)


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    from carestar.operators.graph import connected_components

    rnd = random.Random(seed)
    names = [f"n{i:03d}" for i in range(300)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(220)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    edges += [("hub", f"h{i:03d}") for i in range(80)]  # one node with many neighbours
    edges += [("x", "x")]
    nodes = names + ["lonely", "x"]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in
           connected_components(df, spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b], nodes)
    assert got == want


@pytest.mark.parametrize("slice_seconds", [3600, 86400, 30 * 86400])
def test_previous_event_matches_brute_force(spark, slice_seconds):
    from carestar.operators.timeline import previous_event

    rnd = random.Random(17)
    rows = []
    for i in range(500):
        key = "hot" if i % 2 else rnd.choice(["a", "b", None])
        t = None if i % 41 == 0 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 90))
        rows.append((f"r{i:03d}", key, t, rnd.choice(["x", "y", "z"])))
    rows += [("t1", "a", T0, "x"), ("t2", "a", T0, "y")]
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp_ntz, v string")
    got = {r.id: (r.prev_ts, r.prev_v) for r in previous_event(df, "k", "ts", "id", ["v"], slice_seconds).collect()}
    want = {}
    live = sorted([r for r in rows if r[1] is not None and r[2] is not None], key=lambda r: (r[1], r[2], r[0]))
    for i, r in enumerate(live):
        p = live[i - 1] if i and live[i - 1][1] == r[1] else None
        want[r[0]] = (p[2], p[3]) if p else (None, None)
    assert got == want


def test_epoch_micros_ignore_daylight_saving_in_the_session_zone(spark):
    from carestar.operators.timeline import epoch_micros

    rows = [("2024-03-10 02:49:01.250000",), ("2024-11-03 01:30:00",), ("1969-12-31 23:59:59.5",)]
    df = spark.createDataFrame(rows * 50, "s string").repartition(4).select(F.col("s").cast("timestamp_ntz").alias("t"))
    want = {r[0]: None for r in rows}
    for (text,) in rows:
        t = dt.datetime.fromisoformat(text)
        want[text] = int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r.t: r.m for r in df.select("t", epoch_micros("t").alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {dt.datetime.fromisoformat(k): v for k, v in want.items()} == got


def test_hour_start_ignores_half_hour_session_zones(spark):
    from carestar.functions.dates import hour_start

    df = spark.createDataFrame([("2024-05-01 10:45:12.5",)] * 20, "s string").repartition(2).select(
        F.col("s").cast("timestamp_ntz").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = {r.h for r in df.select(hour_start("t").alias("h")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {dt.datetime(2024, 5, 1, 10, 0)}
