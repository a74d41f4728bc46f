"""Operators without a plain SQL statement, checked against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from idrelease.operators.graph import connected_components, tin_npi_clusters
from idrelease.operators.reports import with_position
from idrelease.operators.timeline import crossing_times, daily_progress, utc_date

UTC = dt.timezone.utc


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(40)]  # a long chain
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    everyone = {x for e in edges for x in e}
    assert got == union_find(everyone, edges)


def test_clusters_of_tins_through_npis(spark):
    # Made-up billing lines: A and B share npi 1, B and C share npi 2; D is alone.
    lines = [
        ("B", "1"), ("A", "1"), ("B", "2"), ("C", "2"), ("C", "2"), ("D", "9"),
        ("000000000", "9"), (None, "1"), ("E", None), (" A", "7"),
    ]
    df = spark.createDataFrame(lines, "tax_num string, prf_npi string")
    got = {tuple(r) for r in tin_npi_clusters(df).collect()}
    assert got == {
        ("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1),
        (" A", " A", 1, 1),
    }


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_clusters_match_union_find_on_random_lines(spark, seed):
    rng = random.Random(seed)
    tins = [f"{i:09d}" for i in range(1, 60)] + ["000000000"]
    npis = [f"{i:010d}" for i in range(80)]
    lines = [(rng.choice(tins), rng.choice(npis)) for _ in range(150)]
    lines += [(tins[0], npis[i]) for i in range(30)]  # a hub identifier with many clinicians
    lines += [(tins[i], npis[79]) for i in range(40, 50)]  # a clinician under many identifiers
    lines += [(None, npis[1]), (tins[5], None)]
    df = spark.createDataFrame(lines, "tax_num string, prf_npi string")
    kept = [(t, n) for t, n in lines if t is not None and n is not None and t != "000000000"]
    nodes = {"0" + t for t, _ in kept} | {"1" + n for _, n in kept}
    label = union_find(nodes, [("0" + t, "1" + n) for t, n in kept])
    want = set()
    for t in {t for t, _ in kept}:
        comp = label["0" + t]
        members = [m for m in nodes if label[m] == comp]
        want.add((
            t, comp[1:],
            sum(m.startswith("0") for m in members),
            sum(m.startswith("1") for m in members),
        ))
    assert {tuple(r) for r in tin_npi_clusters(df).collect()} == want


def brute_crossing(records, threshold=10):
    out = {}
    by_tin = {}
    for tin, bene, ts in records:
        if tin is None or bene is None:
            continue
        by_tin.setdefault(tin, []).append((ts, bene))
    for tin, items in by_tin.items():
        if tin == "000000000":
            continue
        for t in sorted({ts for ts, _ in items}):
            seen = {b for ts, b in items if ts <= t}
            if len(seen) > threshold:
                out[tin] = (t, len(seen))
                break
    return out


def test_crossing_times_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    records = []
    for tin in ["t1", "t2", "t3", "000000000", "big"]:
        n = {"t1": 30, "t2": 12, "t3": 8, "000000000": 40, "big": 400}[tin]
        for _ in range(n):
            bene = f"b{rng.randrange(25 if tin != 'big' else 300)}"
            ts = base + dt.timedelta(hours=rng.randrange(0, 60))  # many ties
            records.append((tin, bene, ts))
    records += [("t1", None, base), (None, "b1", base)]
    records += records[:20]  # repeated rows
    df = spark.createDataFrame(records, "tin string, bene_id string, clm_rcvd_ts timestamp")
    got = {
        r["tin"]: (r["crossed_ts"].replace(tzinfo=UTC) if r["crossed_ts"].tzinfo is None
                   else r["crossed_ts"], r["bene_at_cross"])
        for r in crossing_times(df, salt_buckets=4).collect()
    }
    want = brute_crossing(records)
    assert set(got) == set(want)
    for tin in want:
        assert got[tin][1] == want[tin][1]
        assert got[tin][0].timestamp() == want[tin][0].timestamp()


def test_daily_progress_never_falls(spark):
    base = dt.datetime(2025, 3, 1, 23, 30, tzinfo=UTC)
    records = [(f"t{i % 3}", f"b{i}", base + dt.timedelta(hours=i)) for i in range(90)]
    df = spark.createDataFrame(records, "tin string, bene_id string, clm_rcvd_ts timestamp")
    rows = daily_progress(df, crossing_times(df)).orderBy("rcvd_date").collect()
    counts = [r["released_tins"] for r in rows]
    assert counts == sorted(counts) and counts[-1] == 3
    assert sum(r["records_received"] for r in rows) == 90
    assert rows[0]["rcvd_date"] == dt.date(2025, 3, 1)


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 12, 31, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2025, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_positions_match_a_global_sort(spark):
    rng = random.Random(3)
    data = [(f"t{i:04d}", rng.randrange(11, 40)) for i in range(500)]
    df = spark.createDataFrame(data, "tin string, cnt bigint")
    out = with_position(df, [F.col("cnt").desc(), F.col("tin").asc()], partitions=7).collect()
    want = sorted(data, key=lambda r: (-r[1], r[0]))
    got = sorted(((r["position"], r["tin"], r["cnt"]) for r in out))
    assert [(t, c) for _, t, c in got] == want
    assert [p for p, _, _ in got] == list(range(1, 501))


def test_position_of_empty_input(spark):
    df = spark.createDataFrame([], "tin string, cnt bigint")
    assert with_position(df, [F.col("cnt").desc(), F.col("tin")]).count() == 0


def test_hot_hub_is_joined_by_splittable_shuffles(spark):
    # Half of all edges meet in one node; both sides of each join must be
    # shuffled for the join alone, or adaptive execution cannot split the hub.
    from idrelease.operators import graph

    edges = spark.range(1, 2000).select(
        F.col("id").alias("hi"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") - 1).alias("lo")
    )
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for star in (graph._large_star, graph._small_star):
            plan = star(edges)._jdf.queryExecution().executedPlan().toString()
            lines = [x for x in plan.splitlines() if "Join" in x or "Exchange" in x or "Aggregate" in x]
            at = next(i for i, x in enumerate(lines) if "SortMergeJoin" in x)
            below = [x for x in lines[at + 1 :] if "Exchange" in x]
            assert "ENSURE_REQUIREMENTS" in below[0]
            assert any("REPARTITION_BY_COL" in x for x in below)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    got = {r["node"]: r["component"] for r in graph.connected_components(edges, "hi", "lo").collect()}
    assert len(got) == 2000 and set(got.values()) == {0}


def test_text_edge_cases_of_profiles(spark):
    from idrelease.operators.profile import approx_distinct_counts, tin_format_profile

    rows = [("123456789\n", ""), ("123456789\n", "p1"), ("123456789\n", None)]
    df = spark.createDataFrame(rows, "tin string, bene_id string").withColumn("clm_id", F.lit(1))
    assert {r["format_class"] for r in tin_format_profile(df).collect()} == {"other"}
    assert round(approx_distinct_counts(df).first()["est_bene"]) == 2
