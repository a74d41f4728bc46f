"""Sketch-based previews stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from idrelease.jobs import analysis, first_step
from oracle import sql_rows


def test_distinct_estimates_within_five_percent(spark, mid_root):
    exact = {r[0]: (r[1], r[2]) for r in sql_rows(mid_root, first_step.DISTINCT_COUNTS_SQL)}
    est = {r["tin"]: (r["est_bene"], r["est_clm"]) for r in
           analysis.approx_distinct_counts(spark, mid_root).collect()}
    assert set(est) == set(exact)
    for tin, (b, c) in exact.items():
        eb, ec = est[tin]
        assert abs(eb - b) <= 0.05 * b and abs(ec - c) <= 0.05 * c


def test_cardinality_profile_within_two_percent(spark, mid_root):
    sql = first_step.RECORDS_SQL + """
    SELECT COUNT(*), COUNT(DISTINCT tin), COUNT(DISTINCT bene_id), COUNT(DISTINCT clm_id) FROM records
    """
    (n, tins, benes, claims), = sql_rows(mid_root, sql)
    row = analysis.approx_cardinality_profile(spark, mid_root).first()
    assert row["records"] == n
    for est, exact in ((row["est_tins"], tins), (row["est_benes"], benes), (row["est_claims"], claims)):
        assert abs(est - exact) <= 0.02 * exact


def test_group_size_quantiles_within_rank_error(spark, mid_root):
    sizes = sorted(r[2] for r in sql_rows(mid_root, first_step.RELEASE_LIST_SQL))
    n = len(sizes)
    for row in analysis.approx_group_size_quantiles(spark, mid_root).collect():
        p, v = row["p"], row["value"]
        assert v in sizes
        at_or_below = sum(1 for s in sizes if s <= v)
        exact = sizes[max(math.ceil(p * n), 1) - 1]
        assert (p - 0.01) * n <= at_or_below <= (p + 0.01) * n or v == exact


def test_heavy_tins_cover_every_large_share(spark, mid_root):
    sql = first_step.RECORDS_SQL + "SELECT tin, COUNT(*) FROM records GROUP BY tin"
    counts = dict(sql_rows(mid_root, sql))
    total = sum(counts.values())
    got = {r["tin"]: r["est_share"] for r in analysis.approx_heavy_tins(spark, mid_root).collect()}
    for tin, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert tin in got
        if share < 0.009:
            assert tin not in got
        if tin in got:
            assert abs(got[tin] - share) <= 0.001
