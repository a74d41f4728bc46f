"""Noisy counts and monthly versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from idrelease.jobs import publications
from idrelease.operators.noise import add_noise, draw_noise, limit_groups
from idrelease.operators.versions import monthly_changes, version_at
from oracle import sql_rows


def test_noise_has_the_stated_distribution():
    draws = 40_000
    seen = Counter(draw_noise(5) for _ in range(draws))
    for x in range(-8, 9):
        p = 0.09967 * math.exp(-abs(x) / 5)
        assert abs(seen[x] - draws * p) < 6 * math.sqrt(draws * p)


def test_noise_is_drawn_anew_for_each_row_and_run(spark):
    counts = spark.range(200).select(add_noise(F.lit(0), 5).alias("n"))
    first, second = ([r.n for r in counts.collect()] for _ in range(2))
    assert len(set(first)) > 5 and first != second
    with pytest.raises(ValueError, match="at least 1"):
        add_noise(F.lit(0), 0)


def test_each_person_counts_for_the_first_groups_by_order(spark):
    rows = [("A", "p1"), ("B", "p1"), ("C", "p1"), ("A", "p2")]
    kept = limit_groups(spark.createDataFrame(rows, "tin string, bene_id string"), 2, F.reverse)
    assert {tuple(r) for r in kept.collect()} == {("A", "p1"), ("B", "p1"), ("A", "p2")}


def test_noisy_file_has_a_row_for_every_listed_identifier_near_its_count(spark, small_root):
    found = publications.noisy_public_counts(spark, small_root, key=b"made-up key", max_tins=10_000)
    listed = sql_rows(small_root, """
        WITH people AS (
          SELECT tax_num AS tin, bene_id FROM carrier_claim_lines UNION SELECT tax_num, bene_id FROM dme_claim_lines
          UNION SELECT owng_prvdr_tin_num, bene_id FROM dme_claim_lines
          UNION SELECT owng_prvdr_tin_num, bene_id FROM institutional_claims)
        SELECT COUNT(bene_id) FROM prior_vtin_list LEFT JOIN people USING (tin) GROUP BY tin""")
    counts = sorted(r.cnt_bene_id for r in found.collect())
    assert len(counts) == len(listed)
    # Noise of up to 100 on each moves no place in the order by more than that.
    assert all(abs(a - b[0]) <= 100 for a, b in zip(counts, sorted(listed)))


def receipts(spark, months):
    """Records of identifier A with the given number of new beneficiaries in each month of 2025."""
    rows = [
        ("A", f"b{m}-{i}", m * 1000 + i, dt.datetime(2025, m, 28, 23, tzinfo=dt.timezone.utc))
        for m, n in months.items() for i in range(n)
    ]
    rows += rows[:3] + [(None, "b", 1, rows[0][3]), ("000000000", "b", 1, rows[0][3]), ("A", None, 5, rows[-1][3])]
    return spark.createDataFrame(rows, "tin string, bene_id string, clm_id long, clm_rcvd_ts timestamp")


def test_counts_change_only_by_more_than_the_threshold(spark):
    changes = monthly_changes(receipts(spark, {1: 10, 2: 1, 3: 10, 4: 1, 6: 30})).cache()
    try:
        found = sorted((r.month_end.month, r.until and r.until.month, r.cnt_bene_id, r.cnt_clm_id) for r in changes.collect())
        assert found == [(2, 4, 11, 11), (4, 6, 22, 22), (6, None, 52, 53)]
        lists = [[r.cnt_bene_id for r in version_at(changes, F.lit(dt.date(2025, m, d))).collect()] for m, d in
                 ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30), (7, 31))]
        assert lists == [[], [11], [11], [22], [22], [52], [52]]
    finally:
        changes.unpersist()


def test_every_month_is_stored_as_a_version_of_its_own(spark, small_root):
    changes = publications.monthly_release_versions(spark, small_root, key=b"made-up key").collect()
    latest = {}
    for r in sorted(changes, key=lambda r: r.month_end):
        latest[r.vtin] = (r.cnt_bene_id, r.cnt_clm_id)
    database = publications.CLAIMS.output_database
    names = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("public_release_2")]
    last = spark.table(f"{database}.{max(names)}").collect()
    assert {r.vtin: (r.cnt_bene_id, r.cnt_clm_id) for r in last} == latest
