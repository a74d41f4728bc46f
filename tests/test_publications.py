"""Published files on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idrelease.jobs import publications as jobs
from idrelease.jobs import second_step
from idrelease.operators import publications as pub

DAY = dt.date(2025, 1, 1)


def tokens(spark, *totals):
    rows = [(tin, f"token-{tin}", n) for tin, n in totals]
    return spark.createDataFrame(rows, "tin string, vtin string, cnt_bene_id long")


def periods(spark, rows, **options):
    """Periods of ``(claim, first day, last day)`` rows of one provider, as day numbers."""
    evidence = spark.createDataFrame(
        [("A", "facility", "P", clm, DAY + dt.timedelta(a), DAY + dt.timedelta(b)) for clm, a, b in rows],
        "tin string, provider_type string, provider_id string, clm_id long, first_dt date, last_dt date",
    )
    found = pub.affiliation_periods(evidence, **options).collect()
    return sorted(((r.first_dt - DAY).days, (r.last_dt - DAY).days, r.cnt_clm_id) for r in found)


def test_a_gap_of_the_limit_goes_on_and_one_day_more_ends_a_period(spark):
    assert periods(spark, [(1, 0, 0), (2, 90, 90), (3, 181, 181)]) == [(0, 90, 2), (181, 181, 1)]


def test_a_long_stay_covers_later_short_ones(spark):
    assert periods(spark, [(1, 0, 200), (2, 10, 11), (3, 290, 290)]) == [(0, 290, 3)]


def test_a_claim_with_days_in_two_periods_counts_in_both_and_copies_once(spark):
    assert periods(spark, [(1, 0, 0), (1, 0, 0), (1, 5, 5)], max_gap_days=1) == [(0, 0, 1), (5, 5, 1)]


def test_a_gap_below_one_day_is_refused(spark):
    with pytest.raises(ValueError, match="one day"):
        periods(spark, [(1, 0, 0)], max_gap_days=0)


def areas(spark, cells):
    """Shown cells of one identifier whose beneficiaries live as ``cells`` says."""
    people = [(f"{state}-{i}", state) for state, n in cells.items() for i in range(n)]
    homes = spark.createDataFrame([p for p in people if p[1] != "none"], "bene_id string, state_cd string")
    records = spark.createDataFrame([("A", p[0]) for p in people] * 2 + [("A", None)], "tin string, bene_id string")
    released = tokens(spark, ("A", len(people)))
    shown = pub.service_areas(records, homes, released)
    pub.require_no_small_remainder(shown, released)
    return {r.state_cd: r.cnt_bene_id for r in shown.collect()}


def test_a_lone_small_cell_takes_the_smallest_other_one_with_it(spark):
    assert areas(spark, {"TX": 12, "NY": 12, "CA": 30, "VT": 4}) == {"TX": 12, "CA": 30}


def test_small_cells_that_hide_each_other_need_no_other(spark):
    assert areas(spark, {"TX": 12, "VT": 6, "ME": 5}) == {"TX": 12}


def test_people_without_a_state_form_a_cell(spark):
    assert areas(spark, {"TX": 12, "none": 11}) == {"TX": 12, "unknown": 11}


def test_a_total_that_gives_a_small_count_away_is_refused(spark):
    shown = spark.createDataFrame([("token-A", "TX", 12)], "vtin string, state_cd string, cnt_bene_id long")
    with pytest.raises(pub.SmallCellError):
        pub.require_no_small_remainder(shown, tokens(spark, ("A", 15)))


def test_utilization_counts_copies_once_and_withholds_small_cells(spark):
    lines = [(i, 1, f"B{i}", "A", "99213", 2, 10.0, -1.0) for i in range(11)]
    lines += [(99, 1, None, "A", "99213", None, 5.0, None)] + lines[:3]
    lines += [(200 + i, 1, f"B{i}", "A", "99213 ", 1, 1.0, 1.0) for i in range(10)]
    frame = spark.createDataFrame(
        lines,
        "clm_id long, line_num int, bene_id string, tax_num string, hcpcs_cd string, line_srvc_cnt int, "
        "line_alowd_chrg_amt double, line_nch_pmt_amt double",
    )
    found = [tuple(r) for r in pub.service_utilization(frame, tokens(spark, ("A", 11))).collect()]
    assert found == [("token-A", "99213", 11, 22, 115.0, -11.0)]


def test_tokenised_claims_keep_unreleased_rows_and_drop_identifiers(spark):
    claims = spark.createDataFrame(
        [(1, "A", "x"), (1, "A", "x"), (2, "B", "y"), (3, None, None)], "clm_id long, tax_num string, other string"
    )
    out = pub.tokenised_claims(claims, tokens(spark, ("A", 11)), {"tax_num": "tax_vtin"}, ["clm_id"])
    assert out.columns == ["clm_id", "other", "tax_vtin"]
    assert sorted(map(tuple, out.collect())) == [(1, "x", "token-A"), (2, "y", None), (3, None, None)]


@pytest.mark.parametrize(
    "stored,standard",
    [
        ("123456789", "123456789"),
        (" 12-3456789 ", "123456789"),
        ("１２３456789", "123456789"),
        ("123456789\n", "123456789"),
        ("12345678", None),
        ("1234567890", None),
        ("١٢٣456789", None),
        ("UNKNOWN", None),
        ("", None),
        (None, None),
    ],
)
def test_standard_form_of_an_identifier(spark, stored, standard):
    once = spark.createDataFrame([(stored,)], "tin string").select(pub.standard_tin(F.col("tin")).alias("tin"))
    assert once.first()["tin"] == standard
    assert once.select(pub.standard_tin(F.col("tin"))).first()[0] == standard


def test_stored_extracts_hold_no_identifier_and_quarantine_adds_up(spark, small_root):
    jobs.tokenised_claims_extract(spark, small_root, key=b"made up")
    for table in jobs.EXTRACTS:
        stored = spark.table(f"idrelease.tokenised_{table}")
        assert not set(stored.columns) & set(jobs.TOKEN_COLUMNS)
        assert stored.count() == spark.read.parquet(f"{small_root}/{table}.parquet").distinct().count()
    jobs.standardised_tin_release(spark, small_root, key=b"made up")
    odd = spark.table("idrelease.quarantined_identifiers")
    assert odd.where("length(tin) = 9 and tin rlike '^[0-9]+$'").count() == 0 < odd.count()


def test_files_are_made_from_one_release(spark, small_root, monkeypatch):
    files = [jobs.tokenised_claims_extract, jobs.provider_affiliation_periods, jobs.service_area_file, jobs.service_utilization_file]
    want = [sorted(map(repr, file(spark, small_root, key=b"made-up key").collect())) for file in files]
    tokens = second_step.release_end_to_end(spark, small_root, key=b"made-up key")
    monkeypatch.setattr(jobs, "release_end_to_end", None)  # no further release
    assert [sorted(map(repr, file(spark, small_root, tokens=tokens).collect())) for file in files] == want
    with pytest.raises(ValueError, match="key"):
        jobs.service_area_file(spark, small_root)
