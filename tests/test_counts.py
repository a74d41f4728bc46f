"""Per-source counts: the one-pass form equals the form that reads the records twice."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import rows_of
from idrelease.operators.counts import (
    distinct_counts,
    per_source_counts,
    per_source_counts_one_pass,
)

SCHEMA = "tin string, bene_id string, clm_id bigint, table_name string, column_name string"
SOURCES = [("lines", "tax_num"), ("lines", "owner_tin"), ("headers", "owner_tin")]


@pytest.fixture
def tagged(spark):
    rows = [
        ("A", "b1", 1, "lines", "tax_num"),
        ("A", "b1", 1, "lines", "tax_num"),  # repeated row
        ("A", "b2", 2, "lines", "owner_tin"),
        ("A", "b1", 3, "headers", "owner_tin"),  # b1 again, from another source
        ("B", None, None, "headers", "owner_tin"),  # nothing to count in this source
        ("B", "b3", 4, "lines", "tax_num"),
        ("C", None, 5, "lines", "tax_num"),
        ("C", "b4", None, "lines", "owner_tin"),
        (None, "b9", 9, "lines", "tax_num"),  # no identifier
    ]
    # A large identifier spread over every source.
    rows += [("H", f"h{i % 50}", 100 + i, SOURCES[i % 3][0], SOURCES[i % 3][1]) for i in range(600)]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_pass_equals_two_pass(tagged):
    names = {"bene_id": "bene", "clm_id": "clm"}
    records = tagged.where("tin IS NOT NULL")
    two = per_source_counts(records, distinct_counts(records), short_names=names)
    one = per_source_counts_one_pass(tagged, SOURCES, short_names=names)
    assert one.columns == two.columns
    assert rows_of(one) == rows_of(two)


def test_any_number_of_tasks_gives_the_same_counts(tagged, capsys):
    columns = ("bene_id", "clm_id")
    usual = distinct_counts(tagged, columns=columns, records_column="records")
    dealt = distinct_counts(tagged, columns=columns, records_column="records", tasks=37)
    assert dealt.dtypes == usual.dtypes
    assert rows_of(dealt) == rows_of(usual)
    dealt.explain()
    assert ", 37)" in capsys.readouterr().out


def test_one_pass_known_values(tagged):
    got = {
        (r["tin"], r["table_name"], r["column_name"]): tuple(r[3:])
        for r in per_source_counts_one_pass(tagged, SOURCES).collect()
    }
    assert got[("A", "lines", "tax_num")] == (1, 1, 2, 3)
    assert got[("A", "headers", "owner_tin")] == (1, 1, 2, 3)
    assert got[("B", "headers", "owner_tin")] == (0, 0, 1, 1)
    assert got[("C", "lines", "tax_num")] == (0, 1, 1, 1)
    assert got[("H", "lines", "tax_num")][2:] == (50, 600)


def test_one_pass_counts_any_number_of_sources(spark):
    # Every source has person "all" and one of its own; the last one repeats that of the first.
    sources = [("t", f"c{i}") for i in range(70)]
    rows = [("x", "t", f"c{i}", person, i) for i in range(70) for person in ("all", f"p{i % 69}")]
    df = spark.createDataFrame(rows, "tin string, table_name string, column_name string, bene_id string, clm_id long")
    got = per_source_counts_one_pass(df, sources).collect()
    assert {r["column_name"] for r in got} == {c for _, c in sources}
    assert {(r["src_bene_id"], r["src_clm_id"], r["cnt_bene_id"], r["cnt_clm_id"]) for r in got} == {(2, 1, 70, 70)}
    with pytest.raises(ValueError, match="no sources"):
        per_source_counts_one_pass(df, [])


def test_one_pass_rejects_unlisted_source(tagged):
    with pytest.raises(Exception, match="not in the list"):
        per_source_counts_one_pass(tagged, SOURCES[:2]).collect()


ROW = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(["b1", "b2", "b3", None]),
    st.sampled_from([1, 2, 3, None]),
    st.integers(min_value=0, max_value=3),
)
FOUR = SOURCES + [("headers", "tax_num")]


def brute_force(rows):
    """Per (tin, source): distinct values within the source, and over all sources of the tin."""
    seen = {}
    for tin, bene, clm, src in rows:
        if tin is None:
            continue
        entry = seen.setdefault((tin, FOUR[src]), (set(), set()))
        if bene is not None:
            entry[0].add(bene)
        if clm is not None:
            entry[1].add(clm)
    out = set()
    for (tin, (table, column)), (benes, clms) in seen.items():
        all_b = set().union(*[v[0] for k, v in seen.items() if k[0] == tin])
        all_c = set().union(*[v[1] for k, v in seen.items() if k[0] == tin])
        out.add((tin, table, column, len(benes), len(clms), len(all_b), len(all_c)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=30))
def test_one_pass_matches_brute_force(spark, rows):
    data = [(t, b, c, FOUR[s][0], FOUR[s][1]) for t, b, c, s in rows]
    df = spark.createDataFrame(data, SCHEMA)
    got = {tuple(r) for r in per_source_counts_one_pass(df, FOUR).collect()}
    assert got == brute_force(rows)
