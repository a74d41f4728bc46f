"""Tokens carried over from an earlier release, with and without its generator."""

from __future__ import annotations

import hashlib
import sys

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from idrelease.operators.carry import carried_tokens, carry_summary, token_consistency

# The generators below travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "tin string, vtin string, cnt_bene_id bigint"


def earlier_generator(tin: str) -> str:
    # A made-up stand-in for an earlier release's generator, used only in tests.
    return hashlib.sha256(("earlier:" + tin).encode("utf-8")).hexdigest()[:20]


def failing_generator(tin: str) -> str:
    if tin.endswith("7"):
        raise ValueError("planted failure")
    return earlier_generator(tin)


@pytest.fixture
def prior(spark):
    g = earlier_generator
    rows = [
        ("111111111", g("111111111"), 20),
        ("222222222", g("222222222"), 30),
        ("222222222", g("222222222"), 30),  # repeated row, same token
        ("333333333", None, 40),  # token lost
        ("444444444", " " * 20, 50),  # blank token
        ("555555555", g("555555555"), 60),
        ("555555555", "ffffffffffffffffffff", 60),  # two tokens for one identifier
        ("666666666", "00000000000000000000", 70),  # stored by some other generator
        ("777777777", None, 80),
        (None, g("x"), 90),  # no identifier
    ]
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df):
    return {r["tin"]: (r["vtin"], r["token_source"], r["generator_agrees"]) for r in df.collect()}


def test_without_generator_reuses_stored_tokens(prior):
    g = earlier_generator
    got = as_dict(carried_tokens(prior))
    assert got == {
        "111111111": (g("111111111"), "stored", None),
        "222222222": (g("222222222"), "stored", None),
        "333333333": (None, "missing", None),
        "444444444": (None, "missing", None),
        "555555555": (None, "conflict", None),
        "666666666": ("00000000000000000000", "stored", None),
        "777777777": (None, "missing", None),
    }


def test_generator_fills_gaps_and_checks_stored(prior):
    g = earlier_generator
    got = as_dict(carried_tokens(prior, generator=failing_generator))
    assert got == {
        "111111111": (g("111111111"), "stored", True),
        "222222222": (g("222222222"), "stored", True),
        "333333333": (g("333333333"), "generated", None),
        "444444444": (g("444444444"), "generated", None),
        "555555555": (None, "conflict", None),
        "666666666": ("00000000000000000000", "stored", False),
        "777777777": (None, "missing", None),
    }


def test_summary_counts_agreement(prior):
    summary = {
        r["token_source"]: (r["n_ids"], r["n_agree"], r["n_disagree"])
        for r in carry_summary(carried_tokens(prior, generator=failing_generator)).collect()
    }
    assert summary == {
        "stored": (3, 2, 1),
        "generated": (2, 0, 0),
        "conflict": (1, 0, 0),
        "missing": (1, 0, 0),
    }


def test_one_row_per_identifier_over_tables(spark, small_root):
    from idrelease.jobs import second_step

    df = second_step.carried_release_tokens(spark, small_root)
    assert df.count() == df.select("tin").distinct().count()
    assert df.columns == ["tin", "vtin", "token_source", "generator_agrees"]


def test_consistency_covers_every_status(spark, prior):
    g = earlier_generator
    current = spark.createDataFrame(
        [
            ("111111111", g("111111111")),  # same token as stored
            ("222222222", "0" * 20),  # token changed
            ("333333333", g("333333333")),  # stored token lost
            ("555555555", g("555555555")),  # stored tokens in conflict
            ("666666666", None),  # this cycle's token failed
            ("888888888", g("888888888")),  # new this cycle
        ],
        "tin string, vtin string",
    )
    got = {
        r["tin"]: (r["status"], r["prior_vtin"], r["current_vtin"])
        for r in token_consistency(current, prior).collect()
    }
    assert got == {
        "111111111": ("same", g("111111111"), g("111111111")),
        "222222222": ("changed", g("222222222"), "0" * 20),
        "333333333": ("unverifiable", None, g("333333333")),
        "444444444": ("dropped", None, None),
        "555555555": ("unverifiable", None, g("555555555")),
        "666666666": ("unverifiable", "00000000000000000000", None),
        "777777777": ("dropped", None, None),
        "888888888": ("new", None, g("888888888")),
    }


TOKENS = ["t" * 20, "u" * 20, " " * 20, None]
PRIOR_ROW = st.tuples(
    st.sampled_from(["101", "102", "103", "107", None]), st.sampled_from(TOKENS)
)


def brute_carry(rows, generator):
    stored = {}
    for tin, vtin in rows:
        if tin is None:
            continue
        tokens = stored.setdefault(tin, set())
        if vtin is not None and vtin.strip() != "":
            tokens.add(vtin)
    out = {}
    for tin, tokens in stored.items():
        try:
            gen = generator(tin) if generator else None
        except ValueError:
            gen = None
        if len(tokens) == 1:
            token = next(iter(tokens))
            out[tin] = (token, "stored", None if generator is None else gen == token)
        elif len(tokens) > 1:
            out[tin] = (None, "conflict", None)
        elif gen is not None:
            out[tin] = (gen, "generated", None)
        else:
            out[tin] = (None, "missing", None)
    return out


def letter_generator(tin: str) -> str:
    # Made-up generator for the test: 't' tokens for odd identifiers, fails on '7'.
    if tin.endswith("7"):
        raise ValueError("planted failure")
    return ("t" if int(tin) % 2 else "u") * 20


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(PRIOR_ROW, max_size=12), with_generator=st.booleans())
def test_carry_matches_brute_force(spark, rows, with_generator):
    generator = letter_generator if with_generator else None
    df = spark.createDataFrame([(t, v, 1) for t, v in rows], SCHEMA)
    assert as_dict(carried_tokens(df, generator=generator)) == brute_carry(rows, generator)


def test_generator_is_held_against_every_issued_token(spark):
    from idrelease.operators.carry import check_issued_tokens

    def generator(tin: str) -> str:
        if tin == "bad":
            raise ValueError("made-up failure")
        return "t" + tin

    release = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("bad",)], "tin string")
    issued = [("a", "ta"), ("a", "ta"), ("a", None), ("b", "tb"), ("b", "x"), ("c", "  "), ("bad", "y"), ("gone", "z"), (None, "n")]
    tokens, missed = check_issued_tokens(release, spark.createDataFrame(issued, "tin string, vtin string"), generator)
    assert {tuple(r) for r in tokens.collect()} == {
        ("a", "ta", "same"), ("b", "tb", "differs"), ("c", "tc", "unissued"), ("d", "td", "unissued"), ("bad", None, "differs"),
    }
    assert {tuple(r) for r in missed.collect()} == {("b", "x", "tb"), ("bad", "y", None), ("gone", "z", "tgone")}
