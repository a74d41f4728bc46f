"""Withdrawn claims leave the stored tables as if they had never come, on claims made up for the tests."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from idrelease.jobs.common import CLAIMS
from idrelease.plans.release import release_list, summarize
from idrelease.plans.retractions import RetractableRelease
from oracle import rows_of

SPEC = replace(CLAIMS, output_database="retraction_test")


def claims(spark, rows):
    return spark.createDataFrame(rows, "tin string, bene_id string, clm_id long")


def made_up_claims(seed: int) -> list[tuple]:
    """A few identifiers around the threshold; claims that repeat, share people, lack them or span identifiers."""
    rng = random.Random(seed)
    rows = [(f"T{rng.randint(1, 4)}", rng.choice([None, *(f"B{i}" for i in range(14))]), rng.randint(1, 60)) for _ in range(150)]
    return [*rows, *rows[:20], (None, "B1", 5), ("T9", "B1", 7), ("T9", None, 8)]


def ids(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], "id long")


def assert_rebuilt(spark, state, rows, withdrawn):
    left = claims(spark, [row for row in rows if row[2] not in withdrawn])
    summary = summarize(left.where("tin is not null"), SPEC)
    assert rows_of(state.summary()) == rows_of(summary.select(state.summary().columns))
    assert rows_of(state.release()) == rows_of(release_list(summary, SPEC))


def test_any_order_and_repeats_end_in_a_full_rebuild(spark):
    rows = made_up_claims(1)
    state = RetractableRelease(spark, SPEC, prefix="order")
    state.initialize(claims(spark, rows))
    assert_rebuilt(spark, state, rows, set())
    state.withdraw(ids(spark, [7, 8, *range(20, 40), 20, 999]))
    assert_rebuilt(spark, state, rows, {7, 8, *range(20, 40)})
    state.withdraw(ids(spark, [None, 999, *range(30, 45)]))
    assert_rebuilt(spark, state, rows, {7, 8, *range(20, 45)})
    with pytest.raises(ValueError, match="exists"):
        state.initialize(claims(spark, rows))


@pytest.mark.parametrize("stop_before", ["summary", "release", "done"])
def test_a_stopped_list_is_finished_before_the_next(spark, monkeypatch, stop_before):
    rows = made_up_claims(2)
    state = RetractableRelease(spark, SPEC, prefix=f"stopped_{stop_before}")
    state.initialize(claims(spark, rows))

    def stop(*args, **kwargs):
        raise OSError("stopped")

    if stop_before == "done":
        append = state._append
        monkeypatch.setattr(state, "_append", lambda df, name: stop() if name == state.done_table else append(df, name))
    else:
        monkeypatch.setattr(f"idrelease.plans.retractions.{'replace_table' if stop_before == 'summary' else 'release_list'}", stop)
    with pytest.raises(OSError):
        state.withdraw(ids(spark, range(10, 30)))
    monkeypatch.undo()
    state.withdraw(ids(spark, range(25, 35)))
    assert_rebuilt(spark, state, rows, {*range(10, 35)})
