"""One alert per identifier, whatever the batches and wherever they stop, on records made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from idrelease.jobs.common import CLAIMS
from idrelease.streaming.alerts import CrossingAlerts
from idrelease.streaming.jobs import CROSSING_ALERTS_SQL, crossing_alerts_stream
from oracle import assert_same

SCHEMA = "tin string, bene_id string, clm_rcvd_ts timestamp"
START = dt.datetime(2025, 1, 1)


def made_up_records() -> list[tuple]:
    """Identifiers with more and fewer than eleven people, many records at the same time, and gaps."""
    rng = random.Random(7)
    rows = [(f"T{rng.randint(0, 9)}", f"B{rng.randint(0, 3 + i // 40)}", START + dt.timedelta(hours=i // 3)) for i in range(600)]
    rows += [("000000000", f"B{i}", START) for i in range(20)] + [(None, "B1", START), ("T1", None, START)] * 20
    return sorted(rows, key=lambda row: row[2])


def expected(rows: list[tuple]) -> set[tuple]:
    people, sent = {}, {}
    for tin, person, time in rows:
        if tin and person and tin != "000000000":
            people.setdefault(tin, set()).add(person)
            if len(people[tin]) > 10:
                sent.setdefault(tin, time)
    return set(sent.items())


@pytest.mark.parametrize("batches", [1, 3])
def test_alerts_do_not_depend_on_the_batches(spark, batches):
    rows = made_up_records()
    alerts = CrossingAlerts(spark, CLAIMS.table(f"alerts_in_{batches}"))
    assert alerts.sent().count() == 0
    counts = []
    for i in range(batches):
        alerts.receive(spark.createDataFrame(rows[i * len(rows) // batches : (i + 1) * len(rows) // batches], SCHEMA))
        counts.append(alerts.sent().count())
    got = [tuple(r) for r in alerts.sent().collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got)) > 3
    assert batches == 1 or counts[1] < counts[2]


@pytest.mark.parametrize("step", ["_send", "after"])
def test_a_batch_that_runs_again_sends_only_what_is_missing(spark, monkeypatch, step):
    rows = made_up_records()
    alerts = CrossingAlerts(spark, CLAIMS.table(f"alerts_again{step}"))
    half = len(rows) // 2
    alerts.receive(spark.createDataFrame(rows[:half], SCHEMA))
    second = spark.createDataFrame(rows[half:], SCHEMA)
    if step == "_send":
        def stop(found):
            raise OSError("stopped")

        monkeypatch.setattr(alerts, "_send", stop)
        with pytest.raises(OSError):
            alerts.receive(second)
        monkeypatch.undo()
    else:
        alerts.receive(second)
    alerts.receive(second)
    got = [tuple(r) for r in alerts.sent().collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got))


def test_the_stream_sends_what_the_records_say(spark, small_root):
    assert_same(crossing_alerts_stream(spark, small_root), small_root, CROSSING_ALERTS_SQL)
