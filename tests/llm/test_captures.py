"""Web captures: revisits and URL lists against plain loops over made-up captures."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from idrelease.llm.ordered import running
from idrelease.llm.revisits import resolve_revisits
from idrelease.llm.url_lists import filter_captures
from idrelease.llm.urls import canonical_url, host_of, parent_domains


def at(second: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_running_values_cross_ranges_of_one_large_key(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 else None if i % 2 else f"k{i}", rng.randint(0, 400), i, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, turn int, at long, n long")
    df = df.withColumn("mark", F.when(F.col("n") == 0, F.struct("turn", "at")))
    got = running(df, ["key"], ["turn", "at"], sums={"total": "n"}, latest={"last": "mark"}).collect()
    total, last, want = {}, {}, {}
    for key, turn, i, n in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        total[key] = total.get(key, 0) + n
        if n == 0:
            last[key] = (turn, i)
        want[i] = (total[key], last.get(key))
    assert {r["at"]: (r["total"], r["last"] and tuple(r["last"])) for r in got} == want


def test_urls_have_one_spelling(spark):
    cases = {
        "HTTP://www.Site.org:80#top": ("site.org/", "www.site.org"),
        "https://u:p@a.b.org/X?y=1": ("a.b.org/X?y=1", "a.b.org"),
        "//c.org./x": ("c.org./x", "c.org"),
        None: (None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = df.select("url", canonical_url(F.col("url")), host_of(F.col("url"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases
    assert df.select(parent_domains(F.lit("a.b.org"))).first()[0] == ["a.b.org", "b.org", "org"]


def test_revisits_stand_for_the_latest_earlier_response(spark):
    old, new = [("ETag", '"1"'), ("Content-Length", "90"), ("Age", "1")], [("etag", 'W/"1"'), ("content-length", "0"), ("AGE", "5")]
    rows = [
        (1, "http://a.org/x", at(0), 200, old), (2, "https://www.A.org/x#y", at(5), 304, new),
        (3, "http://a.org/x", at(7), 200, [("ETag", '"2"')]), (4, "http://a.org/x", at(9), 304, new),
        (5, "http://a.org/x", at(9), 304, None), (6, "http://b.org/", at(9), 304, new),
        (7, None, at(9), 304, new), (8, "http://a.org/x", None, 304, new), (9, "http://a.org/x", at(8), 404, None),
    ]
    schema = "record_id long, url string, fetched timestamp, status int, headers array<struct<name:string,value:string>>"
    captures = spark.createDataFrame(rows, schema)
    got = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {i: (r["outcome"], r["source_id"]) for i, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("full", 3), 4: ("changed", None), 5: ("resolved", 3),
        6: ("missing", None), 7: ("missing", None), 8: ("missing", None), 9: ("full", 9),
    }
    assert dict(map(tuple, got[2]["headers"])) == {"content-length": "90", "etag": 'W/"1"', "age": "5"}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_lists_apply_as_of_the_fetch(spark):
    rng = random.Random(8)
    domains = ["org", "a.org", "x.a.org", "b.org"]
    entries = [
        (f"l{rng.randint(0, 2)}", rng.choice(["block", "block", "allow"]), rng.choice(domains), at(rng.randint(0, 60)), rng.random() < 0.6)
        for _ in range(60)
    ]
    captures = [(i, f"http://{rng.choice(domains)}/p", at(rng.randint(0, 70))) for i in range(300)]
    captures += [(300, None, at(3)), (301, "http://a.org/", None)]
    listed = spark.createDataFrame([*entries, (None, "block", "org", at(1), True)], "list string, kind string, domain string, changed timestamp, listed boolean")
    fetched = spark.createDataFrame(captures, "capture_id long, url string, fetched timestamp")
    want = {}
    for i, url, when in captures:
        open_now = {"block": 0, "allow": 0}
        host = url.split("/")[2] if url else ""
        for key in {e[:3] for e in entries}:
            past = [e for e in entries if e[:3] == key and when and e[3] <= when]
            latest = [e[4] for e in past if e[3] == max(p[3] for p in past)]
            if latest and all(latest) and (host == key[2] or host.endswith("." + key[2])):
                open_now[key[1]] += 1
        want[i] = (open_now["block"], open_now["allow"], not open_now["block"] or open_now["allow"] > 0)
    got = {r["capture_id"]: (r["blocks"], r["allows"], r["allowed"]) for r in filter_captures(fetched, listed).collect()}
    assert got == want
    assert filter_captures(fetched.limit(0), listed).count() == 0
    assert filter_captures(fetched, listed.limit(0)).where("allowed").count() == len(captures)


def test_captures_without_an_id_are_blocked_too(spark):
    listed = spark.createDataFrame([("l", "block", "a.org", at(1), True)], "list string, kind string, domain string, changed timestamp, listed boolean")
    rows = [(None, "http://a.org/", at(1)), (None, "http://x.a.org/", at(2)), (None, "http://b.org/", at(2)), (1, "http://a.org/", at(0))]
    captures = spark.createDataFrame([*rows, rows[0]], "capture_id long, url string, fetched timestamp")
    got = sorted((r["host"], r["blocks"], r["allowed"]) for r in filter_captures(captures, listed).collect())
    assert got == [("a.org", 0, True), ("a.org", 1, False), ("b.org", 0, True), ("x.a.org", 1, False)]
