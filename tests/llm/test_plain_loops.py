"""Corpus operators against plain loops over random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict, deque
from math import comb

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idrelease.llm import line_dedup, quality_rules, revisits, sharding, source_mix
from idrelease.llm.quality_classifier import WEIGHTS, ngrams, score_quality


def test_cutoffs_are_the_best_of_those_proven_safe(spark):
    rng = random.Random(12)
    rows = []
    for stratum, n in (("en", 1500), (None, 1200), ("few", 60)):
        for _ in range(n):
            quality = rng.choice([1, 1, 0, None])
            junk = rng.random() < (0.5 if quality == 0 else 0.004)
            rows.append((stratum, quality, 100, rng.randint(10, 60) if junk else rng.randint(0, 12), rng.randint(0, 40)))
    rules = {"symbols": ("n_symbols", "n_words", (0.05, 0.1, 0.2, 0.4)), "lines": ("n_dup_lines", "n_words", (0.1, 0.3))}
    labelled = spark.createDataFrame(rows, "stratum string, quality int, n_words long, n_symbols long, n_dup_lines long")
    got = {tuple(r) for r in quality_rules.choose_cutoffs(labelled, rules).collect()}

    counts = {}
    for number, (rule, (_, _, cutoffs)) in enumerate(rules.items()):
        for cutoff in cutoffs:
            for stratum in ("en", None, "few"):
                mine = [r for r in rows if r[0] == stratum]
                over = [r[1] for r in mine if r[3 + number] / r[2] > cutoff]
                counts[stratum, rule, cutoff] = (sum(r[1] == 1 for r in mine), over.count(1), over.count(0))
    share, want = 0.05 / len(rules), {}
    for (stratum, rule, cutoff), (good, wrong, right) in counts.items():
        chance = sum(comb(good, i) * share**i * (1 - share) ** (good - i) for i in range(wrong + 1))
        if chance <= 0.05 / len(counts) and right > wrong:
            found = ((right, cutoff), (stratum, rule, cutoff, good, wrong, right))
            want[stratum, rule] = max(want.get((stratum, rule), found), found)
    assert got == {found for _, found in want.values()}
    assert {r[0] for r in got} == {"en", None}


def plain_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    """``texts``, whose lines are one sentence each, without their repeated windows."""
    seen, gone = set(), defaultdict(set)
    for i, text in sorted(texts.items()):
        lines = [(at, line) for at, line in enumerate(text.split("\n")) if line]
        sizes = [len(line.split()) for _, line in lines]
        spans = set()
        for a in range(len(lines)):
            long_enough = [b for b in range(a + 1, len(lines) + 1) if sum(sizes[a:b]) >= line_dedup.WORDS]
            spans |= {(a, min(long_enough), "")} if long_enough else set()
            three = a + line_dedup.LINES
            if three <= len(lines) and sum(sizes[a:three]) < line_dedup.WORDS:
                spans.add((a, three, "lines"))
        for b in range(1, len(lines) + 1):
            long_enough = [a for a in range(b) if sum(sizes[a:b]) >= line_dedup.WORDS]
            spans |= {(max(long_enough), b, "")} if long_enough else set()
        if 0 < len(lines) < line_dedup.LINES and sum(sizes) < line_dedup.WORDS:
            spans.add((0, len(lines), "text"))
        for a, b, kind in sorted(spans):
            window = (kind, *[line for _, line in lines[a:b]])
            if window in seen:
                gone[i] |= {at for at, _ in lines[a:b]}
            seen.add(window)
    return {i: "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone[i]) for i, text in texts.items()}


@pytest.mark.parametrize("longest", [5, 16])
def test_repeated_windows_of_random_texts_are_cut(spark, longest):
    rng = random.Random(longest)
    pool = ["", *[" ".join(f"w{k}x{i}" for i in range(rng.randint(1, longest))) for k in range(14)]]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(0, 9))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = plain_line_dedup(texts)
    assert {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()} == want
    assert 20 < sum(want[i] != texts[i] for i in texts) < 150


def test_many_texts_are_shortened_as_one_by_one():
    """Made-up sentences with all kinds of stops; nulls stay null."""
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab.!? \t。！？\n", k=30)) for _ in range(500)]
    for text in texts:
        plain = [re.findall(r".*?(?:[.!?][ \t]+|[。！？]+|$)", line) for line in text.split("\n")]
        assert line_dedup.sentences(text) == [[*filter(None, line)] for line in plain]
    ranges = [[(i, i + rng.randint(1, 3)) for i in rng.sample(range(9), rng.randint(0, 4))] for _ in texts]
    spans = pa.array([*ranges, None], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
    got = [tuple(r.values()) for r in line_dedup.shortened(pa.array([*texts, None]), spans).to_pylist()]
    assert got == [*map(line_dedup.without, texts, ranges), (None, None)]


def test_copies_are_the_whole_numbers_that_a_walk_crosses(spark):
    rng = random.Random(5)
    sources = [None, "a", "b", "c", "d", "é"]
    rows = [(i, "w " * rng.choice([0, 1, 2, 5, 9, 30]), rng.choices(sources, [9, 1, 1, 2, 5, 2])[0]) for i in range(1200)]
    got = {r["doc_id"]: r for r in source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    target = {s: 2 * sizes[s] if s in full else level * weight[s] for s in order}

    begins = spark.createDataFrame([(s,) for s in order], "source string").select("source", F.pmod(F.xxhash64(F.lit(7), "source"), F.lit(source_mix.PARTS)))
    first = dict(map(tuple, begins.collect()))
    for source in order:
        walked = sorted((len(text.split()), i) for i, text, other in rows if text and other == source)
        walks = []
        for n in range(source_mix.TRIES):
            at, copies = first[source] + n * source_mix.PARTS // source_mix.TRIES, {}
            for size, i in walked:
                ahead = at + int(got[i]["target"] / got[i]["source_size"] * source_mix.PARTS)
                copies[i] = ahead // source_mix.PARTS - at // source_mix.PARTS
                at = ahead
            walks.append((abs(sum(size * copies[i] for size, i in walked) - got[walked[0][1]]["target"]), n, copies))
        miss, _, copies = min(walks, key=lambda walk: walk[:2])
        assert miss < 0.02 * target[source]
        for size, i in walked:
            row = got.pop(i)
            assert (row["size"], row["source_size"], row["copies"]) == (size, sizes[source], copies[i])
            assert row["target"] == pytest.approx(target[source])
    assert all(row["copies"] == row["size"] == 0 for row in got.values())


@pytest.mark.parametrize("seed", range(3))
def test_overflowing_rows_take_the_next_free_places_clockwise(spark, seed):
    rng, shards, positions = random.Random(seed), 5, 48
    owner = [p % shards if p < shards else rng.randrange(shards) for p in range(positions)]
    rng.shuffle(owner)
    rows = [rng.choice([0, 1, 3, 8]) for _ in range(positions)]
    rows[rng.randrange(positions)] += sum(rows) // 2  # a third of all rows
    counts = spark.createDataFrame([(p, n) for p, n in enumerate(rows) if n], "position long, rows long")
    owners = spark.createDataFrame(list(enumerate(owner)), "position long, shard int")
    got, slots = {}, defaultdict(list)
    for r in sharding.placement(counts, owners, shards).collect():
        for k in range(r["to_rank"] - r["from_rank"]):
            got[r["position"], r["from_rank"] + k] = r["shard"]
            slots[r["shard"]].append(r["from_slot"] + k)

    total = sum(rows)
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    left, want, leavers = quota[:], {}, defaultdict(list)
    for p, n in enumerate(rows):
        for rank in range(n):
            if left[owner[p]]:
                left[owner[p]] -= 1
                want[p, rank] = owner[p]
            else:
                leavers[p].append((p, rank))
    own = {s: [p for p in range(positions) if owner[p] == s] for s in range(shards)}
    free = {p: (i + 1) * left[s] // len(own[s]) - i * left[s] // len(own[s]) for s in own for i, p in enumerate(own[s])}

    def walk(start: int) -> dict | None:
        """Where leavers go on a walk around the ring, if no place is met before someone needs it."""
        waiting, placed = deque(), {}
        for p in [*range(start, positions), *range(start)]:
            waiting += leavers[p]
            if len(waiting) < free[p]:
                return None
            placed |= {waiting.popleft(): owner[p] for _ in range(free[p])}
        return placed

    assert got == want | next(placed for placed in map(walk, range(positions)) if placed is not None)
    assert all(sorted(slots[s]) == list(range(quota[s])) for s in range(shards))


def test_scores_are_sums_over_the_words_and_pairs_of_a_text(spark):
    weights = np.random.default_rng(3).normal(size=WEIGHTS + 1).astype(np.float32)
    texts = ["a b a b a", "One, two; one", "", None, " \n", "é " * 4000, "a b a b a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = dict(map(tuple, docs.select("doc_id", score_quality("text", weights)).collect()))
    for i, text in enumerate(texts):
        times = Counter(ngrams(text).tolist())
        length = sum(times.values()) ** 0.5 or 1.0  # each value is the root of a count
        total = float(weights[WEIGHTS]) + sum(float(weights[g]) * n**0.5 for g, n in times.items()) / length
        assert got[i] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)
    assert docs.limit(0).select(score_quality("text", weights)).count() == 0


def test_revisits_of_random_captures_match_a_search_through_all(spark):
    rng = random.Random(10)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    pages = {"http://a.org/x": "x", "https://www.A.org/x#top": "x", "http://a.org/y": "y", None: None}
    rows = []
    for i in range(400):
        headers = [(name, value) for name, value in (("ETag", rng.choice(['"1"', 'W/"1"', '"2"', None])), ("Last-Modified", rng.choice(["m1", "m2", None]))) if value]
        when = rng.choice([None, *range(60)])
        rows.append((i, rng.choice(list(pages)), None if when is None else start + dt.timedelta(seconds=when), rng.choice([200, 304, 304, 404, None]), headers or None))
    rows += rows[:40]  # stored twice
    schema = "record_id long, url string, fetched timestamp, status int, headers array<struct<name:string,value:string>>"
    got = Counter((r["record_id"], r["outcome"], r["source_id"]) for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect())

    want = Counter()
    for i, url, when, status, headers in rows:
        if status != 304:
            want[i, "full", i] += 1
            continue
        earlier = [r for r in rows if url and when and r[3] == 200 and r[2] and pages[r[1]] == pages[url] and (r[2], r[0]) < (when, i)]
        if not earlier:
            want[i, "missing", None] += 1
            continue
        source = max(earlier, key=lambda r: (r[2], r[0]))
        new, old = dict(headers or []), dict(source[4] or [])
        shared = [name for name in ("ETag", "Last-Modified") if name in new and name in old]
        changed = bool(shared) and new[shared[0]].removeprefix("W/") != old[shared[0]].removeprefix("W/")
        want[(i, "changed", None) if changed else (i, "resolved", source[0])] += 1
    assert got == want
    assert {outcome for _, outcome, _ in want} == {"full", "missing", "changed", "resolved"}


CLASHING = "row long, version string, copies string, rank int, component_id string, cut int, covered int, span int, place string, size string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_columns_of_any_name(spark, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(i, f"Text number {i} " * 3, "s", *[None if i % 2 else 1 if "string" not in c else "1" for c in CLASHING.split(", ")]) for i in range(6)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {CLASHING}").withColumn("n_chars", F.length("text").cast("long"))
    found = stage(spark, docs, str(tmp_path))
    assert found.count() > 0
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    if name != "packing":
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}
