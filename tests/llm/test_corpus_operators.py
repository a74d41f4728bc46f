"""Operators over documents against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idrelease.llm import exact_dedup, line_dedup, packing, quality_rules, sharding, simhash, source_mix
from idrelease.llm.quality_classifier import follow_leader, held_out, ngrams, score_quality, train_quality

SCHEMA = "doc_id long, text string, lang string, source string, size long, rank string, covered int, key string"


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, odd spacing, ties, nothing at all, and one very long one."""
    rng = random.Random(4)
    vocabulary = ["Ab", "cd#", "é", "fgh", "$$$", "i,", "日本", "k"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", "\n\t"), texts[1] + "  ", texts[2] + " end", "", None, " \n ", "one", "ONE"]
    return [*texts, "\n".join(f"line {i % 50} of many" for i in range(6000)), "A\u001cB C", "A B C"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, 7, "x", 1, "k") for i, t in enumerate(made_up_texts())]
    cached = spark.createDataFrame(rows, SCHEMA).repartition(5).cache()
    yield cached
    cached.unpersist()


@pytest.fixture(scope="module")
def odd(spark):
    """Rows repeated whole, rows without an id, and ids that stand for two texts."""
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "a b c"), (None, None), (2, None)]
    return spark.createDataFrame([(i, t, "en", None, 1, "", 0, "") for i, t in rows], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_text_features_match_a_plain_count(docs):
    texts = texts_of(docs)
    for row in quality_rules.text_features(docs, "doc_id").collect():
        found, text = words(texts[row["doc_id"]]), texts[row["doc_id"]]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want = (len(found), len("".join(found)), symbols, len(lines) - len(set(lines)), len(covered), len(lines))
        assert tuple(row[name] for name in quality_rules.FEATURES) == want


def test_verdicts_follow_the_counts_they_rest_on(docs):
    judged = quality_rules.judge_documents(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert judged.columns == ["doc_id", *counts, "base_failed", "kept", "n_lines", "stratum"]


def test_binomial_tail_is_exact(spark):
    from math import comb, log

    cases = [(0, 10), (3, 40), (7, 200)]
    df = spark.createDataFrame(cases, "hits long, trials long")
    got = df.select("hits", "trials", quality_rules.binomial_tail(F.col("hits"), F.col("trials"), 0.05).alias("p"))
    for hits, trials, p in got.collect():
        want = sum(comb(trials, i) * 0.05**i * 0.95 ** (trials - i) for i in range(hits + 1))
        assert p == pytest.approx(log(want))


def test_rules_reject_junk_only_where_labels_prove_it_safe(spark):
    good, junk = "word " * 3 + " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}$$" for i in range(60))
    rows = [(i, junk if i % 4 == 0 else good, "en" if i < 4000 else "rare") for i in range(4040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = quality_rules.judge_documents(docs, labels).groupBy("stratum", "kept").count().collect()
    # Thirty good labels cannot prove a cutoff safe, so "rare" keeps everything.
    assert {tuple(r) for r in kept} == {("en", True, 3000), ("en", False, 1000), ("rare", True, 40)}


def test_repeated_windows_are_cut_after_their_first_place(spark):
    passage = ["p one", "p two", "p three", "p four"]
    texts = {
        1: ["own 1", *passage, "end 1"],
        2: ["own 2", "  p one", "", "p two\t", "p three", "p four", "end 2"],
        3: ["p one", "p two"],
        4: [*passage, *passage],
    }
    docs = spark.createDataFrame([(i, "\n".join(t), 9) for i, t in texts.items()] + [(5, None, 9)], "doc_id long, text string, lines int")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {
        1: ("\n".join(texts[1]), 0), 2: ("own 2\n\nend 2", 4), 3: ("p one\np two", 0), 4: ("", 8), 5: (None, 0),
    }


def test_passages_within_a_line_and_copies_of_short_texts_are_cut(spark):
    # Made-up sentences; the passage lies within one line, first at its end and then in its middle.
    passage = " ".join(f"w{i}" for i in range(15)) + ". " + " ".join(f"v{i}" for i in range(40)) + "."
    texts = ["Own start. " + passage, "Another start. " + passage + " Its end.\nNext line.", "two\nlines", "two\nlines", "two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {
        0: (texts[0], 0), 1: ("Another start. Its end.\nNext line.", 1), 2: (texts[2], 0), 3: ("", 2), 4: ("two", 0),
    }


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def test_simhash_matches_all_pairs(docs):
    prints = {}
    for i, text in texts_of(docs).items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + 3]).encode(), 42) for k in range(max(1, len(found) - 2))] if found else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = {(i, f"{prints[i]:016x}", c) for i, c in plain_components(prints, 2).items()}
    found = simhash.near_duplicates(docs).select("doc_id", simhash.as_hex("fingerprint"), "component_id")
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 3, dtype=np.uint64)
    prints = base[rng.integers(0, 3, 300)] ^ (np.uint64(1) << rng.integers(0, 8, 300).astype(np.uint64))
    starts = np.repeat([0, 1, 130], [1, 129, 170])
    got = {(int(i), int(j)) for left, right in simhash.close_pairs(prints, starts, radius) for i, j in zip(left, right)}
    want = {
        (i, j) for i in range(300) for j in range(i + 1, 300)
        if starts[i] == starts[j] and int(prints[i] ^ prints[j]).bit_count() <= radius
    }
    assert got == want


def test_large_blocks_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    # Fingerprints of a chain that changes one low bit at a time share most of their sections.
    prints = {i: i ^ (i >> 1) for i in range(200)} | {1000 + i: (i * 7 + 1) << 40 for i in range(30)}
    df = spark.createDataFrame([(v, k) for k, v in prints.items()], "fingerprint long, first long").dropDuplicates(["fingerprint"])
    links = simhash.link_fingerprints(df, 1).collect()
    want, root = plain_components(prints, 1), {i: i for i in prints}
    for _ in range(len(prints)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert all(root[i] == root[want[i]] for i in prints)
    assert {want[a] == want[b] for a, b in links} == {True}


@pytest.mark.parametrize("block", [3, exact_dedup.BLOCK])
def test_exact_duplicates_match_a_dictionary(docs, monkeypatch, block):
    monkeypatch.setattr(exact_dedup, "BLOCK", block)
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 1000) if block == 3 else docs
    groups = defaultdict(list)
    for i, text in texts_of(short).items():
        groups["".join(words(text))].append((-len(text), i))
    want = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items() for _, i in g
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(short).collect()} == want


def test_mix_takes_near_its_targets(spark, docs):
    rows = [(i, " w" * (1 + i * i % 37), None if i % 3 == 0 else f"s{i % 3}") for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(many).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    # Weights 5, 2 and 1: the first source is full at twice its size, the others share the rest.
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["s1"]
    level = min(2 * sizes["s2"], rest * 2 / 3)
    assert targets == pytest.approx({"s1": 2 * sizes["s1"], "s2": level, None: rest - level})
    assert all(abs(taken[s] - targets[s]) <= 37 for s in targets)
    assert sorted(map(repr, got)) == sorted(map(repr, source_mix.mix_sources(many).collect()))
    assert source_mix.mix_sources(docs).count() == docs.count()


def test_packed_pieces_give_back_every_token(docs):
    import os

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # A made-up text that spells the end-of-text token.
    spelled = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit("one <|endoftext|> two<|endoftext|>")})
    docs = docs.unionByName(spelled)
    pieces = packing.pack_documents(docs).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4")))
        by_window[p["sequence_id"]].append((p["offset"], len(p["ids"]) // 4, p["tier"]))
    for i, text in texts_of(docs).items():
        ids = np.concatenate([ids for _, ids in sorted(by_doc[i], key=lambda x: x[0])]).tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]
    unfilled = 0
    for window in by_window.values():
        end = 0
        for offset, length, tier in sorted(window):
            assert offset == end
            end += length
        assert end <= tier
        unfilled += end < tier
    assert unfilled <= docs.rdd.getNumPartitions()


def test_every_tier_with_enough_pieces_has_windows_of_its_own():
    rng = random.Random(6)
    packer = packing.Packer(0)
    for i in range(20_000):
        packer.add(i, np.zeros(rng.randint(1, 2500) if i % 3 else rng.randint(1, 200), "<u4"))
    packer.finish()
    tokens, tiers = Counter(), {}
    for _, _, ids, _, window, _, tier, _ in packer.rows:
        tokens[window] += len(ids) // 4
        tiers[window] = tier
    windows = Counter(tiers.values())
    assert min(windows[tier] for tier in packing.TIERS) > 1000
    assert sum(tokens[w] < tiers[w] for w in tiers) <= 1


def test_shards_are_even_and_few_documents_move(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    placed = {n: {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(docs, n).collect()} for n in (7, 8)}
    for n, places in placed.items():
        sizes = Counter(shard for shard, _ in places.values())
        assert len(places) == 20_000 and len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1
        assert len(set(places.values())) == 20_000 and all(slot < sizes[shard] for shard, slot in places.values())
    moved = sum(placed[7][i][0] != placed[8][i][0] for i in range(20_000))
    assert moved < 0.35 * 20_000  # dealing out by remainder would move seven eighths


def test_classifier_is_right_on_documents_it_has_not_seen(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        signs = ["***", "%%%"] if i % 3 == 0 else ["and", "the"]
        rows.append((i, " ".join(rng.choices([f"w{k}" for k in range(200)], k=40) + signs * 5), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(docs.drop("quality"), docs.select("doc_id", "quality").where(~held_out()))
    unseen = docs.where(held_out()).select("quality", score_quality("text", model).alias("score")).collect()
    right = sum((r["score"] >= 0.7) == bool(r["quality"]) for r in unseen)
    assert len(unseen) > 100 and right >= 0.95 * len(unseen)
    assert zlib.crc32(b"12") % 4 == spark.range(12, 13).select(F.crc32(F.col("id").cast("string")) % 4).first()[0]
    assert len(ngrams(None)) == 0 and len(follow_leader([(ngrams("a b"), 1)])) == len(model)
    unlabelled = train_quality(docs, docs.select("doc_id", "quality").limit(0))
    assert docs.select(F.min(score_quality("text", unlabelled))).first()[0] > 0.99


def test_stuttering_is_known_in_words_that_training_never_saw(spark):
    # Made-up texts: every third one says each word five times.
    rng = random.Random(2)
    texts = [rng.sample([f"w{k}" for k in range(300)], 30) for _ in range(300)]
    rows = [(i, " ".join(w for w in t for _ in range(1 if i % 3 else 5)), int(i % 3 != 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    new = spark.createDataFrame([("x x x x y y y y z z z z " * 5,), (" ".join(f"n{k}" for k in range(60)),)], "text string")
    stutter, plain = [r[0] for r in new.select(score_quality("text", model)).collect()]
    assert stutter < 0.5 < 0.7 < plain


OPERATORS = {
    "rules": lambda d: quality_rules.judge_documents(d, d.select("doc_id", F.lit(1).alias("quality")).distinct()),
    "lines": line_dedup.dedup_lines,
    "simhash": simhash.near_duplicates,
    "exact": exact_dedup.exact_duplicates,
    "mix": source_mix.mix_sources,
    "shards": sharding.shard_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_packing_of_odd_rows_and_empty_tables(odd):
    packed = packing.pack_documents(odd)
    assert packed.where("start = 0").count() == odd.count()
    assert packing.pack_documents(odd.limit(0)).count() == 0
