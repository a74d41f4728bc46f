"""Piece encoding, token alignment and ranked search against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from idrelease.llm import lexical_search, token_alignment
from idrelease.llm.pieces import decode_pieces, encode_documents, encode_pieces, load_pieces, model_path

SCHEMA = "doc_id long, text string, ids string, links int, term string, block int"


def made_up_texts() -> list[str | None]:
    """Odd characters and spacing, spelled special tokens, copies, nothing at all, and long texts."""
    rng = random.Random(3)
    parts = ["the", "Then", "ion", "a", " ", "  ", "   ", "\n", "\r", "\t", "é", "日本", "😀", "▁", "\x00", "<s>", "<0x0A>", "<|endoftext|>", ");", "==", "²", ".", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [" ".join(rng.choices(["alpha", "beta", "Gamma", "of", "the", "x9"], k=rng.randint(1, 60))) for _ in range(200)]
    return [*texts, texts[0], texts[-1], None, "", " ", "\n", "a" * 3000, "=" * 700 + " " * 700, "long words " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(6)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_and_their_text_match_the_library(docs, pieces):
    rows = docs.select("text", encode_pieces("text").alias("ids")).select("*", decode_pieces("ids").alias("back")).collect()
    for text, ids, back in rows:
        assert ids == pieces.encode(text or "")
        assert back == pieces.decode(ids)


def test_single_characters_are_not_searched_for(pieces):
    """A character is the last token wherever no longer piece is, so looking it up would only take time."""
    model = load_pieces(model_path(None))
    assert min(length for _, (_, length) in model.automaton.iter("▁the▁motion▁of▁water")) == 2
    assert [*model.encode("the motion of water")] == pieces.encode("the motion of water")


def test_documents_keep_their_ids_and_texts(docs, pieces):
    rows = encode_documents(docs.coalesce(1)).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == len(made_up_texts())
    for r in rows:
        assert r["ids"] == pieces.encode(r["text"] or "")
        assert r["decoded"] == pieces.decode(r["ids"])


def test_a_word_of_many_texts_is_encoded_once(pieces, monkeypatch):
    model, seen = load_pieces(model_path(None)), []
    part_ids = model.part_ids
    monkeypatch.setattr(model, "part_ids", lambda part: seen.append(part) or part_ids(part))
    texts = made_up_texts() * 2
    found = [ids for some in model.encode_all(pa.array(texts)) for ids in some.to_pylist()]
    assert found == pieces.encode([text or "" for text in texts])
    assert len(seen) == len({*seen})


def test_any_ids_decode_as_in_the_library(spark, pieces):
    rng = random.Random(5)
    lists = [[rng.choice([0, 1, 2, rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(rng.randint(0, 9))] for _ in range(400)]
    rows = spark.createDataFrame([(ids,) for ids in lists] + [(None,)], "ids array<int>").select("ids", decode_pieces("ids")).collect()
    assert [text for _, text in rows] == [pieces.decode(ids) for ids in lists] + [None]


def byte_tables(pieces) -> tuple[Tokenizer, dict[str, int]]:
    """The byte-level tokenizer, and the byte that each of its characters stands for."""
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return plain, {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def test_alignment_matches_a_plain_walk_over_the_bytes(docs, pieces):
    plain, shown = byte_tables(pieces)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    want, links, holding = {}, {}, Counter()
    for i, text in texts.items():
        a = plain.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        spell_a = [bytes(shown[c] for c in token) for token in a.tokens]
        spell_b = [bytes([n - 3]) if 3 <= n < 259 else pieces.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            want[i], links[i] = (0, 0, 0, 0, ""), []
            continue
        at_a, at_b = np.cumsum([*map(len, spell_a)]).tolist(), np.cumsum([*map(len, spell_b)]).tolist()
        groups, x, y = [], 0, 0
        for cut in sorted({*at_a} & {*at_b}):
            u, v = at_a.index(cut, x) + 1, at_b.index(cut, y) + 1
            groups.append(",".join(map(str, a.ids[x:u])) + "|" + ",".join(map(str, b[y:v])))
            x, y = u, v
        own, x, y = [], 0, 0
        while x < len(at_a):
            own.append((a.ids[x], b[y]))
            x, y = x + (at_a[x] <= at_b[y]), y + (at_b[y] <= at_a[x])
        want[i], links[i] = (len(at_a), len(at_b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest()), own
        holding.update(set(own))
    best = defaultdict(int)
    for (first, _), n in holding.items():
        best[first] = max(best[first], n)
    aligned = token_alignment.align_documents(docs).cache()
    got = token_alignment.count_links(aligned).collect()
    aligned.unpersist()
    assert len(got) == len(texts)
    for r in got:
        digest = hashlib.sha256(r["groups"].encode()).hexdigest() if r["n_a"] else ""
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], digest) == want[r["doc_id"]]
        own = links[r["doc_id"]]
        assert (r["n_best"], r["count_sum"]) == (sum(holding[x] == best[x[0]] for x in own), sum(holding[x] for x in own))


@pytest.mark.parametrize("seed", range(20))
def test_halving_finds_all_shared_ends(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.unique(rng.integers(1, 400, rng.integers(1, 300))) for _ in range(2))
    assert token_alignment.shared_ends(a, b).tolist() == np.intersect1d(a, b).tolist()


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(split(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in queries:
        found = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(1, total)
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            if score := sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(split(text)) if c[t]):
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("at_once", [40, lexical_search.TERMS_AT_ONCE])
def test_search_matches_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(8)
    # Made-up words, from very common to rare; copied texts give equal scores.
    words = [f"W{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(1000 + i, text) for i, text in docs[:200]] + [(2000, None), (2001, "é_É w1"), (2002, "\x85ß1")]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(12)] + [(50, None), (51, "--"), (52, "É w1 ß1"), (53, "unseen")]
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.search_documents(*tables, k=20).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in got} == plain_search(docs, queries, 20) and len(got) == len({*got})


def test_pairs_are_bounded_below_the_sum_of_their_terms():
    # Two terms that never meet, and two that do.
    places, numbers = np.array([0, 1, 2, 2]), np.array([0, 1, 2, 3])
    block = lexical_search.Block(np.array([5, 5, 5]), places, numbers, np.ones(4, np.int64), np.array([9, 7, 5, 3]), (3, 15))
    assert block.bound((0, 1)) == block.most[0] and block.bound((2, 3)) == block.most[2] + block.most[3]


def test_odd_rows_and_empty_tables(spark):
    """Rows repeated whole, rows without an id, and ids that stand for two texts."""
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "a b c"), (None, None), (2, None)]
    odd = spark.createDataFrame([(i, t, "", 0, "", 0) for i, t in rows], SCHEMA)
    queries = odd.select(F.col("doc_id").alias("item_id"), F.lit("b").alias("text"))
    align = lambda docs: token_alignment.count_links(token_alignment.align_documents(docs))
    assert align(odd).count() == 6 and align(odd.limit(0)).count() == 0
    found = lexical_search.search_documents(odd, queries).where("item_id = 1").orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 1), (2, 1), (3, None)]
    assert lexical_search.search_documents(odd.limit(0), queries).count() == 0
    assert lexical_search.search_documents(odd, queries.limit(0)).count() == 0
    assert odd.limit(0).select(encode_pieces("text")).count() == 0
