"""Ranked search of a whole corpus for many queries, with bounds on pairs of terms.

An index keeps, for every document, its length and how often it has each term
of the queries.  Documents are ranked in blocks.  For each block and each pair
of terms that a query puts together, a list of the documents with both gives
the most that the pair can add to a score.  That is often far less than what
the two terms can add on their own.  When a query is run, pairs whose bounds
together stay below the score of the last document ranked so far can't bring
in a new one.  Only the other pairs' documents are looked at, and each is
dropped as soon as what is left can't lift it far enough.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.llm.storage import stored

#: Terms that one pass over the index serves; queries with more take further passes.
TERMS_AT_ONCE = 1 << 17

#: Groups of tasks whose best documents are ranked before all are.
GROUPS = 256

#: Small letters for A to Z, a space for every other ASCII character that is no letter or digit.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Stands for a null doc_id, which comes last among equal scores.
NO_ID = 2**63 - 1

INDEX = "doc_id long, length long, terms array<int>, times array<int>"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, length, terms, times)`` of every document: all its terms counted, and those of ``vocabulary`` by number."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, times = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py())
                counts = Counter(map(vocabulary.get, found))
                counts.pop(None, None)
                lengths.append(len(found))
                numbers.append([*counts])
                times.append([*counts.values()])
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (numbers, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


class Block:
    """The documents of a block by term: ascending places in the block, and what the term adds to each score."""

    def __init__(self, lengths: np.ndarray, places: np.ndarray, numbers: np.ndarray, times: np.ndarray, weights: np.ndarray, mean: tuple[int, int]):
        documents, total = mean
        norm = 50 + 50 * lengths * documents // total
        added = weights[numbers] * (10**9 * times // (1000 * times + 20 * norm[places]))
        order = np.argsort(numbers, kind="stable")
        self.size = len(lengths)
        self.starts = np.searchsorted(numbers[order], np.arange(len(weights) + 1))
        self.places, self.added = places[order], added[order]
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, numbers, added)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        here = slice(self.starts[term], self.starts[term + 1])
        return self.places[here], self.added[here]

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that one or two terms add to any score, taken from the documents that have both."""
        most = int(self.most[list(pair)].max())
        if len(pair) == 2 and self.most[list(pair)].all():
            (left, left_added), (right, right_added) = map(self.postings, pair)
            _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
            if len(i):
                most = max(most, int((left_added[i] + right_added[j]).max()))
        return most

    def candidates(self, pairs: list[tuple[int, ...]], bounds: dict[tuple[int, ...], int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that reach ``least``; a few that don't may be among them."""
        ranked = sorted(pairs, key=bounds.__getitem__)
        below = 0  # what the pairs that are looked up later can add
        while ranked and below + bounds[ranked[0]] < least:
            below += bounds[ranked.pop(0)]
        later = sorted(set(pairs) - set(ranked), key=bounds.__getitem__, reverse=True)
        sums = np.zeros(self.size, np.int64)
        for term in (t for pair in ranked for t in pair):
            places, added = self.postings(term)
            sums[places] += added
        found = np.flatnonzero((sums > 0) & (sums + below >= least))
        scores = sums[found]
        for pair in later:
            for term in pair:
                places, added = self.postings(term)
                at = np.minimum(np.searchsorted(places, found), max(0, len(places) - 1))
                scores += np.where(places[at] == found, added[at], 0) if len(places) else 0
            below -= bounds[pair]
            left = scores + below >= least
            found, scores = found[left], scores[left]
        return found, scores


def _ranked(index: DataFrame, queries: list[tuple[int, list[tuple[int, ...]]]], weights: np.ndarray, mean: tuple[int, int], k: int) -> DataFrame:
    """``(item_id, doc_id, score, part)``: for each query the best ``k`` documents of each task."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, _ in queries}
        pairs = {pair for _, own in queries for pair in own}
        for batch in batches:
            lists = batch["terms"]
            places = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            columns = (column.to_numpy().astype(np.int64) for column in (lists.flatten(), batch["times"].flatten()))
            block = Block(batch["length"].to_numpy(), places, *columns, weights, mean)
            bounds = {pair: block.bound(pair) for pair in pairs}
            for item, own in queries:
                scores, docs = best[item]
                found, new = block.candidates(own, bounds, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    scores, docs = np.append(scores, new), np.append(docs, ids[found])
                    order = np.lexsort((docs, -scores))[:k]
                    best[item] = scores[order], docs[order]
        part = TaskContext.get().partitionId() % GROUPS
        for item, (scores, docs) in best.items():
            columns = [pa.array([item] * len(docs), pa.int64()), pa.array(docs, mask=docs == NO_ID), pa.array(scores), pa.array([part] * len(docs), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score", "part"])

    return index.mapInArrow(rank, "item_id long, doc_id long, score long, part int")


def _passes(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The queries' terms, as many queries at a time as one pass takes; rows of one item_id are one query."""
    texts = queries.groupBy(F.col("item_id").cast("long")).agg(F.array_join(F.collect_set("text"), " "))
    at_once, seen = {}, set()
    for item, text in texts.toLocalIterator():
        own = set(terms(text))
        if at_once and len(seen | own) > TERMS_AT_ONCE:
            yield at_once
            at_once, seen = {}, set()
        at_once[item], seen = own, seen | own
    if at_once:
        yield at_once


def _search(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    index = stored(index_terms(docs, vocabulary))
    documents, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # A row for each term of this pass at most.
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    paired = []
    for item, own in queries.items():
        # Rare terms seldom meet, so a pair of them is bounded far below their sum.
        numbers = sorted((vocabulary[term] for term in own), key=lambda i: (-weights[i], i))
        paired.append((item, [tuple(numbers[i:j]) for i, j in pairwise([*range(0, len(numbers), 2), len(numbers)])]))
    return _ranked(index, paired, weights, (documents, max(1, total)), k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``queries`` the ``k`` documents that score highest.

    ``docs`` and ``queries`` have ``text`` and whole numbers in ``doc_id`` and
    ``item_id``.  A score adds up, over the query's distinct terms, the term's
    weight times its share in the document, in whole numbers: rare terms weigh
    more, repeats count less and less, and long documents are marked down.
    Only scores above 0 are ranked.  Equal scores go by ascending doc_id, null
    last.  Rows that repeat a document are ranked each.  A null text has no
    terms, and a query without terms finds nothing.
    """
    best = None
    for at_once in _passes(queries):
        found = _search(docs, at_once, k)
        best = found if best is None else best.unionByName(found)
    if best is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    first = (F.desc("score"), F.asc_nulls_last("doc_id"))
    # Ranked in groups of tasks first, so that no task gets the documents that all tasks found.
    some = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*first))).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*first)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
