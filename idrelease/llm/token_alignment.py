"""Alignment of two tokenisations of the same texts, and how common each link between their tokens is.

Both token sequences spell the same bytes.  Where both have a token's end at the
same byte, the text can be cut.  Cuts are found by halving: from the middle of a
stretch outwards, each end of the first sequence is looked up in the second by
bisection until both have one, and the two halves are searched in the same way.
What lies between two cuts is a group of tokens that stand for each other.
Tokens are linked where their bytes overlap.

How many documents hold a link is counted over the whole corpus.  Documents are
kept together in blocks, so that a link's count is sent to each block once and
not to every document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.llm.packing import load_encoding
from idrelease.llm.pieces import load_pieces, model_path
from idrelease.llm.storage import stored

#: Tokens of the first sequence that are aligned at a time, and links that a block holds; one text may have more.
TOKENS, LINKS = 1 << 17, 1 << 21

#: Bits for either vocabulary's ids in a link.
BITS = 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, links array<long>, times array<int>"


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The values that two ascending arrays have in common, found by halving ``a``."""
    found = np.zeros(len(a), bool)
    low, high = np.array([0]), np.array([len(a)])
    left = right = (low + high) // 2  # what lies between them in a stretch is known to be in one array only
    while len(low):
        middle = (low + high) // 2
        upward = (right < high) & ((left == low) | (right - middle <= middle - left))
        at = np.where(upward, right, left - 1)
        shared = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        found[at[shared]] = True
        left, right = np.minimum(left, at), np.maximum(right, at + 1)
        half_low, half_high = np.append(low[shared], right[shared]), np.append(left[shared], high[shared])
        middle, on = (half_low + half_high) // 2, ~shared
        low, high = np.append(half_low, low[on]), np.append(half_high, high[on])
        left, right = np.append(middle, left[on]), np.append(middle, right[on])
        open_ = (low < left) | (right < high)
        low, high, left, right = low[open_], high[open_], left[open_], right[open_]
    return a[found]


class Aligner:
    """Two vocabularies with the bytes of their tokens; texts are aligned many at a time."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.encoding, self.pieces = load_encoding(ranks_path), load_pieces(pieces_path)
        self.bytes_a = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]
        self.size_a, self.size_b = (np.array([*map(len, table)]) for table in (self.bytes_a, self.pieces.surface))
        # What is written for an id within its side of a group, at the side's end, and at the group's end.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.size_a), len(self.size_b)))]

    def encode(self, text: str | None, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text by both vocabularies, given the second's; none where their bytes aren't a space and the text."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        spaced = " " + text
        ids_a = self.encoding.encode_to_numpy(spaced, allowed_special=set(), disallowed_special=())
        whole = spaced.encode()
        if b"".join(map(self.pieces.surface.__getitem__, ids_b.tolist())) != whole or self.encoding.decode_bytes(ids_a.tolist()) != whole:
            return none, none
        return ids_a.astype(np.int64), ids_b.astype(np.int64)

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[list]:
        """Per text: number of tokens on both sides, of groups and of links; the groups in writing; distinct links and how often each occurs.

        The texts are put behind each other.  As both sides end together at the
        end of each, that is a cut, too.
        """
        many_a, many_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded))
        ids_a, ids_b = map(np.concatenate, zip(*encoded))
        if not len(ids_a):
            return [[0] * len(encoded)] * 4 + [[""] * len(encoded)] + [[[]] * len(encoded)] * 2
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        cuts = shared_ends(ends_a, ends_b)
        upto_a, upto_b = np.cumsum(many_a), np.cumsum(many_b)
        text_ends = np.append(0, ends_a)[upto_a]
        groups = np.diff(np.searchsorted(cuts, text_ends, "right"), prepend=0)

        # In writing, a group's first side comes before its second one.
        before_b = np.append(0, np.searchsorted(ends_b, cuts, "right"))
        before_a = np.searchsorted(ends_a, cuts, "right")
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        written, table = np.empty(len(ids_a) + len(ids_b), np.int64), len(self.written) // 3
        written[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + table * (cuts[group_a] == ends_a)
        written[np.arange(len(ids_b)) + before_a[group_b]] = ids_b + 2 * table * (cuts[group_b] == ends_b)
        parts = np.split(written, (upto_a + upto_b)[:-1])
        texts = ["".join(map(self.written.__getitem__, part.tolist()))[:-1] for part in parts]

        # Each stretch between neighbouring ends of either side lies in one token of each, and is one link.
        ends = np.union1d(ends_a, ends_b)
        text = np.searchsorted(text_ends, ends)
        link = ids_a[np.searchsorted(ends_a, ends)] << BITS | ids_b[np.searchsorted(ends_b, ends)]
        distinct, times = np.unique(text << 2 * BITS | link, return_counts=True)
        bounds = np.searchsorted(distinct, np.arange(1, len(encoded)) << 2 * BITS)
        links = np.split(distinct & ((1 << 2 * BITS) - 1), bounds)
        return [many_a, many_b, groups, many_a + many_b - groups, texts, links, np.split(times.astype(np.int32), bounds)]


@lru_cache(2)
def load_aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """Loaded once in each Python worker."""
    return Aligner(ranks_path, pieces_path)


def align_documents(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """The aligned tokens of every document, for :func:`count_links` and other uses.

    Columns: ``doc_id`` (long), ``n_a`` and ``n_b`` (tokens by the byte-level
    and by the SentencePiece vocabulary), ``n_groups``, ``n_links``, ``groups``
    (such as ``5,7|9;8|3,4``: ids of both sides of each group, in order),
    ``block``, ``links`` (distinct; the first side's id times 2^20, plus the
    second's) and ``times`` (how often each link occurs).  The paths default
    to ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names; every executor must be able to read them.

    Null and empty texts have no tokens, nor has a text that one of the
    vocabularies doesn't spell out in full.  Each row is aligned on its own,
    also where it repeats another.
    """
    ranks, model = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), model_path(pieces_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = load_aligner(ranks, model), TaskContext.get().partitionId() << 32, 0
        kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]
        for batch in batches:
            waiting, tokens, first = [], 0, 0
            ids_b = chain.from_iterable(aligner.pieces.encode_all(batch["text"]))
            for row, (text, own_b) in enumerate(zip(batch["text"], ids_b), 1):
                waiting.append(aligner.encode(text.as_py(), own_b.values.to_numpy()))
                tokens += len(waiting[-1][0])
                if tokens >= TOKENS or row == len(batch):
                    columns = [pa.array(column, kind) for column, kind in zip(aligner.align(waiting), kinds)]
                    block, held = (block, held) if held < LINKS else (block + 1, 0)
                    held += len(columns[5].flatten())
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][first:row], *columns, pa.array([block] * len(waiting), pa.int64())], names=[*names, "block"]
                    ).select([field.split()[0] for field in ALIGNED.split(", ")])
                    waiting, tokens, first = [], 0, row

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``block``, ``links`` and ``times``.

    A link's count is the number of documents that hold it.  ``count_sum`` adds
    the counts up over a document's links, repeats included.  ``n_best`` counts
    those links that no other link of the same first token exceeds.
    """
    columns = [c for c in aligned.columns if c not in ("block", "links", "times")]
    held = stored(aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("docs")))
    counts = stored(held.groupBy("link").agg(F.sum("docs").alias("count")))
    first = F.shiftright("link", BITS)
    # No more rows than the first vocabulary has tokens.
    best = counts.groupBy(first.alias("token")).agg(F.max("count").alias("best"))
    known = (
        held.join(counts.hint("merge"), "link")
        .join(F.broadcast(best), first == F.col("token"))
        .select("block", "link", "count", (F.col("count") == F.col("best")).alias("is_best"))
    )

    def summed(documents: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(links := known["link"].to_numpy())
        links, counts, is_best = links[order], known["count"].to_numpy()[order], known["is_best"].to_numpy()[order]
        lists = documents["links"].combine_chunks()
        at = np.searchsorted(links, lists.flatten().to_numpy())
        times = documents["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())

        def per_document(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(values))[ends], prepend=0))

        added = [per_document(times * values[at]) for values in (is_best.astype(np.int64), counts)]
        return pa.Table.from_arrays([*documents.select(columns).columns, *added], names=[*columns, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(columns).schema)
    by_block = aligned.groupBy("block").cogroup(known.groupBy("block"))
    return by_block.applyInArrow(summed, f"{schema}, n_best long, count_sum long")
