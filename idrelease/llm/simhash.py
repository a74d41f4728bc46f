"""Near-duplicates by SimHash, compared 64 at a time in bit planes.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form a component.

Two fingerprints that differ in at most r bits agree in one of any r + 1
sections of their bits, so only fingerprints that share a section are compared.
Where many share one, their other bits are cut into sections again.  A block
that still is large has few open bits, and so few distinct fingerprints.

Within a block, plane b holds bit b of 64 fingerprints in one word.  A
fingerprint is compared with all 64 by exclusive or, plane after plane, and
carry-save counters add up the 64 distances side by side.  Once all 64 are
beyond the radius, the word is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrelease.llm.storage import stored
from idrelease.operators.graph import connected_components

BITS = 64
EVERY = (1 << BITS) - 1

#: A block of more fingerprints is cut again.
BLOCK = 1024

#: Shingles hashed, and comparisons made, at a time.
CHUNK = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: A-Z lower-cased, words split at ASCII white space.

    A text of fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        stop = min(total, start + CHUNK)
        spans = zip(*[words[start + k : stop + k] for k in range(shingle)]) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(span), 42) for span in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the 64 bits are held in a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], signed], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of fingerprints of one block that differ in at most ``radius`` bits.

    ``starts`` has, for each fingerprint, the index of its block's first one.
    """
    index = np.arange(len(prints))
    rank = index - starts
    lane = (rank % 64).astype(np.uint64)
    heads = np.flatnonzero(lane == 0)
    word = np.cumsum(lane == 0) - 1
    one, none = np.uint64(1), np.uint64(0)
    planes = [np.bitwise_or.reduceat((prints >> np.uint64(b) & one) << lane, heads) for b in range(BITS)]
    filled = np.bitwise_or.reduceat(one << lane, heads)
    # Each fingerprint meets its own word and the later ones of its block.
    final = np.searchsorted(starts, starts, side="right") - 1
    meets = word[final] - word + 1
    ends = np.cumsum(meets)
    depth = radius.bit_length()
    spare = (1 << depth) - 1 - radius
    for start in range(0, int(ends[-1]), CHUNK):
        pair = np.arange(start, min(start + CHUNK, int(ends[-1])))
        left = np.searchsorted(ends, pair, side="right")
        right = word[left] + pair - (ends[left] - meets[left])
        own = np.where(right == word[left], (one << lane[left]) | ((one << lane[left]) - one), none)
        beyond = ~filled[right] | own
        # Counters start so high that one step past the radius overflows them.
        count = [np.full(len(pair), ~none if spare >> k & 1 else none) for k in range(depth)]
        for b in range(BITS):
            carry = planes[b][right] ^ (none - (prints[left] >> np.uint64(b) & one))
            for k in range(depth):
                count[k], carry = count[k] ^ carry, count[k] & carry
            beyond |= carry
            if b % 8 == 7:
                alive = beyond != ~none
                left, right, beyond = left[alive], right[alive], beyond[alive]
                count = [c[alive] for c in count]
        near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, place = np.nonzero(near)
        yield left[at], heads[right[at]] + place


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``root`` with the trees of each linked pair joined; the smallest index leads a tree."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _sections(agreed: int, parts: int) -> list[int]:
    """``agreed`` with each of ``parts`` sections of the open bits added in turn."""
    open_bits = [b for b in range(BITS) if not agreed >> b & 1]
    return [agreed | sum(1 << int(b) for b in part) for part in np.array_split(open_bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _blocks(prints: DataFrame, radius: int) -> DataFrame:
    """``(agreed, section, fingerprint, first)``: every close pair shares a block (agreed, section)."""
    masks, rows, small = {0: _sections(0, radius + 1)}, prints.withColumn("agreed", F.lit(0).cast("long")), None
    while True:
        cuts = F.create_map(
            *[F.lit(x) for agreed, cut in masks.items() for x in (_signed(agreed), [_signed(m) for m in cut])]
        )
        cut = rows.select("fingerprint", "first", F.explode(cuts[F.col("agreed")]).alias("agreed")).withColumn(
            "section", F.col("fingerprint").bitwiseAND(F.col("agreed"))
        )
        key = ["agreed", "section"]
        sizes = cut.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > 1)
        sized = stored(cut.join(sizes.repartition(*key, "size"), key))
        done = sized.where(F.col("size") <= BLOCK).drop("size")
        small = done if small is None else small.unionByName(done)
        rows = sized.where(F.col("size") > BLOCK).drop("size", "section")
        if rows.isEmpty():
            return small
        masks = {m: _sections(m, radius + 1) for cut in masks.values() for m in cut}


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows sorted by their first two columns, regrouped so that no block is split."""
    held = np.empty((0, 4), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
        turns = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1))
        if len(turns):
            yield held[: turns[-1] + 1]
            held = held[turns[-1] + 1 :]
    if len(held):
        yield held


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(src, dst)`` links that join all fingerprints within ``radius`` bits, directly or in steps.

    ``prints`` has distinct ``fingerprint`` values, each with ``first``, the
    number that stands for it.  Within a block each fingerprint is linked only
    to the first one it is connected with, so a dense group gives few links.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            begins = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            starts = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            root = np.arange(len(rows))
            for left, right in close_pairs(rows[:, 2].copy().view(np.uint64), starts, radius):
                root = _merge(root, left, right)
            linked = np.flatnonzero(root != np.arange(len(rows)))
            ends = [pa.array(rows[linked, 3]), pa.array(rows[root[linked], 3])]
            yield pa.RecordBatch.from_arrays(ends, names=["src", "dst"])

    dealt = (
        _blocks(prints, radius)
        .select("agreed", "section", "fingerprint", "first")
        .repartition("agreed", "section")
        .sortWithinPartitions("agreed", "section", "first")
    )
    return dealt.mapInArrow(compared, "src long, dst long")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, a row for each row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``radius`` differing bits.  Null texts count as empty; all texts
    without words have fingerprint 0 and are linked like any others.  Rows
    without a doc_id get a fingerprint and join the component of rows with the
    same one, but link nothing.  No documents give no rows.
    """
    marked = stored(fingerprints(docs, shingle))
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = link_fingerprints(firsts.where(F.col("first").isNotNull()), radius)
    components = connected_components(links)
    joined = firsts.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    # Stored, so that the join is split where very many texts share a fingerprint.
    return marked.join(stored(joined), "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: str) -> Column:
    """The column of fingerprints as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
