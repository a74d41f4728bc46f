"""Packing of tokenised documents into training windows of several lengths.

Each document's tokens end with a separator.  Whole windows of the longest
length are cut off first.  What is left goes to the tier of the shortest window
that holds it.  A tier's window opens with one of its own pieces, and the gap
behind it is filled from the shorter tiers, the last filler being cut to fit.
Every window is therefore full, but for one at the end of each task.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The token that the vocabulary has besides its ranks.
END_OF_TEXT = "<|endoftext|>"

#: Window lengths, longest first; powers of two, so that short windows need no padding.
TIERS = (1024, 512, 256, 128)

#: Tokens that the windows of one training step hold together.
STEP_TOKENS = 65_536

#: Pieces that wait in a task until a window of their tier opens.
WAITING = 4096

#: Finished pieces handed on at a time; each can be as long as the longest window.
CHUNK = 256

#: What a piece has: ids are little-endian unsigned 32-bit numbers.
PIECES = {
    "doc_id": pa.int64(),
    "start": pa.int64(),
    "ids": pa.binary(),
    "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(),
    "offset": pa.int64(),
    "tier": pa.int64(),
    "step_group": pa.int64(),
}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks; the end-of-text token has the id after the last."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


class Packer:
    """Fills windows from the documents of one task, holding a bounded number of pieces."""

    def __init__(self, first_id: int, tiers: Sequence[int] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tuple(sorted(tiers, reverse=True)), step_tokens
        self.next_sequence = self.next_group = first_id
        self.waiting: dict[int, deque] = {tier: deque() for tier in self.tiers}
        self.group: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Cut a document into whole longest windows and a remainder that waits."""
        longest, total = self.tiers[0], len(ids)
        for start in range(0, total - longest + 1, longest):
            self._emit(longest, [(doc_id, start, ids[start : start + longest], total)])
        start = total - total % longest
        if start < total:
            self._wait((doc_id, start, ids[start:], total))
        if self._pieces() > WAITING:
            self._drain(WAITING // 2)

    def finish(self) -> None:
        """Pack what still waits; only the last window may be left unfilled."""
        self._drain(0)
        if rest := [piece for tier in self.tiers for piece in self.waiting[tier]]:
            self._emit(self.tiers[0], rest)

    def _pieces(self) -> int:
        return sum(map(len, self.waiting.values()))

    def _wait(self, piece: tuple) -> None:
        tier = min(t for t in self.tiers if t >= len(piece[2]))
        self.waiting[tier].append(piece)

    def _drain(self, left: int) -> None:
        """Make a window of each tier in turn, until ``left`` pieces wait or no window can be filled."""
        while self._pieces() > left and any([self.waiting[tier] and self._fill(tier) for tier in self.tiers]):
            pass

    def _fill(self, tier: int) -> bool:
        """One full window of ``tier``, or false if what waits in it and below is too little."""
        sources = [t for t in self.tiers if t <= tier]
        taken, room = [], tier
        while room:
            filled = [t for t in sources if self.waiting[t]]
            if not filled:
                for piece in taken:
                    self._wait(piece)
                return False
            # The longest piece that fits whole, or else a cut from the shortest tier.
            source = next((t for t in filled if len(self.waiting[t][0][2]) <= room), filled[-1])
            doc_id, start, ids, total = self.waiting[source].popleft()
            taken.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                self._wait((doc_id, start + room, ids[room:], total))
            room -= len(taken[-1][2])
        self._emit(tier, taken)
        return True

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        """Give a window its number and its step group; full groups hold equally many tokens."""
        group, members = self.group.get(tier, (None, 0))
        if group is None or members == max(1, self.step_tokens // tier):
            group, members, self.next_group = self.next_group, 0, self.next_group + 1
        self.group[tier] = (group, members + 1)
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids.tobytes(), total, self.next_sequence, offset, tier, group))
            offset += len(ids)
        self.next_sequence += 1

    def batch(self) -> pa.RecordBatch:
        """The finished pieces as Arrow columns; they are then forgotten."""
        columns = zip(*self.rows) if self.rows else [()] * len(PIECES)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, PIECES.values())]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, names=list(PIECES))


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    *,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    separator: int = 0,
) -> DataFrame:
    """Pieces of all documents with their places in training windows.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``ids`` (binary, little-endian unsigned 32-bit token ids), ``doc_tokens``
    (with the separator), ``sequence_id``, ``offset`` in that window, ``tier``
    (the window's length) and ``step_group`` (windows of one tier that make up
    a training step).  ``ranks_path`` names the vocabulary's rank file, by
    default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names;
    every executor must be able to read it.

    Each task packs the rows it reads, so no text is shuffled.  A null or empty
    text is a separator alone.  Rows that repeat a document are packed each
    time.  Where a text spells the end-of-text token, it has that token's id.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        packer = Packer(TaskContext.get().partitionId() << 36, tiers, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.append(ids, separator).astype("<u4"))
                if len(packer.rows) >= CHUNK:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()

    kinds = {pa.int64(): "long", pa.binary(): "binary"}
    schema = ", ".join(f"{name} {kinds[kind]}" for name, kind in PIECES.items())
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
