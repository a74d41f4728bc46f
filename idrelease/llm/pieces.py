"""SentencePiece encoding and decoding of whole texts, by the last token of every prefix.

A vocabulary of merges gives each text one encoding, and cutting its last token
off leaves the encoding of a shorter prefix.  So it is enough to know the last
token of every prefix.  An automaton finds all pieces that end at a place.  Of
these the last token is the one that stays whole beside the last token of the
prefix before it, which is a test of two pieces alone.  The ids are then read
off from the end of the text backwards.

No piece reaches across the borders of words, so texts are cut there.  Of many
texts, each different word is encoded once, and its ids are copied to its places.
"""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What stands for a space inside pieces.
SPACE = "▁"

#: Kinds of characters.  A part of a text is a run of letters or of others with the spaces before it, or one line feed.
OTHER, LETTER, BLANK, FEED = range(4)

#: Texts that are cut into parts at a time, different parts that are encoded at a time, and pairs of pieces that are remembered.
TEXTS, PARTS, PAIRS = 256, 1 << 14, 1 << 18

# A byte that is no part of a character becomes one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def borders(text: str, kinds: np.ndarray) -> np.ndarray:
    """Whether a part begins, for each character of ``text``."""
    own = kinds[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), len(kinds) - 1)]
    before, after = own[:-1], own[1:]
    begins = np.ones(len(own), bool)
    begins[1:] = (before != after) & (before != BLANK) | (before == FEED) | (after == FEED)
    return begins


class PieceModel:
    """The merges of a SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {pieces[i]: (i,) for i in plain}
        self.rank = {pieces[i]: -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # The bytes that each id stands for.
        self.surface = [b"" if model.is_control(i) else pieces[i].replace(SPACE, " ").encode() for i in range(len(pieces))]
        for byte, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([byte])
        self.surface[model.unk_id()] = " ⁇ ".encode()
        self.controls = {i for i in range(len(pieces)) if model.is_control(i)}
        self.spaced = {i for i in plain if pieces[i].startswith(SPACE)}
        self.halves = lru_cache(None)(self._halves)  # one entry for each piece at most
        self.stay_apart = lru_cache(PAIRS)(self._stay_apart)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece of two characters or more in a text, with its length; decoding never builds it."""
        found = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                found.add_word(piece, (piece, len(piece)))
        found.make_automaton()
        return found

    @cached_property
    def kinds(self) -> np.ndarray:
        """The kind of each character up to U+FFFF, which stands for all above; one kind only if a piece reaches across parts."""
        kinds = np.fromiter((LETTER if chr(i).isalpha() else OTHER for i in range(1 << 16)), np.uint8)
        kinds[[ord(SPACE), ord("\n")]] = BLANK, FEED
        pieces = [*self.ids]
        inside = np.ones(sum(map(len, pieces)), bool)
        inside[np.cumsum([0, *map(len, pieces[:-1])])] = False
        return kinds * (not (borders("".join(pieces), kinds) & inside).any())

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by the rule itself: the best pair is merged, the leftmost of equal ones, until none is left."""
        pieces, rank = list(text), self.rank
        while found := [(rank[a + b], i) for i, (a, b) in enumerate(pairwise(pieces)) if a + b in rank]:
            _, i = min(found)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """What the last merge of a piece joined; None for a piece that merging never makes."""
        left, rank = list(piece), self.rank
        while len(left) > 2 and (found := [(rank[a + b], i) for i, (a, b) in enumerate(pairwise(left)) if a + b in rank]):
            _, i = min(found)
            left[i : i + 2] = [left[i] + left[i + 1]]
        return tuple(left) if len(left) == 2 else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``right`` follows ``left`` in the encoding of the two; an empty ``left`` is the start of a text.

        The merges that made the two are undone, latest first.  If what then
        meets at the border makes a piece that ranks before the merge just
        undone, that piece would have been made instead.
        """
        rank, halves = self.rank, self.halves
        if SPACE * 2 in left + right:  # runs of spaces rank alike, so the place decides
            return self.merged(left + right) == [x for x in (left, right) if x]
        if any(len(x) > 1 and not halves(x) for x in (left, right)) or left and left + right in rank:
            return False
        while left and len(left) + len(right) > 2:
            if len(right) == 1 or len(left) > 1 and rank[left] > rank[right]:
                undone, left = rank[left], halves(left)[1]
                crossed = rank.get(left + right, undone) < undone
            else:
                undone, right = rank[right], halves(right)[0]
                crossed = left + right in rank and rank[left + right] <= undone
            if crossed:
                return False
        return True

    def part_ids(self, text: str) -> tuple[int, ...]:
        """The ids of a part of a text."""
        last = ["", *text]  # of each prefix; a character that no longer piece ends with stands alone
        known, stay_apart = -1, self.stay_apart
        for end, (piece, length) in self.automaton.iter(text):  # in order of their ends
            if end != known and stay_apart(last[end + 1 - length], piece):
                last[end + 1], known = piece, end
        found, end = [], len(text)
        while end:
            found.append(self.ids.get(last[end]) or tuple(self.byte_ids[byte] for byte in last[end].encode()))
            end -= len(last[end])
        return tuple(chain.from_iterable(reversed(found)))

    def cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The parts of all texts in a row, and how many there are up to each text's end."""
        texts = [*map(self.normalize, texts)]
        joined, ends = "".join(texts), np.cumsum([*map(len, texts)], dtype=np.int64)
        begins = borders(joined, self.kinds)
        begins[ends[ends < len(joined)]] = True
        begins, data = np.flatnonzero(begins), joined.encode()
        places = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)  # of each character's first byte
        buffers = [None, pa.py_buffer(np.append(places[begins], len(data))), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(begins), buffers).dictionary_encode(), np.searchsorted(begins, ends)

    def encode_all(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of all texts, some texts at a time; none for null."""
        slices = (texts[i : i + TEXTS] for i in range(0, len(texts) or 1, TEXTS))
        cut, upto = zip(*(self.cut(some.fill_null("").to_pylist()) for some in slices))
        cut = pa.chunked_array(cut).unify_dictionaries().chunks
        parts, ids, bounds = cut[0].dictionary, array("i"), array("q", [0])
        for i in range(0, len(parts), PARTS):
            for part in parts[i : i + PARTS].to_pylist():
                ids.extend(self.part_ids(part))
                bounds.append(len(ids))
        known = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids, pa.int32()))
        for chunk, places in zip(cut, upto):
            found = known.take(chunk.indices)
            ends = found.offsets.to_numpy()[np.append(0, places)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return next(self.encode_all(pa.array([text], pa.string())))[0].as_py()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts before a text is taken off again."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if i not in self.controls), None)
        return text[1:] if first in self.spaced else text

    def decode_all(self, lists: pa.ListArray) -> pa.StringArray:
        """The texts of many lists of ids; null for null."""
        return pa.array([self.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists], pa.string())


@lru_cache(4)
def load_pieces(path: str) -> PieceModel:
    """Loaded once in each Python worker."""
    return PieceModel(path)


def model_path(path: str | None) -> str:
    """``path``, or else the file ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column | str, path: str | None = None) -> Column:
    """The SentencePiece ids (array of int) of whole texts, without begin or end ids; none for null or empty.

    Every executor must be able to read the model file, see :func:`model_path`.
    """
    path = model_path(path)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(load_pieces(path).encode_all(texts))

    # Else the planner would encode anew for every use of the ids.
    return encoded.asNondeterministic()(text)


def decode_pieces(ids: Column | str, path: str | None = None) -> Column:
    """The texts of arrays of SentencePiece ids; null for null.  Bytes that make no character become U+FFFD each."""
    path = model_path(path)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return load_pieces(path).decode_all(lists)

    return decoded(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: every document's ids as by :func:`encode_pieces`, and the text that they decode to.

    One worker does both and hands on some documents at a time, so this takes less memory than the two columns do.
    """
    path = model_path(path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(path)
        for batch in batches:
            first = 0
            for ids in model.encode_all(batch["text"]):
                columns = [batch["doc_id"][first : first + len(ids)], ids, model.decode_all(ids)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])
                first += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, decoded string")
