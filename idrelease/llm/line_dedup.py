"""Removal of passages that repeat across a corpus, found by windows of sentences and lines.

Lines are cut at sentence ends.  From each sentence on, and up to each one, the
fewest whole sentences that have 20 words form a window, so that windows cover
every repeated run of sentences that has as many, within a line or across
several.  Three lines of fewer words form a window too, and so does a shorter
text as a whole.  The first occurrence of a window in the corpus stays.  Each
later one covers its sentences, and these are cut out together.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.llm.storage import stored
from idrelease.llm.text import free_names

#: Words in a window of sentences; fewer often meet by chance.
WORDS = 20

#: Lines in a window of fewer words.
LINES = 3

#: Where a sentence ends within a line: a stop and blanks, or full-width stops.  As it begins with one set of
#: characters, the search skips all others fast.
END = re.compile(r"[.!?。！？](?:(?<=[.!?])[ \t]+|(?<=[。！？])[。！？]*)")

#: What is not compared around a sentence.
BLANK = " \t\n\v\f\r"

#: Windows handed on at a time.
CHUNK = 65_536


def sentences(text: str) -> list[list[str]]:
    """The sentences of each line, with the blanks behind them."""
    lines = []
    for line in text.split("\n"):
        ends = [m.end() for m in END.finditer(line)]
        lines.append([line[a:b] for a, b in zip([0, *ends], [*ends, len(line)]) if a < b])
    return lines


def windows(text: str) -> list[tuple[int, int, bytes]]:
    """``(start, stop, name)`` of each window: its range of sentence numbers and a 128-bit hash."""
    numbers, filled, begins, number = [], [], [], 0
    for line in sentences(text):
        begin = len(filled)
        for number, sentence in enumerate(line, number):
            if sentence := sentence.strip(BLANK):
                numbers.append(number)
                filled.append(sentence)
        number += bool(line)
        if len(filled) > begin:
            begins.append(begin)
    total = len(filled)
    sums = [0, *accumulate(len(sentence.split()) or 1 for sentence in filled)]
    spans = {(i, bisect_left(sums, sums[i] + WORDS)) for i in range(bisect_right(sums, sums[-1] - WORDS))}
    spans |= {(bisect_right(sums, sums[i] - WORDS) - 1, i) for i in range(bisect_left(sums, WORDS), total + 1)}
    named = [(i, j, b"") for i, j in spans]
    if len(begins) >= LINES:
        short = zip(begins, [*begins[LINES:], total])
        named += [(i, j, b"lines\n") for i, j in short if sums[j] - sums[i] < WORDS]
    elif 0 < sums[-1] < WORDS:
        named.append((0, total, b"text\n"))
    # Written in bytes once, as neighbouring windows share most of their sentences.
    written = [sentence.encode() for sentence in filled]
    begin = [0, *accumulate(len(sentence) + 1 for sentence in written)]
    whole, name = b"\n".join(written), xxhash.xxh3_128_digest
    return [(numbers[i], numbers[j - 1] + 1, name(kind + whole[begin[i] : begin[j] - 1])) for i, j, kind in named]


def _windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, start, stop, name, check)``, a row for each window; ``version`` is the text's hash."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, stops, names = [], [], [], []

            def taken() -> pa.RecordBatch:
                halves = np.frombuffer(b"".join(names), "<i8").reshape(-1, 2)
                columns = [*batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int64())).columns]
                columns += [pa.array(starts, pa.int32()), pa.array(stops, pa.int32())]
                columns += [pa.array(halves[:, 0]), pa.array(halves[:, 1])]
                return pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "start", "stop", "name", "check"])

            for row, text in enumerate(batch["text"]):
                if own := windows(text.as_py()):
                    rows += [row] * len(own)
                    for column, values in zip((starts, stops, names), zip(*own)):
                        column += values
                if len(rows) >= CHUNK:
                    yield taken()
                    rows, starts, stops, names = [], [], [], []
            yield taken()

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = f"doc_id {kind}, version long, start int, stop int, name long, check long"
    return texts.mapInArrow(found, schema)


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, covered)``: the ranges of sentences that later occurrences of windows cover.

    Only documents that lose text appear; ``version`` is the text's hash.
    """
    place = F.struct("doc_id", "version", "start")
    # Stored, so that texts are cut into windows once for both uses below.
    every = stored(_windows(docs))
    # Most windows occur once.  Half a hash tells so, and their places need not be compared.
    again = every.groupBy("name").count().where(F.col("count") > 1)
    found = stored(every.join(again.repartition("name", "count").hint("merge"), "name", "left_semi"))
    repeated = (
        found.groupBy("name", "check")
        .agg(F.min(place).alias("first"), F.count("*").alias("times"))
        .where(F.col("times") > 1)
        # Dealt out anew, so that the join is split where one passage is very common.
        .repartition("name", "check", "first")
    )
    return (
        found.join(repeated, ["name", "check"])
        .where(place != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "stop")).alias("covered"))
    )


def without(text: str, covered: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the covered ranges of sentences, and how many lines lost any."""
    gone = {i for start, stop in covered for i in range(start, stop)}
    kept, touched, number = [], 0, 0
    for line in sentences(text):
        left = [sentence for i, sentence in enumerate(line, number) if i not in gone]
        number += len(line)
        touched += len(left) < len(line)
        if len(left) == len(line) or "".join(left).strip(BLANK):
            kept.append("".join(left))
    return "\n".join(kept), touched


def shortened(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """:func:`without` for many texts; nulls for null."""
    starts, stops = (part.to_pylist() for part in covered.flatten().flatten())
    found, end = [], 0
    for text, ranges in zip(texts, covered.value_lengths().fill_null(0).to_pylist()):
        begin, end = end, end + ranges
        found.append(without(text.as_py(), zip(starts[begin:end], stops[begin:end])) if text.is_valid else (None, None))
    kept, lines = zip(*found) if found else ((), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines, pa.int64())], ["text", "lines"])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines`` (long).

    A passage is a run of whole sentences of 20 words or more, three lines, or
    a whole text.  Of one that begins or ends within a sentence, that sentence
    stays.  Sentences are compared without outer white space, and blank lines
    between them are passed over.  The first occurrence is the one of the
    smallest doc_id (null first), then the topmost.  ``removed_lines`` counts
    the lines that lose text, in part or whole.  A null text loses nothing.
    Rows repeated whole are one document and keep the same lines.  A text that
    loses every line becomes empty.  An earlier column ``removed_lines`` is
    replaced.
    """
    docs = docs.drop("removed_lines")
    doc, version, covered, cut = free_names(docs, "doc", "version", "covered", "cut")
    cuts = repeated_sentences(docs).toDF(doc, version, covered)
    same = docs["doc_id"].eqNullSafe(F.col(doc)) & (F.xxhash64(docs["text"]) == F.col(version))
    # Else a filter on the result would be pushed below it, and every text cut a second time for that.
    shorten = F.arrow_udf(shortened, "text string, lines long").asNondeterministic()
    return (
        # The cuts grow with the corpus, so they are never broadcast.
        docs.join(cuts.hint("merge"), same, "left")
        .withColumn(cut, shorten(F.when(F.col(covered).isNotNull(), F.col("text")), F.col(covered)))
        .withColumn("text", F.when(F.col(covered).isNull(), F.col("text")).otherwise(F.col(f"{cut}.text")))
        .select(*docs.columns, F.coalesce(F.col(f"{cut}.lines"), F.lit(0)).cast("long").alias("removed_lines"))
    )
