"""Withheld cells against all tables that fit what is shown, on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from idrelease.operators.protection import protected_table, require_protection
from idrelease.operators.publications import SmallCellError

SCHEMA = "state string, code string, n long"


def room(edges: dict, source, sink, wanted: int) -> int:
    """How much can flow from source to sink, up to ``wanted``."""
    left, sent = defaultdict(int, edges), 0
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    while sent < wanted:
        came, queue = {source: None}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b in near[a]:
                if left[a, b] > 0 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            break
        b = sink
        while (a := came[b]) is not None:
            left[a, b] -= 1
            left[b, a] += 1
            b = a
        sent += 1
    return sent


def guarded(table: list[tuple], limit: int = 10) -> bool:
    """Whether each withheld count of 1 to ``limit`` is above it in some table that fits all shown values."""
    rows, columns = {r for r, *_ in table if r}, {c for _, c, *_ in table if c}
    value = {(r, c): n for r, c, n, _ in table}
    shown = {(r, c) for r, c, _, s in table if s}
    if not shown:
        return True
    # What a column gains beyond its total must be taken from a cell, whose row may then gain elsewhere.
    edges = {}
    for r in rows:
        for c in columns:
            if (r, c) not in shown:
                edges["column", c, "row", r] = value.get((r, c), 0)
                edges["row", r, "column", c] = 10**6
    for kind, names, key in (("row", rows, lambda x: (x, None)), ("column", columns, lambda x: (None, x))):
        for name in names:
            if key(name) not in shown:
                edges[kind, name, "any", kind] = edges["any", kind, kind, name] = 10**6
    pairs = {((a, b), (c, d)): n for (a, b, c, d), n in edges.items()}
    for (r, c), n in value.items():
        if n > limit or not (r or c):
            continue
        if r and c:
            own, source, sink = [(("row", r), ("column", c)), (("column", c), ("row", r))], ("column", c), ("row", r)
        elif r:
            own, source, sink = [(("row", r), ("any", "row")), (("any", "row"), ("row", r))], ("row", r), ("any", "row")
        else:
            own, source, sink = [(("any", "column"), ("column", c)), (("column", c), ("any", "column"))], ("any", "column"), ("column", c)
        if room({e: m for e, m in pairs.items() if e not in own}, source, sink, limit + 1 - n) < limit + 1 - n:
            return False
    return True


def test_the_plain_check_knows_an_open_secret():
    cells = [("a", "x", 3, False), ("a", "y", 20, True), ("b", "x", 30, True), ("b", "y", 40, True)]
    totals = [("a", None, 23, True), ("b", None, 70, True), (None, "x", 33, True), (None, "y", 60, True), (None, None, 93, True)]
    assert not guarded(cells + totals)
    assert guarded([(r, c, n, s and not (r and c)) for r, c, n, s in cells + totals])


#: How likely cells are empty, small and large.
MIXES = {"mostly small": (1, 6, 2), "mostly large": (1, 1, 20), "sparse": (8, 3, 3), "one small": (0, 0, 1)}


@pytest.mark.parametrize("mix", MIXES)
@pytest.mark.parametrize("size", [(2, 3), (6, 9)])
def test_no_withheld_count_can_be_narrowed_to_a_small_one(spark, mix, size):
    rng = random.Random(f"{mix}{size}")
    kinds = [lambda: 0, lambda: rng.randint(1, 10), lambda: rng.randint(11, 90)]
    cells = [(f"s{i}", f"c{j}", rng.choices(kinds, MIXES[mix])[0]()) for i in range(size[0]) for j in range(size[1])]
    cells[0] = ("s0", "c0", 4)
    frame = spark.createDataFrame([c for c in cells if c[2]], SCHEMA).coalesce(1)
    table = protected_table(frame, "state", "code")
    found = [tuple(r) for r in table.collect()]
    require_protection(spark.createDataFrame(found, f"{SCHEMA}, shown boolean").coalesce(1), "state", "code")
    assert guarded(found) and not any(s and n <= 10 for *_, n, s in found)
    totals = [(r, c, n, s) for r, c, n, s in found if not (r and c)]
    assert all(s for r, c, n, s in totals if n > 10 and not r and not c)
    for withheld in ([t for t in totals if t[0] and t[2] > 10 and not t[3]], [t for t in totals if t[1] and t[2] > 10 and not t[3]]):
        assert len(withheld) <= 1


def test_nothing_is_withheld_where_all_counts_are_large(spark):
    cells = spark.createDataFrame([(s, c, 11) for s in "ab" for c in "xy"], SCHEMA)
    assert protected_table(cells, "state", "code").where("shown").count() == 9


def test_tables_that_hold_next_to_nobody_show_nothing(spark):
    few = spark.createDataFrame([("a", "x", 3), ("b", "y", 6)], SCHEMA)
    assert protected_table(few, "state", "code").where("shown").count() == 0
    assert protected_table(few.limit(0), "state", "code").count() == 0


def test_a_table_that_gives_a_count_away_is_refused(spark):
    cells = spark.createDataFrame([("a", "x", 3), ("a", "y", 20), ("b", "x", 30), ("b", "y", 40)], SCHEMA)
    table = protected_table(cells, "state", "code")
    open_secret = table.withColumn("shown", F.col("n") > 10)
    with pytest.raises(SmallCellError):
        require_protection(open_secret, "state", "code")
