"""Pairs of identifiers against searches that compare all pairs, on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from idrelease.operators.pairs import keying_error_evidence, keying_errors, mostly_shared, shared_patients
from idrelease.operators.successions import heaviest_first_matching, net_moves


def error_between(a: str, b: str) -> str | None:
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        if len(apart) == 1:
            return "wrong"
        crossed = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
        return "swapped" if crossed else None
    short, long = sorted((a, b), key=len)
    return "missing" if short in {long[:i] + long[i + 1 :] for i in range(len(long))} else None


def test_keying_errors_are_those_of_all_pairs(spark):
    rng = random.Random(1)
    tins = {"".join(rng.choice("0125") for _ in range(rng.randint(1, 5))) for _ in range(150)} | {"5", "55", "12", "21"}
    found = keying_errors(spark.createDataFrame([(t,) for t in tins], "tin string")).collect()
    want = {(a, b, error_between(a, b)) for a, b in combinations(sorted(tins), 2) if error_between(a, b)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_errors_without_shared_members_stay_with_zero(spark):
    errors = spark.createDataFrame([("12", "13", "wrong"), ("12", "21", "swapped")], "tin_a string, tin_b string, error string")
    members = spark.createDataFrame([("12", "x"), ("12", "y"), ("13", "x"), ("99", "y")], "tin string, value string")
    assert {tuple(r) for r in keying_error_evidence(errors, members).collect()} == {("12", "13", "wrong", 1), ("12", "21", "swapped", 0)}


@pytest.mark.parametrize("share", [0.0, 0.5, 0.75])
def test_mostly_shared_misses_no_pair(spark, share):
    rng = random.Random(2)
    groups = {f"t{i}": set(rng.sample(range(60), rng.randint(1, 12))) for i in range(60)}
    groups["hub"] = set(range(60))
    groups |= {"copy": set(groups["t1"]), "also": set(groups["t1"]), "alone": {1000}}
    for people in groups.values():
        people |= {7} if rng.random() < 0.7 else set()  # a person whom most have
    members = spark.createDataFrame([(t, str(p)) for t, ps in groups.items() for p in ps], "tin string, value string")
    want = {
        (a, b, len(groups[a]), len(groups[b]), len(groups[a] & groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) > share * min(len(groups[a]), len(groups[b]))
    }
    found = [tuple(r) for r in mostly_shared(members, share=share).collect()]
    assert len(found) == len(want) and set(found) == want


def test_moves_count_in_the_direction_of_most_clinicians(spark):
    days = [
        ("p", "a", 1, 5), ("p", "b", 6, 9),  # from a to b
        ("q", "a", 1, 5), ("q", "b", 7, 9),
        ("r", "b", 1, 2), ("r", "a", 3, 4),  # back again
        ("s", "a", 1, 5), ("s", "c", 5, 9),  # a day under both is no move
        ("t", "c", 1, 1), ("t", "d", 2, 2), ("u", "d", 1, 1), ("u", "c", 2, 2),  # as many each way
    ]
    stays = spark.createDataFrame(days, "npi string, tin string, first_dt int, last_dt int")
    assert [tuple(r) for r in net_moves(stays).collect()] == [("a", "b", 2)]


def test_matching_is_that_of_taking_the_heaviest_pair_each_time(spark):
    rng = random.Random(3)
    weights = {(f"{rng.randrange(25):02}", f"{rng.randrange(25):02}"): rng.randint(1, 4) for _ in range(200)}
    weights |= {(f"x{i:02}", f"x{i + d:02}"): 1 for i in range(8) for d in (0, 1)}  # one pair decides the next
    want, givers, takers = set(), set(), set()
    for (a, b), n in sorted(weights.items(), key=lambda pair: (-pair[1], pair[0])):
        if a not in givers and b not in takers:
            want.add((a, b, n))
            givers.add(a)
            takers.add(b)
    pairs = spark.createDataFrame([(a, b, n) for (a, b), n in weights.items()], "from_tin string, to_tin string, clinicians long")
    assert {tuple(r) for r in heaviest_first_matching(pairs).collect()} == want
    assert heaviest_first_matching(pairs.where("clinicians > 9")).collect() == []


@pytest.mark.parametrize("threshold", [0, 3])
def test_shared_patients_are_those_of_all_pairs_of_visits(spark, threshold):
    rng = random.Random(4)
    visits = {(f"p{rng.randrange(25)}", f"t{rng.randrange(8)}", rng.randrange(150)) for _ in range(250)}
    visits |= {("busy", f"t{i}", day) for i in range(12) for day in (0, 7, 14)}  # one person who goes everywhere
    visits |= {("edge", "x", 30), ("edge", "y", 37), ("edge", "z", 38)}
    start = dt.date(2025, 1, 1)
    rows = [(p, t, start + dt.timedelta(day)) for p, t, day in visits]
    people: dict[tuple[str, str], set[str]] = {}
    for p, a, day in visits:
        for q, b, later in visits:
            if p == q and a != b and 0 <= later - day <= 7:
                people.setdefault((a, b), set()).add(p)
    want = {(a, b, len(who)) for (a, b), who in people.items() if len(who) > threshold}
    found = shared_patients(spark.createDataFrame(rows, "bene_id string, tin string, day date"), threshold=threshold, within_days=7)
    assert {tuple(r) for r in found.collect()} == want
