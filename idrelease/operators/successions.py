"""Which identifier took over from which, judged by the clinicians who moved."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def net_moves(stays: DataFrame) -> DataFrame:
    """``(from_tin, to_tin, clinicians)`` for pairs that more clinicians left in this direction than in the other.

    ``stays`` has one row ``(npi, tin, first_dt, last_dt)`` per clinician and
    identifier.  A clinician moved if their last day under one identifier lies
    before their first under the other.  A number makes a row for every such
    pair of its identifiers, so a number that stands for many clinicians should
    be left out beforehand.
    """
    later = stays.select("npi", F.col("tin").alias("to_tin"), F.col("first_dt").alias("began"))
    forth = F.count_if(F.col("tin") < F.col("to_tin"))
    back = F.count_if(F.col("tin") > F.col("to_tin"))
    lo, hi = F.least("tin", "to_tin"), F.greatest("tin", "to_tin")
    return (
        stays.join(later, "npi")
        .where(F.col("last_dt") < F.col("began"))
        .groupBy(lo.alias("lo"), hi.alias("hi"))
        .agg(forth.alias("forth"), back.alias("back"))
        .where(F.col("forth") != F.col("back"))
        .select(
            F.when(F.col("forth") > F.col("back"), F.col("lo")).otherwise(F.col("hi")).alias("from_tin"),
            F.when(F.col("forth") > F.col("back"), F.col("hi")).otherwise(F.col("lo")).alias("to_tin"),
            F.greatest("forth", "back").alias("clinicians"),
        )
    )


def heaviest_first_matching(candidates: DataFrame) -> DataFrame:
    """The pairs that remain if the heaviest is taken again and again and its rivals are struck out.

    Rivals share the first or the second identifier.  Equal weights go by first,
    then second identifier.  A pair that leads all of its rivals is taken sooner
    or later whatever happens elsewhere, so each round takes all such pairs at
    once.  The heaviest pair left is always one of them, so the rounds end.
    """
    checkpoint_dir(candidates.sparkSession)
    left = candidates.checkpoint()
    place = F.min(F.struct((-F.col("clinicians")).alias("weight"), "from_tin", "to_tin")).alias("best")
    rounds = []
    while not left.isEmpty():
        leads = [left.groupBy(side).agg(place).select("best.*") for side in ("from_tin", "to_tin")]
        taken = leads[0].join(leads[1], ["weight", "from_tin", "to_tin"]).checkpoint()
        rounds.append(taken)
        for side in ("from_tin", "to_tin"):
            left = left.join(taken.select(side), side, "left_anti")
        left = left.checkpoint()
    if not rounds:
        return left.select("from_tin", "to_tin", "clinicians")
    every = functools.reduce(DataFrame.unionByName, rounds)
    return every.select("from_tin", "to_tin", (-F.col("weight")).alias("clinicians"))
