"""Counts with differential privacy for every person counted.

Leaving out small groups does not hide whether one person is in a large one.
Here each person counts in a limited number of groups, and each count gets
random noise whose size follows from that limit.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def limit_groups(members: DataFrame, limit: int, order: Callable[[Column], Column]) -> DataFrame:
    """The rows ``(tin, bene_id)`` of at most ``limit`` identifiers for each person.

    ``members`` has distinct rows.  Those stay whose person and identifier,
    written one after the other, have the smallest ``order``, so the choice does
    not depend on the counts.  Raises if a person still has more.
    """
    checkpoint_dir(members.sparkSession)
    ordered = members.withColumn("place", order(F.concat("bene_id", "tin")))
    first = Window.partitionBy("bene_id").orderBy("place", "tin")
    kept = ordered.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= limit).select("tin", "bene_id").checkpoint()
    if not kept.groupBy("bene_id").count().where(F.col("count") > limit).isEmpty():
        raise ValueError(f"a person counts for more than {limit} identifiers")
    return kept


def _stops(scale: int) -> bool:
    """False with probability exp(-1/scale), by whole random numbers alone."""
    k = 1
    while secrets.randbelow(scale * k) == 0:
        k += 1
    return k % 2 == 0


def _geometric(scale: int) -> int:
    n = 0
    while not _stops(scale):
        n += 1
    return n


def draw_noise(scale: int) -> int:
    """A whole number ``x`` with probability in proportion to exp(-|x| / scale).

    It comes from the operating system's secure random source, which has no seed.
    """
    return _geometric(scale) - _geometric(scale)


def add_noise(count: Column, scale: int) -> Column:
    """``count`` plus a fresh :func:`draw_noise` per row.

    With each person in at most ``m`` groups, this gives every person
    differential privacy with epsilon ``m / scale``.  Store the result at once and
    read only the stored rows: every further evaluation would draw again, and
    several draws together give the count away.
    """
    if scale < 1:
        raise ValueError("the scale of the noise must be at least 1")

    @F.pandas_udf("bigint")
    def noisy(counts: pd.Series) -> pd.Series:
        return pd.Series([int(n) + draw_noise(scale) for n in counts], dtype="int64")

    return noisy.asNondeterministic()(count)
