"""Pairs of identifiers that may belong together: keying errors and shared people.

Both searches look identifiers up by keys that few of them share, so no step
compares all pairs, and what they find is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.session import checkpoint_dir


def keying_errors(tins: DataFrame, *, id_column: str = "tin") -> DataFrame:
    """Pairs ``(tin_a, tin_b, error)`` of identifiers that one keying error turns into each other.

    ``tins`` holds distinct identifiers made of digits.  ``error`` is ``wrong``
    for one other digit, ``swapped`` for two neighbouring digits exchanged and
    ``missing`` for one digit too few.  For a wrong digit, identifiers meet at
    the text with that place masked, where at most ten can differ.  For the
    other errors, the text that the error would leave is looked up as it is.
    """
    tin = F.col(id_column)
    places = F.sequence(F.lit(1), F.length(tin))

    def before(i):
        return tin.substr(F.lit(1), i - 1)

    def after(i):
        return tin.substr(i + 1, F.length(tin))

    masked = tins.select(
        tin.alias("tin_a"), F.explode(F.transform(places, lambda i: F.concat(before(i), F.lit("*"), after(i)))).alias("key")
    )
    wrong = (
        masked.join(masked.withColumnRenamed("tin_a", "tin_b"), "key")
        .where(F.col("tin_a") < F.col("tin_b"))
        .select("tin_a", "tin_b", F.lit("wrong").alias("error"))
    )
    # At the last place there is nothing to exchange, which leaves the text itself.
    swapped = F.transform(
        places, lambda i: F.concat(before(i), tin.substr(i + 1, F.lit(1)), tin.substr(i, F.lit(1)), after(i + 1))
    )
    missing = F.transform(places, lambda i: F.concat(before(i), after(i)))
    left = F.array_distinct(F.concat(F.filter(swapped, lambda text: text > tin), missing))
    found = (
        tins.select(tin.alias("one"), F.explode(left).alias("other"))
        .join(tins.select(tin.alias("other")), "other")
        .select(
            F.least("one", "other").alias("tin_a"),
            F.greatest("one", "other").alias("tin_b"),
            F.when(F.length("one") == F.length("other"), "swapped").otherwise("missing").alias("error"),
        )
    )
    return wrong.unionByName(found)


def count_shared(pairs: DataFrame, members: DataFrame, *, id_column: str = "tin", value_column: str = "value") -> DataFrame:
    """``pairs`` of ``(small, large)`` that share members, with their exact number as ``shared``.

    ``members`` has distinct rows.  Each pair is spread over the members of its
    ``small`` identifier, so name the one with fewer members there.
    """
    of = members.select(F.col(id_column).alias("small"), F.col(value_column).alias("value"))
    return (
        pairs.select("small", "large")
        .join(of, "small")
        .join(of.withColumnRenamed("small", "large"), ["large", "value"])
        .groupBy("small", "large")
        .agg(F.count("*").alias("shared"))
    )


def keying_error_evidence(errors: DataFrame, members: DataFrame, *, value_column: str = "value") -> DataFrame:
    """``errors`` with the number of members that both identifiers have, 0 where they share none."""
    checkpoint_dir(errors.sparkSession)
    errors = errors.checkpoint()
    ends = errors.select(F.col("tin_a").alias("tin")).unionByName(errors.select(F.col("tin_b").alias("tin"))).distinct()
    known = members.join(ends, "tin", "left_semi").checkpoint()
    sizes = known.groupBy("tin").agg(F.count("*").alias("n"))
    a_first = F.col("n_a") <= F.col("n_b")
    # An identifier without members shares none, so it needs no row here.
    pairs = (
        errors.join(sizes.select(F.col("tin").alias("tin_a"), F.col("n").alias("n_a")), "tin_a")
        .join(sizes.select(F.col("tin").alias("tin_b"), F.col("n").alias("n_b")), "tin_b")
        .select(
            F.when(a_first, F.col("tin_a")).otherwise(F.col("tin_b")).alias("small"),
            F.when(a_first, F.col("tin_b")).otherwise(F.col("tin_a")).alias("large"),
        )
    )
    shared = count_shared(pairs, known, value_column=value_column).select(
        F.least("small", "large").alias("tin_a"), F.greatest("small", "large").alias("tin_b"), "shared"
    )
    return errors.join(shared, ["tin_a", "tin_b"], "left").fillna(0, ["shared"])


def mostly_shared(members: DataFrame, *, share: float = 0.5) -> DataFrame:
    """Pairs of identifiers where over ``share`` of the smaller one's members belong to the other, too.

    ``members`` has distinct rows ``(tin, value)``.  Of such a smaller
    identifier, any ``1 - share`` of its members hold a shared one.  So it is
    enough to look up its rarest members, which have few other identifiers.
    How many of them are found bounds the number shared; only pairs that can
    still qualify are counted in full.  No pair is missed.

    Returns ``tin_a, tin_b, n_a, n_b, shared`` with ``tin_a`` before ``tin_b``.
    """
    if not 0 <= share < 1:
        raise ValueError("share must be at least 0 and below 1")
    checkpoint_dir(members.sparkSession)
    members = members.checkpoint()
    spread = members.groupBy("value").agg(F.count("*").alias("tins"))
    ranked = members.join(spread, "value")
    # Members are taken by whole classes of equal rarity, of which an identifier has few.
    of_tin = Window.partitionBy("tin")
    rarest = of_tin.orderBy("tins").rowsBetween(Window.unboundedPreceding, 0)
    taken = (
        ranked.groupBy("tin", "tins")
        .agg(F.count("*").alias("in_class"))
        .withColumn("n", F.sum("in_class").over(of_tin))
        .withColumn("so_far", F.sum("in_class").over(rarest))
        .where(F.col("so_far") - F.col("in_class") < F.col("n") - F.floor(F.col("n") * share))
        .groupBy("tin", "n")
        .agg(F.max("tins").alias("up_to"), F.max("so_far").alias("looked_up"))
        .repartition("tin", "n")  # a fresh exchange lets adaptive execution split a large identifier in the join
    )
    sized = ranked.where(F.col("tins") > 1).join(taken, "tin").checkpoint()
    probes = sized.where(F.col("tins") <= F.col("up_to")).select(
        "value", F.col("tin").alias("small"), F.col("n").alias("n_small"), "looked_up"
    )
    hosts = sized.select("value", F.col("tin").alias("large"), F.col("n").alias("n_large"))
    larger = F.struct("n_large", "large") > F.struct(F.col("n_small"), F.col("small"))
    most = F.col("hits") + F.col("n_small") - F.col("looked_up")
    candidates = (
        probes.join(hosts, "value")
        .where(larger)
        .groupBy("small", "large", "n_small", "n_large", "looked_up")
        .agg(F.count("*").alias("hits"))
        .where(most > F.col("n_small") * share)
        .checkpoint()
    )
    a_first = F.col("small") < F.col("large")
    return (
        candidates.join(count_shared(candidates, sized), ["small", "large"])
        .where(F.col("shared") > F.col("n_small") * share)
        .select(
            F.least("small", "large").alias("tin_a"),
            F.greatest("small", "large").alias("tin_b"),
            F.when(a_first, F.col("n_small")).otherwise(F.col("n_large")).alias("n_a"),
            F.when(a_first, F.col("n_large")).otherwise(F.col("n_small")).alias("n_b"),
            "shared",
        )
    )


def shared_patients(visits: DataFrame, *, threshold: int = 10, within_days: int = 30) -> DataFrame:
    """``(from_tin, to_tin, patients)`` for pairs that over ``threshold`` people visited one after the other.

    ``visits`` has distinct rows ``(bene_id, tin, day)``.  The second visit is on
    the same day or up to ``within_days`` later.  A person counts once per pair.

    The ``threshold`` people with the most visits can't make a pair qualify by
    themselves.  So they are only counted for pairs that others have made, and a
    number that stands for very many people makes no pairs of its own.
    """
    if threshold < 0 or within_days < 0:
        raise ValueError("the threshold and the number of days can't be negative")
    checkpoint_dir(visits.sparkSession)
    span = within_days + 1
    # A later visit within the span lies in the same block of days or in the next.
    block = F.floor(F.unix_date("day") / span)
    visits = visits.withColumn("block", block).checkpoint()
    busiest = visits.groupBy("bene_id").count().orderBy(F.desc("count"), "bene_id").limit(threshold).select("bene_id")
    busiest = F.broadcast(busiest.checkpoint())  # no more than ``threshold`` rows
    gap = F.datediff("to_day", "day")

    def later(of: DataFrame) -> DataFrame:
        return of.select("bene_id", F.col("tin").alias("to_tin"), F.col("day").alias("to_day"), F.explode(F.array("block", F.col("block") - 1)).alias("block"))

    others = visits.join(busiest, "bene_id", "left_anti")
    found = (
        others.join(later(others), ["bene_id", "block"])
        .where((F.col("tin") != F.col("to_tin")) & gap.between(0, within_days))
        .select(F.col("tin").alias("from_tin"), "to_tin", "bene_id")
        .distinct()
        .groupBy("from_tin", "to_tin")
        .agg(F.count("*").alias("patients"))
        .checkpoint()
    )
    busy = visits.join(busiest, "bene_id", "left_semi")
    more = (
        found.select("from_tin", "to_tin")
        .join(busy.withColumnRenamed("tin", "from_tin"), "from_tin")
        .join(later(busy), ["to_tin", "bene_id", "block"])
        .where(gap.between(0, within_days))
        .select("from_tin", "to_tin", "bene_id")
        .distinct()
        .groupBy("from_tin", "to_tin")
        .agg(F.count("*").alias("patients"))
    )
    return (
        found.unionByName(more)
        .groupBy("from_tin", "to_tin")
        .agg(F.sum("patients").alias("patients"))
        .where(F.col("patients") > threshold)
    )
