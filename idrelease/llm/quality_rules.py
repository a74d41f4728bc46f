"""Quality rules whose cutoffs are chosen under a bound on wrongly rejected documents.

Each rule rejects documents whose value of some feature passes a cutoff.  Per
stratum and cutoff, documents that people labelled good show how many good ones
it would reject.  A cutoff may be used only if an exact binomial test rules out
that its true rate of false rejection is above the allowed risk.  The risk is
shared out among the rules, and the error of the tests among all of them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrelease.llm.storage import stored
from idrelease.llm.text import words

#: What a rule looks at, one count over another, and the cutoffs to choose from.
Rule = tuple[str, str, Sequence[float]]

RULES: dict[str, Rule] = {
    "symbols": ("n_symbols", "n_words", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)),
    "repeated lines": ("n_dup_lines", "n_lines", (0.05, 0.1, 0.2, 0.3, 0.5)),
    "repeated words": ("n_repeat_words", "n_words", (0.05, 0.1, 0.2, 0.3, 0.4)),
    "long words": ("word_chars", "n_words", (7.0, 8.0, 9.0, 10.0, 12.0)),
}

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(hashes: str) -> Column:
    """Words covered by windows that occur twice or more, from windows sorted by (hash, at)."""
    twin = lambda x, i: (x["hash"] == F.get(hashes, i - 1)["hash"]) | (x["hash"] == F.get(hashes, i + 1)["hash"])
    starts = F.array_sort(F.transform(F.filter(hashes, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"]))
    # Each window adds the words that the one before has not covered.
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("at"), F.lit(0).alias("covered")),
        lambda seen, at: F.struct(at.alias("at"), (seen["covered"] + F.least(F.lit(3), at - seen["at"])).alias("covered")),
        lambda seen: seen["covered"],
    )


def text_features(docs: DataFrame, *carry: str) -> DataFrame:
    """``carry`` and the counts named in ``FEATURES`` (long) of every text; zeros for null.

    A window of three words is known by a 64-bit hash within its own text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *carry,
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
        lines.alias("lines"),
        words(F.col("text")).alias("words"),
    )
    counted = split.select(
        *carry,
        "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(
            "words",
            lambda word, at: F.struct(F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("hash"), at.alias("at")),
        ).alias("windows"),
    )
    whole = F.slice("windows", 1, F.greatest(F.col("n_words") - 2, F.lit(0)))
    measured = counted.withColumn("windows", F.sort_array(whole)).withColumn("n_repeat_words", _repeated_words("windows"))
    return measured.select(*carry, *[F.col(name).cast("long").alias(name) for name in FEATURES])


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Natural logarithm of the exact chance of at most ``hits`` in ``trials`` at ``rate``."""
    odds = math.log(rate / (1 - rate))
    none = trials * math.log(1 - rate)

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] + odds + F.log((trials - i + 1) / i)
        high, low = F.greatest(so_far["sum"], term), F.least(so_far["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    counts = F.filter(F.sequence(F.lit(0).cast("long"), hits), lambda i: i > 0)
    return F.aggregate(counts, F.struct(none.alias("term"), none.alias("sum")), add, lambda x: x["sum"])


def choose_cutoffs(
    labelled: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    *,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """``(stratum, rule, cutoff, good, false_rejections, true_rejections)`` of the rules in use.

    ``labelled`` has ``stratum``, the features and ``quality`` (1 for good).
    With the stated confidence, in every stratum at once, all rules together
    reject no more than ``risk`` of good documents.  Of the cutoffs that pass,
    each rule takes the one that rejects most documents labelled bad, and of
    those the loosest.  One that rejects more good than bad ones is not used,
    and a stratum with too few labels to prove anything has no rules.
    """
    tried = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(float(cutoff)).alias("cutoff"),
                (F.try_divide(part, whole) > cutoff).alias("over"),
            )
            for rule, (part, whole, cutoffs) in rules.items()
            for cutoff in cutoffs
        ]
    )
    good, over = F.col("quality") == 1, F.coalesce("try.over", F.lit(False))
    counts = stored(
        labelled.where(F.col("quality").isNotNull())
        .select("stratum", "quality", F.explode(tried).alias("try"))
        .groupBy("stratum", "try.rule", "try.cutoff")
        .agg(
            F.count_if(good).alias("good"),
            F.count_if(good & over).alias("false_rejections"),
            F.count_if(~good & over).alias("true_rejections"),
        )
    )
    tests = max(1, counts.count())
    share = risk / len(rules)
    chance = binomial_tail(F.col("false_rejections"), F.col("good"), share)
    # At the allowed rate or above, no number of labels can pass.
    passed = F.when(F.col("false_rejections") < share * F.col("good"), chance <= math.log((1 - confidence) / tests))
    best = F.max_by(F.struct("cutoff", "good", "false_rejections", "true_rejections"), F.struct("true_rejections", "cutoff"))
    return (
        counts.where(passed & (F.col("true_rejections") > F.col("false_rejections")))
        .groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Mapping[str, Rule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """``doc_id``, the features, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document of fewer than 50 words, or with over half its words in repeated
    windows, fails outright; so does a null text.  The others are kept unless a
    rule of their stratum rejects them; null is a stratum.  ``labels`` has
    ``doc_id`` and ``quality``; labels without a document, or null, count for
    nothing.  Rows that repeat a doc_id are judged each by its own text.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stored(
        text_features(docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum")), "doc_id", "stratum")
        .withColumn("base_failed", failed)
    )
    labelled = judged.where(~F.col("base_failed")).join(labels.select("doc_id", "quality"), "doc_id")
    cutoffs = choose_cutoffs(labelled, rules, risk=risk, confidence=confidence)
    strata = stored(
        cutoffs.groupBy(F.col("stratum").alias("of")).agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
        )
    )
    rejected = F.lit(False)
    for rule, (part, whole, _) in rules.items():
        over = F.try_divide(part, whole) > F.col("cutoffs")[rule]
        rejected = rejected | F.coalesce(over, F.lit(False))
    return judged.join(strata, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *FEATURES[:-1], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), FEATURES[-1], "stratum"
    )
