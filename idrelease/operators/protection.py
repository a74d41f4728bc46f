"""Counts of a two-way table with totals, shown so that no small count can be worked out.

Leaving out the small cells isn't enough: a reader subtracts what is shown from
the totals.  Here every withheld count of at most ``threshold`` could as well be
larger, for all that a reader can tell.  Three conditions see to that:

1. In each line (a row or a column), the withheld cells together hold nothing
   or more than ``threshold``, unless the line's total is withheld, too.
2. The lines of a direction whose totals are withheld hold nothing or more than
   ``threshold`` together in withheld cells.
3. Some lines of each direction show no cell at all, and the cells where these
   cross hold more than ``threshold`` together.

Take a small cell, and let it grow past the threshold.  By 1 and 2 the other
withheld cells of its row and of its column can shrink by as much.  By 3 these
losses are made good in the lines that show nothing, whose crossing cells shrink
in turn.  No shown value changes, and no cell falls below zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrelease.operators.publications import SmallCellError


def _silent_lines(cells: DataFrame, rows: str, columns: str, threshold: int) -> dict[str, str]:
    """A row, or a row and a column, to withhold in full so that condition 3 holds; the fewest large cells go."""
    large = F.col("n") > threshold
    counted = cells.select(
        "*", *[F.sum(large.cast("int")).over(Window.partitionBy(line)).alias(f"in_{i}") for i, line in enumerate((rows, columns))]
    )
    crossing, some_small = counted.agg(
        F.sum(F.when((F.col("in_0") == 0) & (F.col("in_1") == 0), F.col("n"))), F.bool_or(~large)
    ).first()
    if not some_small or (crossing or 0) > threshold:
        return {}
    # Either a row whose cells in silent columns are enough, or the row and the column of a large cell.
    row = counted.where(F.col("in_1") == 0).groupBy(rows).agg(F.sum("n").alias("n"), F.max("in_0").alias("cost"))
    row = row.where(F.col("n") > threshold).select("cost", rows, F.lit(None).cast("string").alias(columns))
    both = counted.where(large).select((F.col("in_0") + F.col("in_1") - 1).alias("cost"), rows, columns)
    best = row.unionByName(both).orderBy("cost", rows, columns).first()
    return {line: best[line] for line in (rows, columns) if best[line] is not None}


def _extra_total(sums: DataFrame, line: str, silent: str | None, threshold: int) -> str | None:
    """The line whose large total is withheld with the small ones, if these are too few by themselves."""
    small = sums.where(F.col("n") <= threshold).agg(F.sum("n")).first()[0] or 0
    if not 0 < small <= threshold:
        return None
    first = sums.where(F.col("n") > threshold).orderBy(F.col(line).eqNullSafe(F.lit(silent)).desc(), "n", line).first()
    return first and first[line]


def _with_company(cells: DataFrame, line: str, other: str, extra: str | None, threshold: int) -> DataFrame:
    """``cells`` with a line's smallest shown cell withheld, too, where conditions 1 and 2 need it."""
    of_line = Window.partitionBy(line)
    hidden = F.sum(F.when(~F.col("shown"), F.col("n")).otherwise(0)).over(of_line)
    few = (hidden <= threshold) & ((hidden > 0) | F.col(line).eqNullSafe(F.lit(extra)))
    place = F.row_number().over(of_line.orderBy(F.desc("shown"), "n", other))
    return cells.withColumns({"few": few, "place": place}).select(
        *cells.drop("shown").columns, (F.col("shown") & ~(F.col("few") & (F.col("place") == 1))).alias("shown")
    )


def protected_table(cells: DataFrame, rows: str, columns: str, threshold: int = 10) -> DataFrame:
    """``(rows, columns, n, shown)``: all cells and totals, and which of them may be shown.

    ``cells`` has one row per pair of lines that holds anyone, with the count
    in ``n``; it is read several times, so it should be stored.  Totals have
    NULL for the direction that they add up.  Large cells are withheld only
    where the three conditions above need it.  If even the grand total is
    small, nothing is shown.
    """
    cells = cells.select(rows, columns, "n")
    total = cells.agg(F.sum("n")).first()[0] or 0
    silent = _silent_lines(cells, rows, columns, threshold) if total > threshold else {}
    shown = (F.col("n") > threshold) & F.lit(total > threshold)
    for line, name in silent.items():
        shown = shown & (F.col(line) != name)
    marked, totals = cells.withColumn("shown", shown), []
    none = F.lit(None).cast("string")
    for line, other in ((rows, columns), (columns, rows)):
        sums = cells.groupBy(line).agg(F.sum("n").alias("n"))
        extra = _extra_total(sums, line, silent.get(line), threshold)
        marked = _with_company(marked, line, other, extra, threshold)
        keep = (F.col("n") > threshold) & ~F.col(line).eqNullSafe(F.lit(extra))
        totals.append(sums.select(line, none.alias(other), "n", keep.alias("shown")))
    grand = cells.agg(F.sum("n").alias("n")).where("n > 0")
    totals.append(grand.select(none.alias(rows), none.alias(columns), "n", (F.col("n") > threshold).alias("shown")))
    for part in totals:
        marked = marked.unionByName(part)
    return marked


def require_protection(table: DataFrame, rows: str, columns: str, threshold: int = 10) -> None:
    """Raise unless the three conditions hold for ``table``, which is as :func:`protected_table` returns it."""
    if table.where(F.col("shown") & (F.col("n") <= threshold)).count():
        raise SmallCellError("a small count would be shown; nothing was stored")
    cells = table.where(F.col(rows).isNotNull() & F.col(columns).isNotNull())
    if not table.where("shown").count() or not cells.where(F.col("n") <= threshold).count():
        return  # nothing that could give a count away, or no small count
    hidden = F.sum(F.when(~F.col("shown"), F.col("n")).otherwise(0)).alias("hidden")
    crossing = cells
    for line, other in ((rows, columns), (columns, rows)):
        lines = cells.groupBy(line).agg(hidden, F.bool_or("shown").alias("speaks"))
        totals = table.where(F.col(line).isNotNull() & F.col(other).isNull()).select(line, F.col("shown").alias("open"))
        few = (F.col("hidden") > 0) & (F.col("hidden") <= threshold)
        joined = lines.join(totals, line)
        # Withheld totals stand for one line together.
        together = joined.where(~F.col("open")).agg(F.sum("hidden").alias("hidden"))
        if joined.where(F.col("open") & few).count() or together.where(few).count():
            raise SmallCellError(f"totals by {line} give a withheld count away; nothing was stored")
        crossing = crossing.join(lines.where(~F.col("speaks")), line, "left_semi")
    if (crossing.agg(F.sum("n")).first()[0] or 0) <= threshold:
        raise SmallCellError("too few withheld cells cross to hide the small ones; nothing was stored")
