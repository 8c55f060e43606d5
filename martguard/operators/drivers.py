"""Which few combinations of attribute values account for a change.

The cells of a table (one per combination of all attributes) each changed by
some amount. A combination that fixes only some attributes sums its cells; it
explains much when its cells hold a large share of all movement. Fixing
another attribute never raises the movement, so a large combination consists
of values that are large by themselves. At most ``1 / share`` values of an
attribute can be, so after one pass over the cells the search goes on in a
table whose size does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_large(tenths: int) -> Column:
    return F.col("movement").cast("decimal(38,0)") * tenths >= F.col("_total")


def change_drivers(cells: DataFrame, period: str, columns: list[str], parts: int = 10) -> DataFrame:
    """The most specific combinations with at least ``1 / parts`` of a period's movement.

    ``cells`` has ``period``, the text ``columns``, ``change`` and ``movement``
    (the absolute change), one row per combination of all columns; NULL is a
    value like any other. Output: ``period, fixed_columns`` (names joined by
    ``+``), ``columns`` (NULL where not fixed), ``change, movement``. A
    combination is left out if a large one fixes further columns besides.
    Periods without movement give no rows.
    """
    totals = cells.groupBy(period).agg(F.sum("movement").cast("decimal(38,0)").alias("_total")).where("_total > 0")
    values = F.inline(F.array(*(F.struct(F.lit(i).alias("_column"), F.col(c).alias("_value")) for i, c in enumerate(columns))))
    alone = cells.select(period, "movement", values).groupBy(period, "_column", "_value").agg(F.sum("movement").alias("movement"))
    # Tables of one row per period are broadcast: dealt out by period, all cells of one period would meet in one task.
    large = alone.join(F.broadcast(totals), period).where(_is_large(parts))
    large = large.groupBy(period, "_total").agg(F.collect_list(F.struct("_column", "_value")).alias("_large"))

    def kept(place: int, column: str) -> Column:
        found = F.exists("_large", lambda v: (v["_column"] == place) & v["_value"].eqNullSafe(F.col(column)))
        return F.when(found, F.struct(F.col(column).alias("value"))).alias(column)

    sums = (F.sum("change").alias("change"), F.sum("movement").alias("movement"))
    # Values that cannot be part of a large combination fall together: at most parts + 1 remain per column.
    few = cells.join(F.broadcast(large), period).select(period, "_total", *(kept(i, c) for i, c in enumerate(columns)), "change", "movement")
    few = few.groupBy(period, "_total", *columns).agg(*sums)

    def fixing(rows: DataFrame, sets: Column, *more: str) -> DataFrame:
        """One row per set of columns (a bit each), with the other columns empty."""
        each = rows.withColumn("_fixed", F.explode(sets))
        bit = [F.col("_fixed").bitwiseAND(1 << i) != 0 for i in range(len(columns))]
        return each.select(period, "_fixed", *(F.when(b, F.col(c)).alias(c) for b, c in zip(bit, columns, strict=True)), *more)

    every = F.array(*(F.lit(s) for s in range(1, 1 << len(columns))))
    usable = F.filter(every, lambda s: F.forall(
        F.array(*(F.struct(F.lit(1 << i).alias("bit"), F.col(c).isNotNull().alias("large")) for i, c in enumerate(columns))),
        lambda c: c["large"] | (s.bitwiseAND(c["bit"]) == 0),
    ))
    keys = [period, "_fixed", *columns]
    found = fixing(few, usable, "_total", "change", "movement").groupBy(*keys, "_total").agg(*sums).where(_is_large(parts))
    # Every large combination rules out those that it narrows.
    wider = F.filter(every, lambda s: (s != F.col("_own")) & (s.bitwiseAND(F.col("_own")) == s))
    ruled_out = fixing(found.withColumnRenamed("_fixed", "_own"), wider)
    none = F.lit(None).cast("bigint")
    marked = found.select(*keys, "change", "movement").unionByName(
        ruled_out.select(*keys, none.alias("change"), none.alias("movement")).withColumn("_out", F.lit(True)), allowMissingColumns=True
    )
    kept_rows = marked.groupBy(*keys).agg(F.max("change").alias("change"), F.max("movement").alias("movement"), F.count("_out").alias("_out"))
    names = F.concat_ws("+", *(F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns))
    return kept_rows.where("_out = 0").select(
        period, names.alias("fixed_columns"), *(F.col(c)["value"].alias(c) for c in columns), "change", "movement"
    )
