"""The point at which a series moves to another level, for many series at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Splits whose strengths differ by less are equally good.
TIE = 1e-9


def level_shifts(amounts: DataFrame, key: str, period: str, amount: str, periods: list) -> DataFrame:
    """Each key's clearest split into an earlier and a later level.

    ``amounts`` has at most one row per ``key`` and ``period``; a series runs
    over all ``periods`` (ascending), with 0 where there is no row. Output:
    ``key, shift`` (first period of the later part), ``level_before,
    level_after`` (means of both parts) and ``strength``, the share of the
    series' squared deviation from its mean that the split explains. Constant
    series, and series of one period, have no row. Of equally strong splits
    the earliest counts.
    """
    if len(periods) < 2:
        periods = []
    known = amounts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(period, amount))).alias("_known"))
    kind = f"array<{amounts.schema[period].dataType.simpleString()}>"
    every = F.array(*(F.lit(p) for p in periods)).cast(kind)
    series = F.transform(every, lambda p: F.struct(p.alias("_period"), F.coalesce(F.try_element_at("_known", p), F.lit(0)).alias("_a")))
    rows = known.withColumn("_series", series).select(
        key, F.get("_series", F.lit(0))["_a"].alias("_first"), F.posexplode("_series").alias("_before", "_at")
    )
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the first amount are exact integers, so a series of large, nearly equal amounts loses no digits.
    distance = (F.col("_at._a") - F.col("_first")).cast("double")
    sums = rows.select(
        key,
        "_before",
        F.col("_at._period").alias("shift"),
        F.sum("_at._a").over(earlier).alias("_sum_before"),
        F.sum("_at._a").over(whole).alias("_sum"),
        F.sum(distance).over(earlier).alias("_d_before"),
        F.sum(distance).over(whole).alias("_d"),
        F.sum(distance * distance).over(whole).alias("_d2"),
    ).where((F.col("_before") > 0) & (F.col("_d2") > 0))
    n, left = F.lit(float(len(periods))), F.col("_before").cast("double")
    between = (n * F.col("_d_before") - left * F.col("_d")) ** 2 / (left * (n - left))
    strength = F.least(F.lit(1.0), between / (n * F.col("_d2") - F.col("_d") ** 2))
    split = sums.select(
        key,
        "_before",
        "shift",
        (F.col("_sum_before") / left).alias("level_before"),
        ((F.col("_sum") - F.col("_sum_before")) / (n - left)).alias("level_after"),
        strength.alias("strength"),
    )
    clearest = split.withColumn("_most", F.max("strength").over(whole)).where(F.col("_most") - F.col("strength") < TIE)
    columns = F.struct("shift", "level_before", "level_after", "strength")
    return clearest.groupBy(key).agg(F.min_by(columns, "_before").alias("_own")).select(key, "_own.*")
