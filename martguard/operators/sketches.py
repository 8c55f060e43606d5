"""Distinct counts over any span of periods from one stored summary per period.

A summary (a HyperLogLog sketch) has a fixed size however many rows a period
has, and summaries of several periods merge into that of their union. Spans are
therefore answered without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Logarithm of a sketch's size: 65,536 registers, a standard error of 0.4%.
PRECISION = 16


def period_sketches(rows: DataFrame, period: Column, key: str) -> DataFrame:
    """``period, sketch``: the distinct non-NULL ``key`` values of each period, summarised."""
    return rows.groupBy(period.alias("period")).agg(F.hll_sketch_agg(key, PRECISION).alias("sketch"))


def span_estimates(sketches: DataFrame) -> DataFrame:
    """``from_period, to_period, estimate`` for every pair of stored periods, the first not after the second.

    The summaries of a first period and all later ones are merged one after
    another, so each pair costs one merge. Only summaries meet here, one a period.
    """
    starts = sketches.select(F.col("period").alias("from_period"))
    spans = sketches.join(starts, F.col("from_period") <= F.col("period"))
    running = Window.partitionBy("from_period").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running)).cast("double")
    return spans.select("from_period", F.col("period").alias("to_period"), estimate.alias("estimate"))
