"""Analyses of the load pipelines' activity log.

Log rows exported twice share a ``run_id`` and are identical, so every
analysis first keeps one row per ``run_id``. Activities of one pipeline run
share ``pipeline_run_id``; a run has a handful of activities, so windows
partitioned by it stay tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martguard.functions import ratio_or_zero

EMPTY = "EmptyTarget"
COPY = "CopyRows"
REBUILD = "RebuildFact"
SUCCEEDED = "Succeeded"
FAILED = "Failed"


def distinct_activities(runs: DataFrame) -> DataFrame:
    """One row per ``run_id`` (duplicated exports collapsed)."""
    return runs.dropDuplicates(["run_id"])


def _is(activity: str, status: str) -> F.Column:
    return (F.col("activity") == F.lit(activity)) & (F.col("status") == F.lit(status))


def failed_empty_then_copy(runs: DataFrame) -> DataFrame:
    """Runs where emptying the target failed and a copy still succeeded at or after it.

    ``pipeline_run_id, pipeline, started_at, rows_copied``: the pattern that
    silently stacks copies of staging in the target. Ordered by start.
    """
    acts = distinct_activities(runs)
    per_run = Window.partitionBy("pipeline_run_id")
    first_failed = F.min(F.when(_is(EMPTY, FAILED), F.col("started_at"))).over(per_run)
    marked = acts.withColumn(
        "_late_copy", _is(COPY, SUCCEEDED) & (F.col("started_at") >= first_failed)
    )
    out = marked.groupBy("pipeline_run_id").agg(
        F.min("pipeline").alias("pipeline"),
        F.min("started_at").alias("started_at"),
        F.max(F.coalesce(F.col("_late_copy"), F.lit(False))).alias("_hit"),
        F.sum(F.when(F.col("_late_copy"), F.col("rows_copied"))).alias("rows_copied"),
    )
    return out.where("_hit").drop("_hit").orderBy("started_at", "pipeline_run_id")


def run_summary(runs: DataFrame) -> DataFrame:
    """One row per pipeline run: activities, failures, time bounds, rows copied, status.

    ``ended_at`` is NULL when any activity of the run has no end time.
    """
    acts = distinct_activities(runs)
    out = acts.groupBy("pipeline_run_id").agg(
        F.min("pipeline").alias("pipeline"),
        F.count_distinct("run_id").alias("activities"),
        F.count_if(F.col("status") == F.lit(FAILED)).alias("failed"),
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended_at").isNull()) == 0, F.max("ended_at")).alias("ended_at"),
        F.sum(F.when(F.col("activity") == F.lit(COPY), F.col("rows_copied"))).alias("rows_copied"),
    )
    out = out.withColumn("status", F.when(F.col("failed") > 0, F.lit(FAILED)).otherwise(F.lit(SUCCEEDED)))
    return out.orderBy("started_at", "pipeline_run_id")


def replay_copies(runs: DataFrame, pipeline: str) -> DataFrame:
    """Replay a truncate-then-copy pipeline and count the copies its target holds.

    Runs are ordered by earliest start (ties by id). A successful empty resets
    the count to 0, then a successful copy adds 1. Output per run:
    ``pipeline_run_id, started_at, empty_ok, copy_ok, copies_after``.

    The state is a running count that restarts at each successful empty: the
    number of earlier successful empties names a segment, and the copies are
    counted within it. The ordered windows span one pipeline's runs, whose
    number follows the load schedule (one per week), not the data volume.
    """
    acts = distinct_activities(runs).where(F.col("pipeline") == F.lit(pipeline))
    per_run = acts.groupBy("pipeline", "pipeline_run_id").agg(
        F.min("started_at").alias("started_at"),
        F.coalesce(F.max(_is(EMPTY, SUCCEEDED)), F.lit(False)).alias("empty_ok"),
        F.coalesce(F.max(_is(COPY, SUCCEEDED)), F.lit(False)).alias("copy_ok"),
    )
    ordered = (
        Window.partitionBy("pipeline")
        .orderBy("started_at", "pipeline_run_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segmented = per_run.withColumn("_segment", F.sum(F.col("empty_ok").cast("int")).over(ordered))
    within = (
        Window.partitionBy("pipeline", "_segment")
        .orderBy("started_at", "pipeline_run_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = segmented.withColumn("copies_after", F.sum(F.col("copy_ok").cast("int")).over(within).cast("int"))
    return out.select("pipeline_run_id", "started_at", "empty_ok", "copy_ok", "copies_after").orderBy(
        "started_at", "pipeline_run_id"
    )


def latest_counts(counts: DataFrame) -> DataFrame:
    """``pipeline_run_id, target, counted_rows``: the last row count taken of each target after each run."""
    last = F.max_by("row_count", F.struct("counted_at", "row_count")).alias("counted_rows")
    return counts.where("row_count is not null").groupBy("pipeline_run_id", "target").agg(last)


def load_trend(runs: DataFrame, counts: DataFrame, pipeline: str, target: str) -> DataFrame:
    """Per run of ``pipeline``: failed steps, rows copied, rows counted in ``target`` afterwards, and their ratio.

    A ratio that grows from run to run shows that loads pile up. It is NULL
    for runs that were never counted and 0 for runs that copied nothing.
    """
    acts = distinct_activities(runs.where(F.col("pipeline") == F.lit(pipeline)))
    per_run = acts.groupBy("pipeline_run_id").agg(
        F.min("started_at").alias("started_at"),
        F.count_if(F.col("status") == F.lit(FAILED)).alias("failed_steps"),
        F.sum(F.when(_is(COPY, SUCCEEDED), F.col("rows_copied"))).alias("rows_copied"),
    )
    own = latest_counts(counts.where(F.col("target") == F.lit(target))).drop("target")
    out = per_run.join(own.withColumnRenamed("counted_rows", "dim_rows"), ["pipeline_run_id"], "left")
    ratio = F.when(F.col("dim_rows").isNotNull(), ratio_or_zero("dim_rows", "rows_copied", 3))
    return out.withColumn("ratio", ratio).orderBy("started_at", "pipeline_run_id")


def reconcile_counts(runs: DataFrame, counts: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Rows each target should hold by the log after every run, against the rows counted in it.

    ``targets`` maps a pipeline to the table it fills. Emptying or rebuilding
    starts the count of a table anew and copies add to it, so the expected rows are a
    running sum since the last such run. A difference means that the
    table was changed outside its loads.
    """
    known = runs.sparkSession.createDataFrame(list(targets.items()), "pipeline string, target string")
    acts = distinct_activities(runs).join(F.broadcast(known), ["pipeline"])
    rebuilt = _is(REBUILD, SUCCEEDED)
    per_run = acts.groupBy("pipeline", "target", "pipeline_run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max(F.coalesce(_is(EMPTY, SUCCEEDED) | rebuilt, F.lit(False)).cast("int")).alias("_anew"),
        F.coalesce(F.sum(F.when(rebuilt | _is(COPY, SUCCEEDED), F.col("rows_copied"))), F.lit(0)).alias("_added"),
    )
    # One pipeline's runs follow its schedule, not the data volume.
    order = Window.partitionBy("pipeline").orderBy("started_at", "pipeline_run_id")
    since = Window.partitionBy("pipeline", "_start").orderBy("started_at", "pipeline_run_id")
    expected = per_run.withColumn("_start", F.sum("_anew").over(order)).withColumn("expected_rows", F.sum("_added").over(since))
    out = expected.join(latest_counts(counts), ["pipeline_run_id", "target"], "left").select(
        "pipeline", "pipeline_run_id", "started_at", "expected_rows", "counted_rows",
        (F.col("counted_rows") - F.col("expected_rows")).alias("diff"),
    )
    return out.orderBy("pipeline", "started_at", "pipeline_run_id")
