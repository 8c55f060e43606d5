"""Jobs over the load pipelines' activity log (``load_runs``) and the row counts taken after loads (``target_counts``).

The ``*_SQL`` constants state the results in plain SQL; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martguard.operators import runlog
from martguard.session import read_table

CUSTOMER_PIPELINE = "load_customer_dim"
#: The table that each pipeline fills.
TARGETS = {
    CUSTOMER_PIPELINE: "dw.customer_dim",
    "load_product_master": "dw.product_master_stage",
    "build_market_fact": "dw.market_sales_fact",
}

FAILED_EMPTY_THEN_COPY_SQL = """
WITH a AS (SELECT DISTINCT ON (run_id) * FROM load_runs),
f AS (SELECT pipeline_run_id, min(started_at) AS t FROM a
      WHERE activity = 'EmptyTarget' AND status = 'Failed' GROUP BY 1),
c AS (SELECT a.pipeline_run_id, sum(a.rows_copied) AS rows_copied, count(*) AS n FROM a JOIN f USING (pipeline_run_id)
      WHERE a.activity = 'CopyRows' AND a.status = 'Succeeded' AND a.started_at >= f.t GROUP BY 1),
r AS (SELECT pipeline_run_id, min(pipeline) AS pipeline, min(started_at) AS started_at FROM a GROUP BY 1)
SELECT r.pipeline_run_id, r.pipeline, r.started_at, c.rows_copied::BIGINT AS rows_copied
FROM r JOIN c USING (pipeline_run_id) ORDER BY r.started_at, r.pipeline_run_id
"""


def failed_empty_then_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs whose emptying step failed while the copy still succeeded afterwards."""
    return runlog.failed_empty_then_copy(read_table(spark, folder, "load_runs"))


LOAD_RUN_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT ON (run_id) * FROM load_runs)
SELECT pipeline_run_id, min(pipeline) AS pipeline, count(DISTINCT run_id)::BIGINT AS activities,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed, min(started_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN max(ended_at) END AS ended_at,
       sum(rows_copied) FILTER (WHERE activity = 'CopyRows')::BIGINT AS rows_copied,
       CASE WHEN count(*) FILTER (WHERE status = 'Failed') > 0 THEN 'Failed' ELSE 'Succeeded' END AS status
FROM a GROUP BY pipeline_run_id ORDER BY started_at, pipeline_run_id
"""


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline run: activities, failures, time bounds, rows copied and status."""
    return runlog.run_summary(read_table(spark, folder, "load_runs"))


DIM_COPIES_REPLAY_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE pipeline = '{CUSTOMER_PIPELINE}'),
r AS (SELECT pipeline_run_id, min(started_at) AS started_at,
             bool_or(activity = 'EmptyTarget' AND status = 'Succeeded') AS empty_ok,
             bool_or(activity = 'CopyRows' AND status = 'Succeeded') AS copy_ok
      FROM a GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY started_at, pipeline_run_id) AS rn FROM r),
sim(rn, copies) AS (
  SELECT 0, 0
  UNION ALL
  SELECT o.rn, (CASE WHEN o.empty_ok THEN 0 ELSE sim.copies END) + (CASE WHEN o.copy_ok THEN 1 ELSE 0 END)
  FROM sim JOIN o ON o.rn = sim.rn + 1)
SELECT o.pipeline_run_id, o.started_at, o.empty_ok, o.copy_ok, sim.copies::INT AS copies_after
FROM o JOIN sim USING (rn) ORDER BY o.started_at, o.pipeline_run_id
"""


def dim_copies_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the customer-dimension loads and count the staging copies the target held."""
    return runlog.replay_copies(read_table(spark, folder, "load_runs"), CUSTOMER_PIPELINE)


LATEST_COUNTS_SQL = """
SELECT pipeline_run_id, target, arg_max(row_count, (counted_at, row_count)) AS n
FROM target_counts WHERE row_count IS NOT NULL GROUP BY ALL
"""

CUSTOMER_LOAD_TREND_SQL = f"""
WITH a AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE pipeline = '{CUSTOMER_PIPELINE}'),
r AS (SELECT pipeline_run_id, min(started_at) AS started_at, count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_steps,
             (sum(rows_copied) FILTER (WHERE activity = 'CopyRows' AND status = 'Succeeded'))::BIGINT AS rows_copied
      FROM a GROUP BY 1)
SELECT r.*, c.n AS dim_rows,
       CASE WHEN c.n IS NULL THEN NULL WHEN coalesce(rows_copied, 0) = 0 THEN 0.0
            ELSE round(c.n::DOUBLE / rows_copied, 3) END AS ratio
FROM r LEFT JOIN ({LATEST_COUNTS_SQL}) c
  ON c.pipeline_run_id = r.pipeline_run_id AND c.target = '{TARGETS[CUSTOMER_PIPELINE]}'
ORDER BY started_at, r.pipeline_run_id
"""


def customer_load_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every customer load: rows copied against the size of the dimension afterwards."""
    runs, counts = read_table(spark, folder, "load_runs"), read_table(spark, folder, "target_counts")
    return runlog.load_trend(runs, counts, CUSTOMER_PIPELINE, TARGETS[CUSTOMER_PIPELINE])


LOAD_COUNT_RECONCILE_SQL = f"""
WITH RECURSIVE p(pipeline, target) AS (VALUES {", ".join(map(str, TARGETS.items()))}),
a AS (SELECT DISTINCT ON (run_id) * FROM load_runs),
r AS (SELECT pipeline, target, pipeline_run_id, min(started_at) AS started_at,
             coalesce(bool_or(activity = 'EmptyTarget' AND status = 'Succeeded'), false) AS emptied,
             coalesce(bool_or(activity = 'RebuildFact' AND status = 'Succeeded'), false) AS rebuilt,
             coalesce(sum(rows_copied) FILTER (WHERE activity = 'RebuildFact' AND status = 'Succeeded'), 0) AS built,
             coalesce(sum(rows_copied) FILTER (WHERE activity = 'CopyRows' AND status = 'Succeeded'), 0) AS copied
      FROM a JOIN p USING (pipeline) GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY pipeline ORDER BY started_at, pipeline_run_id) AS rn FROM r),
sim(pipeline, rn, n) AS (
  SELECT pipeline, 0::BIGINT, 0::HUGEINT FROM p
  UNION ALL
  SELECT o.pipeline, o.rn, (CASE WHEN o.rebuilt THEN o.built WHEN o.emptied THEN 0 ELSE sim.n END) + o.copied
  FROM sim JOIN o ON o.pipeline = sim.pipeline AND o.rn = sim.rn + 1)
SELECT o.pipeline, o.pipeline_run_id, o.started_at, sim.n::BIGINT AS expected_rows, c.n AS counted_rows,
       (c.n - sim.n)::BIGINT AS diff
FROM o JOIN sim ON sim.pipeline = o.pipeline AND sim.rn = o.rn
LEFT JOIN ({LATEST_COUNTS_SQL}) c ON c.pipeline_run_id = o.pipeline_run_id AND c.target = o.target
ORDER BY o.pipeline, o.started_at, o.pipeline_run_id
"""


def load_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows every load target should hold by the log against rows counted, to find changes outside the loads."""
    runs, counts = read_table(spark, folder, "load_runs"), read_table(spark, folder, "target_counts")
    return runlog.reconcile_counts(runs, counts, TARGETS)
