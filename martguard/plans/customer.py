"""Customer-dimension jobs: loads, key diagnosis, join fan-out, gates.

Each job takes the session and the folder holding the warehouse tables
(``cust_stage``, ``cust_dim``, ``order_lines`` as Parquet) and returns a
DataFrame. Jobs that write create their tables in a fresh database under the
session's shared checkpoint folder and return the table as read back.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (joins materialised, no per-key shortcuts); the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.functions import month_start
from martguard.operators import diagnose as dg
from martguard.operators import gates
from martguard.operators.classify import enrich_fact
from martguard.operators.sketches import period_sketches, span_estimates
from martguard.session import read_table, scratch_database
from martguard.sources import tables

log = logging.getLogger(__name__)

KEY = ["cust_code"]
CUSTOMER_COLUMNS = ["cust_code", "cust_name", "region"]
ORDER_VIEW_COLUMNS = ["order_no", "line_no", "cust_code", "cust_name", "region", "order_date", "qty", "amt"]


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# --- loads -----------------------------------------------------------------
#
# The load jobs work on a dimension table the caller names: the warehouse's
# own table, or a copy of it.


def refresh_dimension(stage: DataFrame, target: str) -> DataFrame:
    """Replace the customer dimension ``target`` with staging in one idempotent refresh.

    One refresh removes every accumulated copy, and running it again leaves
    the same rows. An empty staging table or a view as target is refused.
    Returns the target as read back.
    """
    written = tables.full_refresh(stage.select(*CUSTOMER_COLUMNS), target)
    log.info("refreshed %s with %d rows", target, written)
    return stage.sparkSession.table(target)


def append_to_dimension(stage: DataFrame, target: str) -> DataFrame:
    """Append staging to the dimension ``target`` without emptying it first (one run).

    This is the load as it behaved while its emptying step failed; each run
    adds another copy of staging. The rows written are logged. Returns the
    target as read back.
    """
    written = tables.append_table(stage.select(*CUSTOMER_COLUMNS), target)
    log.info("appended %d rows to %s", written, target)
    return stage.sparkSession.table(target)


def guarded_dimension_refresh(stage: DataFrame, lines: DataFrame, view: str) -> DataFrame:
    """Load staging as a new version of the dimension readers see through ``view``.

    Steps: load, key_unique (no NULL and no repeated code in the written
    version), no_fanout (order lines keep their row count when joined to it),
    publish. The view moves to the new version only when all pass. Returns
    one row per step.
    """
    checks = [
        ("key_unique", lambda v: gates.check_key_unique(v, KEY, "dim_customer")),
        ("no_fanout", lambda v: gates.check_no_fanout(lines, v, KEY, "amt")),
    ]
    return tables.guarded_refresh(stage.select(*CUSTOMER_COLUMNS), view, checks)


def empty_named_tables(spark: SparkSession, *names: str) -> DataFrame:
    """Empty the named managed tables, keeping their schemas, and report on each.

    Every name is checked first, so an unknown name or a view changes
    nothing. Returns ``table_name`` as given, ``rows_after`` (read back) and
    ``schema_kept``.
    """
    before = {n: spark.table(n).schema for n in names if spark.catalog.tableExists(n)}
    tables.truncate_tables(spark, *names)
    rows = [(n, spark.table(n).count(), spark.table(n).schema == before[n]) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_after bigint, schema_kept boolean")


# --- views and fan-out ---------------------------------------------------

ORDER_VIEW_BUILD_SQL = """
SELECT o.order_no, o.line_no, o.cust_code, d.cust_name, d.region, o.order_date, o.qty, o.amt
FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code
"""


def order_view(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Every order line joined to each of its customer's dimension rows."""
    attributes = [c for c in CUSTOMER_COLUMNS if c not in KEY]
    return enrich_fact(lines, dim, KEY, attributes).select(*ORDER_VIEW_COLUMNS)


def order_view_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order view and publish it as the temporary view ``v_order_view``."""
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    view = order_view(lines, dim)
    view.createOrReplaceTempView("v_order_view")
    return spark.table("v_order_view")


CUSTOMER_JOIN_FANOUT_SQL = """
WITH f AS (SELECT count(*) AS n, coalesce(sum(amt), 0) AS a FROM order_lines),
v AS (SELECT count(*) AS n, coalesce(sum(o.amt), 0) AS a
      FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code),
u AS (SELECT count(*) AS n FROM order_lines o
      WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.cust_code = o.cust_code))
SELECT f.n::BIGINT AS fact_rows, v.n::BIGINT AS view_rows, u.n::BIGINT AS unmatched_rows,
       f.a::BIGINT AS fact_amt, v.a::BIGINT AS view_amt,
       CASE WHEN f.n = 0 THEN 0.0 ELSE round(v.n / f.n, 3) END AS fanout,
       CASE WHEN f.a = 0 THEN 0.0 ELSE round(v.a::DOUBLE / f.a::DOUBLE, 3) END AS amt_ratio
FROM f, v, u
"""


def customer_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """How much joining order lines to the customer dimension inflates rows and money."""
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    return dg.join_fanout(lines, dim, KEY, "amt")


FANOUT_BY_CUSTOMER_SQL = """
WITH l AS (SELECT cust_code, count(*) AS lines, coalesce(sum(amt), 0) AS line_amt
           FROM order_lines WHERE cust_code IS NOT NULL GROUP BY cust_code),
d AS (SELECT cust_code, count(*) AS m FROM cust_dim GROUP BY cust_code)
SELECT l.cust_code, l.lines::BIGINT AS lines, coalesce(d.m, 0)::BIGINT AS dim_rows,
       (l.lines * coalesce(d.m, 0))::BIGINT AS view_rows,
       (l.lines * coalesce(d.m, 0) - l.lines)::BIGINT AS extra_rows,
       l.line_amt::BIGINT AS line_amt, (l.line_amt * coalesce(d.m, 0))::BIGINT AS view_amt
FROM l LEFT JOIN d ON l.cust_code = d.cust_code
WHERE coalesce(d.m, 0) <> 1
ORDER BY extra_rows DESC, l.cust_code
"""


def fanout_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that inflate (or drop from) the order join, with the rows and money added."""
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    return dg.fanout_by_key(lines, dim, KEY, "amt")


ORDER_REGION_MONTH_TOTALS_SQL = """
SELECT d.region, date_trunc('month', o.order_date)::DATE AS month, count(*)::BIGINT AS lines,
       sum(o.qty)::BIGINT AS qty, sum(o.amt)::BIGINT AS amt
FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code
GROUP BY 1, 2 ORDER BY month, region NULLS LAST
"""


def order_region_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals by customer region and month over the order view.

    Lines are reduced to (code, month) and the dimension to (code, region)
    copies before joining; each side is one row per key, so the hot
    wholesaler and the 13 copies never multiply rows.
    """
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    by_month = lines.groupBy("cust_code", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("qty").alias("_q"), F.sum("amt").alias("_a")
    )
    copies = dim.where(F.col("cust_code").isNotNull()).groupBy("cust_code", "region").agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = by_month.join(copies, KEY, "inner")
    out = joined.groupBy("region", "month").agg(
        F.sum(F.col("_n") * F.col("_m")).alias("lines"),
        F.sum(F.col("_q") * F.col("_m")).alias("qty"),
        F.sum(F.col("_a") * F.col("_m")).alias("amt"),
    )
    return out.orderBy("month", F.col("region").asc_nulls_last())


VIEW_VS_STAGE_RECONCILE_SQL = """
WITH b AS (SELECT s.region, sum(o.amt) AS amt FROM order_lines o JOIN cust_stage s ON o.cust_code = s.cust_code GROUP BY 1),
a AS (SELECT d.region, sum(o.amt) AS amt FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code GROUP BY 1),
r AS (SELECT region FROM b UNION SELECT region FROM a)
SELECT r.region, coalesce(b.amt, 0)::BIGINT AS before_amt, coalesce(a.amt, 0)::BIGINT AS after_amt,
       (coalesce(a.amt, 0) - coalesce(b.amt, 0))::BIGINT AS delta
FROM r LEFT JOIN b ON r.region IS NOT DISTINCT FROM b.region
       LEFT JOIN a ON r.region IS NOT DISTINCT FROM a.region
ORDER BY delta DESC, r.region NULLS LAST
"""


def _region_money(lines_by_code: DataFrame, customers: DataFrame) -> DataFrame:
    copies = customers.where(F.col("cust_code").isNotNull()).groupBy("cust_code", "region").agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = lines_by_code.join(copies, KEY, "inner")
    return joined.groupBy("region").agg(F.sum(F.col("_a") * F.col("_m")).alias("_a"))


def view_vs_stage_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Order money by region joined to clean staging versus the accumulated dimension."""
    from martguard.operators.classify import reconcile_totals

    lines, stage, dim = _load(spark, folder, "order_lines", "cust_stage", "cust_dim")
    by_code = lines.groupBy("cust_code").agg(F.sum("amt").alias("_a"))
    out = reconcile_totals(_region_money(by_code, stage), _region_money(by_code, dim), ["region"])
    return out.orderBy(F.desc("delta"), F.col("region").asc_nulls_last())


# --- keys -----------------------------------------------------------------

CUSTOMER_KEY_PROFILE_SQL = """
SELECT 'cust_stage' AS layer, count(*)::BIGINT AS total_cnt, count(DISTINCT cust_code)::BIGINT AS distinct_cnt,
       count(*) FILTER (WHERE cust_code IS NULL)::BIGINT AS null_key_cnt FROM cust_stage
UNION ALL
SELECT 'cust_dim', count(*), count(DISTINCT cust_code), count(*) FILTER (WHERE cust_code IS NULL) FROM cust_dim
"""


def customer_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against exact distinct business keys in staging and the dimension."""
    stage, dim = _load(spark, folder, "cust_stage", "cust_dim")
    return (
        dg.key_profile(stage, KEY)
        .select(F.lit("cust_stage").alias("layer"), "*")
        .unionByName(dg.key_profile(dim, KEY).select(F.lit("cust_dim").alias("layer"), "*"))
    )


DIM_KEY_PROFILE_APPROX_SQL = None  # estimates: checked against exact counts in the tests


def dim_key_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per layer (HyperLogLog++, 1% standard error)."""
    stage, dim = _load(spark, folder, "cust_stage", "cust_dim")
    return (
        dg.approx_key_profile(stage, KEY)
        .select(F.lit("cust_stage").alias("layer"), "*")
        .unionByName(dg.approx_key_profile(dim, KEY).select(F.lit("cust_dim").alias("layer"), "*"))
    )


CUSTOMER_DUPLICATE_KEYS_SQL = """
SELECT cust_code, count(*)::BIGINT AS cnt FROM cust_dim GROUP BY cust_code HAVING count(*) > 1
ORDER BY cnt DESC, cust_code NULLS LAST
"""


def customer_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension business keys occurring more than once, worst first."""
    (dim,) = _load(spark, folder, "cust_dim")
    return dg.duplicate_keys(dim.select("cust_code"), KEY)


CUSTOMER_MAX_MULTIPLICITY_SQL = """
SELECT coalesce(max(c), 0)::BIGINT AS max_dup FROM (SELECT count(*) AS c FROM cust_dim GROUP BY cust_code)
"""


def customer_max_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of dimension rows sharing one business key."""
    (dim,) = _load(spark, folder, "cust_dim")
    return dg.max_multiplicity(dim.select("cust_code"), KEY)


CUSTOMER_DUPLICATE_KINDS_SQL = """
SELECT cust_code, count(*)::BIGINT AS cnt,
       count(DISTINCT (cust_code, cust_name, region))::BIGINT AS versions,
       CASE WHEN count(DISTINCT (cust_code, cust_name, region)) = 1 THEN 'replica' ELSE 'conflict' END AS kind
FROM cust_dim WHERE cust_code IS NOT NULL GROUP BY cust_code HAVING count(*) > 1
"""


def customer_duplicate_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """For each duplicated key: identical copies (replica) or differing versions (conflict)."""
    (dim,) = _load(spark, folder, "cust_dim")
    return dg.duplicate_kinds(dim.select(*CUSTOMER_COLUMNS), KEY)


DIM_CONFLICT_VERSIONS_SQL = """
WITH v AS (SELECT cust_code, cust_name, region, count(*)::BIGINT AS copies
           FROM cust_dim WHERE cust_code IS NOT NULL GROUP BY ALL),
c AS (SELECT cust_code FROM v GROUP BY cust_code HAVING count(*) > 1)
SELECT v.* FROM v JOIN c USING (cust_code)
ORDER BY cust_code, copies DESC, region NULLS LAST
"""


def dim_conflict_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct version of the keys whose dimension copies disagree."""
    (dim,) = _load(spark, folder, "cust_dim")
    out = dg.conflict_versions(dim.select(*CUSTOMER_COLUMNS), KEY)
    return out.orderBy("cust_code", F.desc("copies"), F.col("region").asc_nulls_last(), F.col("cust_name").asc_nulls_last())


STAGE_DIM_KEY_DIFF_SQL = """
WITH s AS (SELECT cust_code, count(*) AS n FROM cust_stage WHERE cust_code IS NOT NULL GROUP BY 1),
d AS (SELECT cust_code, count(*) AS n FROM cust_dim WHERE cust_code IS NOT NULL GROUP BY 1)
SELECT coalesce(s.cust_code, d.cust_code) AS cust_code,
       CASE WHEN d.n IS NULL THEN 'stage_only' ELSE 'dim_only' END AS side,
       coalesce(s.n, 0)::BIGINT AS stage_rows, coalesce(d.n, 0)::BIGINT AS dim_rows
FROM s FULL JOIN d ON s.cust_code = d.cust_code
WHERE s.n IS NULL OR d.n IS NULL
"""


def stage_dim_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys in only one of staging and the dimension."""
    stage, dim = _load(spark, folder, "cust_stage", "cust_dim")
    return dg.key_diff(stage.select("cust_code"), dim.select("cust_code"), KEY, "stage", "dim")


ORDER_ORPHAN_CUSTOMERS_SQL = """
SELECT o.cust_code, count(*)::BIGINT AS lines, sum(o.amt)::BIGINT AS amt
FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.cust_code = o.cust_code)
GROUP BY o.cust_code ORDER BY amt DESC NULLS LAST, o.cust_code NULLS LAST
"""


def order_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose customer is missing from the dimension, by customer, largest first."""
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    return dg.unmatched_by_key(lines, dim, KEY, "amt")


CUSTOMER_LAYER_TRACE_SQL = """
WITH v AS (SELECT o.order_no, o.line_no FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code),
p AS (
  SELECT 1 AS position, 'cust_stage' AS layer, count(*) AS total_cnt, count(DISTINCT cust_code) AS distinct_cnt,
         count(*) FILTER (WHERE cust_code IS NULL) AS null_key_cnt FROM cust_stage
  UNION ALL SELECT 2, 'cust_dim', count(*), count(DISTINCT cust_code),
         count(*) FILTER (WHERE cust_code IS NULL) FROM cust_dim
  UNION ALL SELECT 3, 'order_lines', count(*),
         count(DISTINCT (order_no, line_no)) FILTER (WHERE order_no IS NOT NULL AND line_no IS NOT NULL),
         count(*) FILTER (WHERE order_no IS NULL OR line_no IS NULL) FROM order_lines
  UNION ALL SELECT 4, 'order_view', count(*),
         count(DISTINCT (order_no, line_no)) FILTER (WHERE order_no IS NOT NULL AND line_no IS NOT NULL),
         count(*) FILTER (WHERE order_no IS NULL OR line_no IS NULL) FROM v),
k AS (SELECT position::INT AS position, layer, total_cnt::BIGINT AS total_cnt, distinct_cnt::BIGINT AS distinct_cnt,
             null_key_cnt::BIGINT AS null_key_cnt, distinct_cnt = total_cnt - null_key_cnt AS ok FROM p)
SELECT *, coalesce(position = (SELECT min(position) FROM k WHERE NOT ok), false) AS first_bad
FROM k ORDER BY position
"""


def customer_layer_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Profile staging, dimension, order lines and order view; mark the first non-unique layer."""
    stage, dim, lines = _load(spark, folder, "cust_stage", "cust_dim", "order_lines")
    return dg.dimension_layer_trace(
        stage, dim, lines, KEY, ["order_no", "line_no"], ("cust_stage", "cust_dim", "order_lines", "order_view")
    )


CUSTOMER_LOAD_HEALTH_SQL = """
WITH f AS (SELECT count(*) AS n, sum(amt) AS a FROM order_lines),
v AS (SELECT count(*) AS n, sum(o.amt) AS a FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code)
SELECT (SELECT count(*) FROM cust_stage)::BIGINT AS stg_total,
       (SELECT count(DISTINCT cust_code) FROM cust_stage)::BIGINT AS stg_distinct,
       (SELECT count(*) FROM cust_dim)::BIGINT AS dim_total,
       (SELECT count(DISTINCT cust_code) FROM cust_dim)::BIGINT AS dim_distinct,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM cust_dim GROUP BY cust_code))::BIGINT AS dim_max_dup,
       f.n::BIGINT AS fct_rows, v.n::BIGINT AS view_rows,
       CASE WHEN f.n = 0 THEN 0.0 ELSE round(v.n / f.n, 3) END AS fanout,
       CASE WHEN coalesce(f.a, 0) = 0 THEN 0.0 ELSE round(coalesce(v.a, 0)::DOUBLE / f.a::DOUBLE, 3) END AS amt_ratio
FROM f, v
"""


def customer_load_health(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health report: key counts, duplication and join inflation of a customer load."""
    stage, dim, lines = _load(spark, folder, "cust_stage", "cust_dim", "order_lines")
    return dg.load_health(stage.select("cust_code"), dim.select("cust_code"), lines, KEY, "amt")


# --- gates ------------------------------------------------------------------

CUSTOMER_KEY_UNIQUE_CHECK_SQL = """
SELECT 'key_unique' AS "check", count(*) = count(DISTINCT cust_code) AS passed,
       count(*)::BIGINT AS observed, count(DISTINCT cust_code)::BIGINT AS expected,
       'cust_dim total=' || count(*) || ' distinct=' || count(DISTINCT cust_code) AS message
FROM cust_dim
"""


def customer_key_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gate: the dimension has as many rows as distinct non-NULL business keys."""
    (dim,) = _load(spark, folder, "cust_dim")
    return gates.check_key_unique(dim.select("cust_code"), KEY, "cust_dim")


def customer_key_assert(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job when a non-NULL key repeats in staging; otherwise pass staging through."""
    (stage,) = _load(spark, folder, "cust_stage")
    return gates.assert_key_unique(stage.select(*CUSTOMER_COLUMNS), KEY, "cust_stage")


ORDER_NO_FANOUT_CHECK_SQL = """
WITH v AS (SELECT count(*) AS n FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code),
f AS (SELECT count(*) AS n FROM order_lines),
u AS (SELECT count(*) AS n FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.cust_code = o.cust_code))
SELECT 'no_fanout' AS "check", v.n = f.n AS passed, v.n::BIGINT AS observed, f.n::BIGINT AS expected,
       'join rows=' || v.n || ' fact rows=' || f.n || ' unmatched=' || u.n AS message
FROM v, f, u
"""


def order_no_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gate: joining order lines to the dimension keeps exactly their row count."""
    lines, dim = _load(spark, folder, "order_lines", "cust_dim")
    return gates.check_no_fanout(lines, dim, KEY, "amt")


RESENT_ORDER_LINES_SQL = """
WITH r AS (SELECT order_no, line_no, cust_code, order_date, qty, amt, count(*) AS c
           FROM order_lines GROUP BY ALL HAVING count(*) > 1)
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS repeated,
       sum(c - 1)::BIGINT AS extra_rows, coalesce(sum(amt * (c - 1)), 0)::BIGINT AS extra_amt
FROM r GROUP BY 1 ORDER BY month NULLS LAST
"""


def resent_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines sent more than once as exact copies, by order month, with the money they add."""
    (lines,) = _load(spark, folder, "order_lines")
    dated = lines.withColumn("month", month_start("order_date"))
    out = dg.exact_copies(dated, ["month"], "amt", columns=lines.columns + ["month"])
    return out.orderBy(F.col("month").asc_nulls_last())


# --- the nightly sales load ------------------------------------------------------

def load_sales_orders(stage: DataFrame, lines: DataFrame, dimension: str, fact: str) -> DataFrame:
    """Replace the customer dimension, stop if its keys repeat, and only then rebuild the order fact.

    ``dimension`` and ``fact`` are views that readers query. A step writes a new
    table beside its view and then points the view at it, so a failure at any
    moment leaves the former rows readable. Returns one row per step: ``seq, step,
    status, rows, amt`` with what readers find after the job; steps after a failed one are
    ``Skipped``.
    """
    spark = stage.sparkSession
    status = ["Failed", "Skipped", "Skipped"]
    customers = stage.select(*CUSTOMER_COLUMNS)
    if not customers.isEmpty():
        tables.publish_version(customers, dimension)
        status[:2] = ["Succeeded", "Succeeded"]
        written = spark.table(dimension)
        try:
            gates.assert_key_unique(written, KEY, dimension)
        except gates.RepeatedKeyFound as repeat:
            log.warning("%s keeps its former rows: %s", fact, repeat)
            status[1] = "Failed"
        else:
            tables.publish_version(order_view(lines, written), fact)
            status[2] = "Succeeded"
    customers_now = spark.table(dimension).count()
    orders = spark.table(fact).agg(F.count("*").alias("rows"), F.sum("amt").alias("amt")).first()
    return spark.createDataFrame(
        [
            (1, "load_dimension", status[0], customers_now, None),
            (2, "key_unique", status[1], customers_now, None),
            (3, "build_fact", status[2], orders["rows"], orders["amt"]),
        ],
        "seq int, step string, status string, rows bigint, amt bigint",
    )


EXACT_CUSTOMER_SPANS_SQL = """
WITH l AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m, cust_code FROM order_lines),
months AS (SELECT DISTINCT m FROM l)
SELECT a.m AS from_month, b.m AS to_month, count(DISTINCT cust_code)::DOUBLE AS customers
FROM months a JOIN months b ON a.m <= b.m JOIN l ON l.m BETWEEN a.m AND b.m GROUP BY ALL
"""


def active_customer_spans(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Estimated distinct ordering customers for every span of months, from one stored summary per month.

    The summaries go to ``customer_months`` of ``database``, or of a new
    scratch database; the estimates are read from there. The standard error is 0.4%.
    """
    stored = f"{database or scratch_database(spark, 'active_customer_spans')}.customer_months"
    lines = read_table(spark, folder, "order_lines")
    tables.rebuild_table(period_sketches(lines, month_start("order_date"), "cust_code"), stored)
    return span_estimates(spark.table(stored)).toDF("from_month", "to_month", "approx_customers")
