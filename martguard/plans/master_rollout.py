"""From uploaded master workbooks to the market report: a new master goes live only with its fact and report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.functions import div_round_half_away
from martguard.operators import classify as cl
from martguard.plans.market import CLASS, MASTER_COLUMNS, month_close_checks
from martguard.plans.uploads import LOAD_DATE, product_master_consolidate
from martguard.session import read_table, scratch_database
from martguard.sources import releases

log = logging.getLogger(__name__)

#: What readers query, always of one release.
PUBLISHED = ["product_master", "fct_market_sales", "class_month_sales"]


def stage_market(raw: DataFrame, master: DataFrame, mapping: DataFrame, database: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Write ``master``, the fact classified with it and the class report as one version; returns master and fact."""
    own = releases.stage(master.select(*MASTER_COLUMNS), database, "product_master", version)
    fact = releases.stage(cl.classify_fact(raw, own, mapping), database, "fct_market_sales", version)
    report = fact.groupBy("datekey", CLASS).agg(F.count("*").alias("rows"), F.sum("filled_amt").alias("amt"))
    report = report.withColumn("amt_m", div_round_half_away("amt", F.lit(1_000_000), 0))
    releases.stage(report, database, "class_month_sales", version)
    return own, fact


def roll_out_master(candidate: DataFrame, raw: DataFrame, mapping: DataFrame, database: str) -> DataFrame:
    """Reclassify all sales with ``candidate`` and release it if no more money than before is left without a class.

    An empty candidate is never released. Otherwise master, fact and report
    of ``database`` change together or not at all. Returns one row per month key:
    ``datekey, orphan_products, unclassified_before, unclassified_after, released``.
    """
    spark, version = raw.sparkSession, releases.new_version()
    before = spark.table(f"{database}.fct_market_sales").where(F.col(CLASS).isNull()).groupBy("datekey")
    before = before.agg(F.sum("filled_amt").alias("unclassified_before"))
    master, fact = stage_market(raw, candidate, mapping, database, version)
    after = month_close_checks(fact, master).select("datekey", "orphan_products", F.col("unclassified_amt").alias("unclassified_after"))
    both = after.join(before.withColumnRenamed("datekey", "_key"), F.col("datekey").eqNullSafe(F.col("_key")), "left")
    months = releases.stage(
        both.select("datekey", "orphan_products", F.coalesce("unclassified_before", F.lit(0)).alias("unclassified_before"), "unclassified_after"),
        database, "rollout_months", version,
    )
    worse = months.agg(F.sum(F.col("unclassified_after") - F.col("unclassified_before"))).first()[0] or 0
    released = worse <= 0 and not master.isEmpty()
    if released:
        releases.release(spark, database, PUBLISHED, version)
    else:
        log.warning("new master refused: %d more is unclassified; readers keep the version before", worse)
    return months.withColumn("released", F.lit(released))


def market_master_rollout(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Merge the uploaded workbooks into a new master, reclassify all sales, and release both if nothing gets worse.

    Without a release yet, ``database`` (or a new scratch database) starts with the staged ``product_master``.
    Rejected workbooks go to a quarantine table with their reason.
    """
    db = database or scratch_database(spark, "market_master_rollout")
    raw, master, mapping = (read_table(spark, folder, t) for t in ("rx_sales_raw", "product_master", "atc_class_map"))
    if not releases.has_release(spark, db):
        first = releases.new_version()
        stage_market(raw, master, mapping, db, first)
        releases.release(spark, db, PUBLISHED, first)
    merged = product_master_consolidate(spark, folder, scratch_database(spark, "uploaded_master"))
    details = (F.col(c).alias(c.lower()) for c in ("Product", "Brand", "Manufacturer", "ATC", "Ingredient"))
    return roll_out_master(merged.select(*details, F.lit(LOAD_DATE).alias("create_date"), "source_file"), raw, mapping, db)
