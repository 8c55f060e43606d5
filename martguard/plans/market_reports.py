"""Market reports over time and by maker: brand gaps, class shares, restated months, and the load with its repair.

The ``*_SQL`` constants state the results in plain SQL over the raw tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martguard.functions import div_round_half_away, parse_yyyymmdd
from martguard.operators import classify as cl
from martguard.operators import gates
from martguard.operators.joins import lookup_join
from martguard.plans.market import CLASS, CLASSIFIED_FACT_SQL, month_close_checks
from martguard.session import read_table
from martguard.sources import tables


def _zero_if_none(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast("bigint")


BRAND_GAP_SCAN_SQL = """
WITH m AS (SELECT DISTINCT product FROM product_master WHERE product IS NOT NULL),
r AS (SELECT *, split_part(product, ' ', 1) AS brand,
             product IS NOT NULL AND product NOT IN (SELECT product FROM m) AS missing FROM rx_sales_raw),
b AS (SELECT split_part(product, ' ', 1) AS brand, count(*) AS n FROM m GROUP BY 1)
SELECT r.datekey, r.brand, r.manufacturer, count(DISTINCT r.product)::BIGINT AS variants_sold,
       count(DISTINCT r.product) FILTER (WHERE r.missing)::BIGINT AS variants_missing,
       coalesce(any_value(b.n), 0)::BIGINT AS master_variants, coalesce(sum(r.filled_amt), 0)::BIGINT AS amt,
       coalesce(sum(r.filled_amt) FILTER (WHERE r.missing), 0)::BIGINT AS missing_amt
FROM r LEFT JOIN b ON r.brand = b.brand GROUP BY r.datekey, r.brand, r.manufacturer
ORDER BY missing_amt DESC, datekey NULLS LAST, r.brand NULLS LAST, manufacturer NULLS LAST
"""


def brand_gap_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, brand and maker: variants sold, variants the master lacks, and the money behind them.

    A product's brand is its text before the first blank, as missing products
    have no master brand. Rows without a product form groups with no variants.
    """
    brand = F.substring_index("product", " ", 1)
    sold = read_table(spark, folder, "rx_sales_raw").groupBy("datekey", "product", "manufacturer").agg(F.sum("filled_amt").alias("_a"))
    master = read_table(spark, folder, "product_master").where("product is not null").select("product").distinct()
    marked = lookup_join(sold, master.withColumn("_known", F.lit(True)), ["product"], "left")
    missing = F.col("product").isNotNull() & F.col("_known").isNull()
    groups = marked.groupBy("datekey", brand.alias("brand"), "manufacturer").agg(
        F.count("product").alias("variants_sold"),
        F.count_if(missing).alias("variants_missing"),
        _zero_if_none(F.sum("_a")).alias("amt"),
        _zero_if_none(F.sum(F.when(missing, F.col("_a")))).alias("missing_amt"),
    )
    mastered = master.groupBy(brand.alias("brand")).agg(F.count("*").alias("_n"))
    out = groups.join(mastered, ["brand"], "left").select(
        "datekey", "brand", "manufacturer", "variants_sold", "variants_missing",
        _zero_if_none(F.col("_n")).alias("master_variants"), "amt", "missing_amt",
    )
    return out.orderBy(F.desc("missing_amt"), *(F.col(c).asc_nulls_last() for c in ("datekey", "brand", "manufacturer")))


CLASS_SHARE_BY_MANUFACTURER_SQL = f"""
WITH g AS (SELECT datekey, item_class_group, manufacturer, coalesce(sum(filled_amt), 0)::BIGINT AS amt,
                  CASE WHEN regexp_full_match(datekey, '[0-9]{{6}}01') THEN try_strptime(datekey, '%Y%m%d')::DATE END AS d
           FROM ({CLASSIFIED_FACT_SQL}) f GROUP BY ALL),
t AS (SELECT datekey, item_class_group, sum(amt) AS total FROM g GROUP BY ALL),
s AS (SELECT g.*, CASE WHEN total = 0 THEN 0.0::DOUBLE ELSE amt::DOUBLE / total::DOUBLE END AS share,
             rank() OVER (PARTITION BY g.datekey, g.item_class_group ORDER BY amt DESC)::BIGINT AS position
      FROM g JOIN t ON g.datekey IS NOT DISTINCT FROM t.datekey
                   AND g.item_class_group IS NOT DISTINCT FROM t.item_class_group)
SELECT s.datekey, s.item_class_group, s.manufacturer, s.amt, s.share, s.position, p.share AS prev_share
FROM s LEFT JOIN s p ON p.d + INTERVAL 1 MONTH = s.d AND p.item_class_group IS NOT DISTINCT FROM s.item_class_group
                    AND p.manufacturer IS NOT DISTINCT FROM s.manufacturer
"""


def class_share_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Each maker's share of its market class by month, its place in it, and its share the month before.

    Makers stand as the vendor spells them. The share before is NULL where the
    maker sold nothing then, or the month key is not the first day of a month.
    """
    raw, master, mapping = (read_table(spark, folder, t) for t in ("rx_sales_raw", "product_master", "atc_class_map"))
    groups = cl.classified_groups(raw, master, mapping, ["datekey", "manufacturer"])
    amounts = groups.groupBy("datekey", CLASS, "manufacturer").agg(_zero_if_none(F.sum("_a")).alias("amt"))
    market = Window.partitionBy("datekey", CLASS)
    total = F.sum("amt").over(market)
    shares = amounts.select(
        "*",
        F.when(total == 0, 0.0).otherwise(F.col("amt") / F.nullif(total, F.lit(0))).alias("share"),
        F.rank().over(market.orderBy(F.desc("amt"))).cast("bigint").alias("position"),
        F.when(F.col("datekey").endswith("01"), parse_yyyymmdd("datekey")).alias("_month"),
    )
    # A maker's months follow each other in one window, so the shares are not joined to themselves.
    months = Window.partitionBy(CLASS, "manufacturer").orderBy("_month")
    follows = F.lag("_month").over(months) == F.add_months("_month", -1)
    return shares.withColumn("prev_share", F.when(follows, F.lag("share").over(months))).drop("_month")


MARKET_MONTH_RESTATEMENT_SQL = """
WITH g AS (SELECT datekey, date_trunc('month', loaded_at)::DATE AS load_month, count(*)::BIGINT AS rows_added,
                  coalesce(sum(filled_amt), 0)::BIGINT AS amt_added FROM rx_sales_raw GROUP BY ALL),
c AS (SELECT *, sum(amt_added) OVER (PARTITION BY datekey ORDER BY load_month NULLS LAST)::BIGINT AS amt_to_date,
             first_value(amt_added) OVER (PARTITION BY datekey ORDER BY load_month NULLS LAST) AS first_amt FROM g)
SELECT datekey, load_month, rows_added, amt_added, amt_to_date,
       CASE WHEN first_amt = 0 THEN 0.0::DOUBLE ELSE amt_to_date::DOUBLE / first_amt::DOUBLE END AS restated
FROM c ORDER BY datekey NULLS LAST, load_month NULLS LAST
"""


def market_month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's total moved after its first delivery, by the month in which revisions arrived."""
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    added = read_table(spark, folder, "rx_sales_raw").groupBy("datekey", load_month).agg(
        F.count("*").alias("rows_added"), _zero_if_none(F.sum("filled_amt")).alias("amt_added")
    )
    arrival = Window.partitionBy("datekey").orderBy(F.col("load_month").asc_nulls_last())
    first = F.first("amt_added").over(arrival)
    out = added.withColumn("amt_to_date", F.sum("amt_added").over(arrival)).withColumn(
        "restated", F.when(first == 0, 0.0).otherwise(F.col("amt_to_date") / F.nullif(first, F.lit(0)))
    )
    return out.orderBy(F.col("datekey").asc_nulls_last(), F.col("load_month").asc_nulls_last())


# --- the monthly load with its repair ---------------------------------------------

def load_market_month(raw: DataFrame, master: DataFrame, mapping: DataFrame, database: str, run: int) -> bool:
    """One market load into the lasting tables of ``database``; returns whether the report was released.

    Replaces ``fct_market_sales``, appends the checks of every month of the
    fact as written to ``load_history``, and replaces ``class_month_sales`` only if
    no month has products without a master row. A delivery without rows changes
    no table and is not released.
    """
    spark = raw.sparkSession
    fact = f"{database}.fct_market_sales"
    if raw.isEmpty():
        return False
    tables.rebuild_table(cl.classify_fact(raw, master, mapping), fact, ["datekey"])
    months = month_close_checks(spark.table(fact), master)
    failed = F.count_if(F.col("orphan_products") > 0).over(Window.partitionBy())
    # One row a month, so a window over all of them stays small.
    months.select(
        F.lit(run).alias("run"), "datekey", "orphan_products", "unclassified_amt",
        _zero_if_none(F.col("total_amt")).alias("total_amt"), (failed == 0).alias("released"),
    ).write.mode("append").saveAsTable(f"{database}.load_history")
    checks = spark.table(f"{database}.load_history").where(F.col("run") == run)
    if not gates.release_downstream(checks, f"{database}.refresh_control", str(run), passed="released"):
        return False
    refresh_class_report(spark, database, run)
    return True


def refresh_class_report(spark: SparkSession, database: str, run: int) -> None:
    """Replace the report ``class_month_sales`` from the fact; raises unless the load ``run`` was released."""
    gates.require_released(spark, f"{database}.refresh_control", str(run))
    fact = spark.table(f"{database}.fct_market_sales")
    report = fact.groupBy("datekey", CLASS).agg(F.count("*").alias("rows"), F.sum("filled_amt").alias("amt"))
    tables.rebuild_table(
        report.withColumn("amt_m", div_round_half_away("amt", F.lit(1_000_000), 0)), f"{database}.class_month_sales"
    )


def next_run(spark: SparkSession, history: str) -> int:
    """The first run number that the table ``history`` has no rows of; 1 before the first load."""
    if not spark.catalog.tableExists(history):
        return 1
    return (spark.table(history).agg(F.max("run")).first()[0] or 0) + 1


def load_and_repair_market(
    raw: DataFrame, master: DataFrame, mapping: DataFrame, additions: DataFrame, database: str
) -> DataFrame:
    """Load the market, patch the master with ``additions``, and load again into the same tables.

    Returns the check history of both runs: ``run, datekey, orphan_products,
    unclassified_amt, total_amt, released``. Runs are numbered on from those
    that ``database`` has seen.
    """
    spark, history = raw.sparkSession, f"{database}.load_history"
    first = next_run(spark, history)
    load_market_month(raw, master, mapping, database, first)
    patched = f"{database}.product_master"
    tables.rebuild_table(cl.patch_master(master, additions, ["product"]), patched)
    load_market_month(raw, spark.table(patched), mapping, database, first + 1)
    return spark.table(history).where(F.col("run") >= first).orderBy("run", F.col("datekey").asc_nulls_last())
