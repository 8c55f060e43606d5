"""Market-sales jobs: classify raw prescription statistics, find gaps, repair, close a month.

Each job takes the session and the folder holding ``rx_sales_raw``,
``product_master`` and ``atc_class_map`` (plus the customer tables for the
warehouse gates) and returns a DataFrame. Measures are computed from the raw
rows reduced per (group, product) before they meet the lookups
(:func:`martguard.operators.classify.classified_groups`); only the jobs whose
output is the fact itself classify row by row.

The ``*_SQL`` constants state the results in plain SQL over the raw tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.functions import collapse_blanks, company_key, div_round_half_away, parse_yyyymmdd, ratio_or_zero
from martguard.operators import classify as cl
from martguard.operators import gates
from martguard.operators.conform import audit_conversions, cast_with_audit, conform_schema, profile_cell_types
from martguard.operators.diagnose import duplicate_kinds, exact_copies, trace_layers
from martguard.operators.joins import lookup_join
from martguard.session import read_table, scratch_database
from martguard.sources import tables

log = logging.getLogger(__name__)

PRODUCT = ["product"]
CLASS = "item_class_group"
RAW_COLUMNS = [
    "datekey", "product", "manufacturer", "region", "filled_qty", "filled_amt", "source_file", "loaded_at",
]
MASTER_COLUMNS = ["product", "brand", "manufacturer", "atc", "ingredient", "create_date", "source_file"]

# Parameters of the monthly brand check and slice.
CHECK_MONTH = "20251201"
BRAND_PATTERN = "Cenovoka"
MAKER_PATTERN = "제약"

CLASSIFIED_FACT_SQL = """
SELECT r.datekey, r.product, m.brand, r.manufacturer, m.atc, m.ingredient, c.item_class_group, r.filled_amt
FROM rx_sales_raw r
LEFT JOIN product_master m ON r.product = m.product
LEFT JOIN atc_class_map c ON m.atc = c.atc
"""


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "rx_sales_raw"),
        read_table(spark, folder, "product_master"),
        read_table(spark, folder, "atc_class_map"),
    )


# --- the classified fact ------------------------------------------------------

MARKET_FACT_BUILD_SQL = CLASSIFIED_FACT_SQL


def market_fact_build(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Classify every raw row and rebuild the market fact in full, partitioned by datekey.

    The fact of ``database`` is replaced; without one the result goes to a new scratch database.
    """
    raw, master, mapping = _inputs(spark, folder)
    db = database or scratch_database(spark, "market_fact_build")
    return build_market_fact(raw, master, mapping, f"{db}.fct_market_sales")


MARKET_FACT_INNER_BUILD_SQL = """
SELECT r.datekey, r.product, m.brand, r.manufacturer, m.atc, m.ingredient, c.item_class_group, r.filled_amt
FROM rx_sales_raw r
JOIN product_master m ON r.product = m.product
JOIN atc_class_map c ON m.atc = c.atc
"""


def market_fact_inner_build(spark: SparkSession, folder: str) -> DataFrame:
    """The variant that drops rows failing a lookup, so lost money lowers the total."""
    raw, master, mapping = _inputs(spark, folder)
    return cl.classify_fact(raw, master, mapping, how="inner")


def build_market_fact(raw: DataFrame, master: DataFrame, mapping: DataFrame, target: str) -> DataFrame:
    """Classify every raw row and write the fact to ``target``, partitioned by datekey."""
    tables.rebuild_table(cl.classify_fact(raw, master, mapping), target, ["datekey"])
    return raw.sparkSession.table(target).select(*cl.FACT_COLUMNS)


def rebuild_fact_month(raw: DataFrame, master: DataFrame, mapping: DataFrame, target: str, month: str) -> DataFrame:
    """Rewrite one month's partition of the classified fact ``target`` from current inputs.

    Only ``datekey = month`` is overwritten; the raw scan reads only that
    month, and other partitions, NULL and malformed keys included, keep their
    contents. Returns the partition as written.
    """
    rows = raw.where(F.col("datekey") == F.lit(month))
    tables.rebuild_partition(cl.classify_fact(rows, master, mapping), target, "datekey", month)
    spark = raw.sparkSession
    return spark.table(target).where(F.col("datekey") == F.lit(month)).select(*cl.FACT_COLUMNS)


# --- orphans -------------------------------------------------------------------

ORPHAN_PRODUCTS_SQL = """
SELECT product, manufacturer, sum(filled_amt)::BIGINT AS amt FROM rx_sales_raw r
WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product)
GROUP BY product, manufacturer ORDER BY amt DESC NULLS LAST, product, manufacturer NULLS LAST
"""


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sold products missing from the master, by product and vendor spelling, largest first."""
    raw, master, _ = _inputs(spark, folder)
    out = cl.find_orphans(raw, master, PRODUCT, ["product", "manufacturer"]).select("product", "manufacturer", "amt")
    return out.orderBy(F.desc_nulls_last("amt"), "product", F.col("manufacturer").asc_nulls_last())


ORPHAN_PRODUCTS_BY_MONTH_SQL = """
SELECT datekey, product, count(*)::BIGINT AS rows, sum(filled_amt)::BIGINT AS amt FROM rx_sales_raw r
WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product)
GROUP BY datekey, product ORDER BY datekey NULLS LAST, amt DESC NULLS LAST, product
"""


def orphan_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan products per month, largest amount first within each month."""
    raw, master, _ = _inputs(spark, folder)
    out = cl.find_orphans(raw, master, PRODUCT, ["datekey", "product"]).select("datekey", "product", "rows", "amt")
    return out.orderBy(F.col("datekey").asc_nulls_last(), F.desc_nulls_last("amt"), "product")


ORPHAN_ATC_CODES_SQL = """
SELECT m.atc, count(DISTINCT r.product)::BIGINT AS products, sum(r.filled_amt)::BIGINT AS amt
FROM rx_sales_raw r JOIN product_master m ON r.product = m.product
WHERE NOT EXISTS (SELECT 1 FROM atc_class_map c WHERE c.atc = m.atc)
GROUP BY m.atc ORDER BY amt DESC NULLS LAST, m.atc NULLS LAST
"""


def orphan_atc_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Class codes of sold, mastered products that have no market class, with their money."""
    raw, master, mapping = _inputs(spark, folder)
    return cl.orphan_codes(raw, master, mapping)


UNCLASSIFIED_PRODUCTS_SQL = f"""
SELECT f.product,
       CASE WHEN EXISTS (SELECT 1 FROM product_master m WHERE m.product = f.product) THEN 'no_class' ELSE 'no_master' END AS reason,
       count(*)::BIGINT AS rows, sum(f.filled_amt)::BIGINT AS amt
FROM ({CLASSIFIED_FACT_SQL}) f WHERE f.item_class_group IS NULL
GROUP BY f.product ORDER BY amt DESC NULLS LAST, f.product
"""


def unclassified_products(spark: SparkSession, folder: str) -> DataFrame:
    """Unclassified money by product, with the hop to repair: no_master or no_class."""
    raw, master, mapping = _inputs(spark, folder)
    groups = cl.classified_groups(raw, master, mapping, [])
    out = groups.where(F.col(CLASS).isNull()).groupBy("product").agg(
        F.when(F.max("_in_master"), F.lit("no_class")).otherwise(F.lit("no_master")).alias("reason"),
        F.sum("_n").alias("rows"),
        F.sum("_a").alias("amt"),
    )
    return out.orderBy(F.desc_nulls_last("amt"), "product")


SALES_NO_ORPHANS_CHECK_SQL = """
SELECT 'no_orphans' AS "check", count(*) = 0 AS passed, count(*)::BIGINT AS observed, 0::BIGINT AS expected,
       count(*) || ' keys missing from the master' AS message
FROM (SELECT DISTINCT product FROM rx_sales_raw r WHERE product IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product))
"""


def sales_no_orphans_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gate: every product sold is present in the product master."""
    raw, master, _ = _inputs(spark, folder)
    return gates.check_no_orphans(raw, master, PRODUCT)


# --- summaries -------------------------------------------------------------------

BRAND_MONTH_SUMMARY_SQL = f"""
SELECT product, brand, manufacturer, atc, item_class_group,
       round(sum(filled_amt)::DOUBLE / 1000000, 0) AS amt_m
FROM ({CLASSIFIED_FACT_SQL}) f
WHERE datekey = '{CHECK_MONTH}' AND contains(product, '{BRAND_PATTERN}') AND contains(manufacturer, '{MAKER_PATTERN}')
GROUP BY ALL
ORDER BY amt_m DESC NULLS LAST, product NULLS LAST, brand NULLS LAST, manufacturer NULLS LAST,
         atc NULLS LAST, item_class_group NULLS LAST
"""


def brand_month_summary(
    spark: SparkSession, folder: str, month: str = CHECK_MONTH, brand: str = BRAND_PATTERN, maker: str = MAKER_PATTERN
) -> DataFrame:
    """One brand's classified sales in one month, by product, maker, code and class, in millions."""
    raw, master, mapping = _inputs(spark, folder)
    rows = cl.filter_slice(raw, equals={"datekey": month}, contains={"product": brand, "manufacturer": maker})
    groups = cl.classified_groups(rows, master, mapping, ["manufacturer"], master_columns=("brand", "atc"))
    return cl.sales_summary(groups, ["product", "brand", "manufacturer", "atc", CLASS])


UNCLASSIFIED_SHARE_SQL = f"""
SELECT coalesce(sum(filled_amt) FILTER (WHERE item_class_group IS NULL), 0)::BIGINT AS unclassified_amt,
       sum(filled_amt)::BIGINT AS total_amt,
       CASE WHEN coalesce(sum(filled_amt), 0) = 0 THEN 0.0
            ELSE round(coalesce(sum(filled_amt) FILTER (WHERE item_class_group IS NULL), 0)::DOUBLE
                       / sum(filled_amt)::DOUBLE, 4) END AS ratio
FROM ({CLASSIFIED_FACT_SQL}) f
"""


def unclassified_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of market money (not rows) with no market class after classification."""
    raw, master, mapping = _inputs(spark, folder)
    return cl.unclassified_share(cl.classified_groups(raw, master, mapping, []))


UNCLASSIFIED_SHARE_BY_MONTH_SQL = f"""
SELECT datekey, coalesce(sum(filled_amt) FILTER (WHERE item_class_group IS NULL), 0)::BIGINT AS unclassified_amt,
       sum(filled_amt)::BIGINT AS total_amt,
       CASE WHEN coalesce(sum(filled_amt), 0) = 0 THEN 0.0
            ELSE round(coalesce(sum(filled_amt) FILTER (WHERE item_class_group IS NULL), 0)::DOUBLE
                       / sum(filled_amt)::DOUBLE, 4) END AS ratio
FROM ({CLASSIFIED_FACT_SQL}) f GROUP BY datekey ORDER BY datekey NULLS LAST
"""


def unclassified_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unclassified share of market money for each month key as stored."""
    raw, master, mapping = _inputs(spark, folder)
    return cl.unclassified_share_by_period(cl.classified_groups(raw, master, mapping, ["datekey"]))


CLASS_MONTH_SALES_SQL = f"""
SELECT datekey, item_class_group, count(*)::BIGINT AS rows, sum(filled_amt)::BIGINT AS amt,
       round(sum(filled_amt)::DOUBLE / 1000000, 0) AS amt_m
FROM ({CLASSIFIED_FACT_SQL}) f GROUP BY ALL
ORDER BY datekey NULLS LAST, amt DESC NULLS LAST
"""


def class_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Market sales by month and market class, unclassified money kept as its own class."""
    raw, master, mapping = _inputs(spark, folder)
    groups = cl.classified_groups(raw, master, mapping, ["datekey"])
    out = groups.groupBy("datekey", CLASS).agg(F.sum("_n").alias("rows"), F.sum("_a").alias("amt"))
    out = out.withColumn("amt_m", div_round_half_away("amt", F.lit(1_000_000), 0))
    return out.orderBy(F.col("datekey").asc_nulls_last(), F.desc_nulls_last("amt"), F.col(CLASS).asc_nulls_last())


MANUFACTURER_MONTH_SALES_SQL = """
SELECT datekey, manufacturer, count(*)::BIGINT AS rows, count(DISTINCT product)::BIGINT AS products,
       sum(filled_amt)::BIGINT AS amt
FROM rx_sales_raw GROUP BY ALL ORDER BY datekey NULLS LAST, amt DESC NULLS LAST
"""


def manufacturer_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month and vendor spelling of the manufacturer, exposing split totals."""
    raw = read_table(spark, folder, "rx_sales_raw")
    out = raw.groupBy("datekey", "manufacturer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product").alias("products"),
        F.sum("filled_amt").alias("amt"),
    )
    return out.orderBy(F.col("datekey").asc_nulls_last(), F.desc_nulls_last("amt"), F.col("manufacturer").asc_nulls_last())


CLASSIFICATION_FANOUT_SQL = """
WITH pm AS (SELECT r.product, r.filled_amt, m.atc FROM rx_sales_raw r JOIN product_master m ON r.product = m.product),
p AS (
  SELECT 'product' AS hop, (SELECT count(*) FROM rx_sales_raw) AS fact_rows,
         (SELECT count(*) FROM pm) AS view_rows,
         (SELECT count(*) FROM rx_sales_raw r WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product)) AS unmatched_rows,
         (SELECT coalesce(sum(filled_amt), 0) FROM rx_sales_raw) AS fact_amt,
         (SELECT coalesce(sum(filled_amt), 0) FROM pm) AS view_amt
  UNION ALL
  SELECT 'atc', (SELECT count(*) FROM pm),
         (SELECT count(*) FROM pm JOIN atc_class_map c ON pm.atc = c.atc),
         (SELECT count(*) FROM pm WHERE NOT EXISTS (SELECT 1 FROM atc_class_map c WHERE c.atc = pm.atc)),
         (SELECT coalesce(sum(filled_amt), 0) FROM pm),
         (SELECT coalesce(sum(pm.filled_amt), 0) FROM pm JOIN atc_class_map c ON pm.atc = c.atc))
SELECT hop, fact_rows::BIGINT AS fact_rows, view_rows::BIGINT AS view_rows, unmatched_rows::BIGINT AS unmatched_rows,
       fact_amt::BIGINT AS fact_amt, view_amt::BIGINT AS view_amt,
       CASE WHEN fact_rows = 0 THEN 0.0 ELSE round(view_rows / fact_rows, 3) END AS fanout,
       CASE WHEN fact_amt = 0 THEN 0.0 ELSE round(view_amt::DOUBLE / fact_amt::DOUBLE, 3) END AS amt_ratio
FROM p
"""


def classification_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money dropped or multiplied by each lookup hop of the classification."""
    raw, master, mapping = _inputs(spark, folder)
    return cl.classification_fanout(raw, master, mapping)


# --- slices and master lookups -----------------------------------------------------

MARKET_LAYER_TRACE_SQL = """
WITH c AS (SELECT m.product FROM product_master m LEFT JOIN atc_class_map a ON m.atc = a.atc),
d AS (SELECT datekey, product, region, source_file FROM rx_sales_raw),
p AS (
  SELECT 1 AS position, 'rx_sales_raw' AS layer, count(*) AS total_cnt,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM d)
          WHERE datekey IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL AND source_file IS NOT NULL) AS distinct_cnt,
         count(*) FILTER (WHERE datekey IS NULL OR product IS NULL OR region IS NULL OR source_file IS NULL) AS null_key_cnt
  FROM d
  UNION ALL SELECT 2, 'product_master', count(*), count(DISTINCT product), count(*) FILTER (WHERE product IS NULL)
  FROM product_master
  UNION ALL SELECT 3, 'atc_class_map', count(*), count(DISTINCT atc), count(*) FILTER (WHERE atc IS NULL) FROM atc_class_map
  UNION ALL SELECT 4, 'classified_master', count(*), count(DISTINCT product), count(*) FILTER (WHERE product IS NULL) FROM c),
k AS (SELECT *, distinct_cnt = total_cnt - null_key_cnt AS ok FROM p)
SELECT position::INT AS position, layer, total_cnt::BIGINT AS total_cnt, distinct_cnt::BIGINT AS distinct_cnt,
       null_key_cnt::BIGINT AS null_key_cnt, ok, coalesce(position = (SELECT min(position) FROM k WHERE NOT ok), false) AS first_bad
FROM k ORDER BY position
"""


def market_layer_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every layer behind the market fact, from deliveries to the classified master; mark the first that repeats keys.

    A repeated delivery counts money twice by itself; a key repeated in a
    later layer multiplies the sales that are joined to it.
    """
    raw, master, mapping = _inputs(spark, folder)
    classified = lookup_join(master.select("product", "atc"), mapping, ["atc"], "left")
    return trace_layers(
        [
            ("rx_sales_raw", raw, ["datekey", "product", "region", "source_file"]),
            ("product_master", master, PRODUCT),
            ("atc_class_map", mapping, ["atc"]),
            ("classified_master", classified, PRODUCT),
        ]
    )


SALES_MONTH_SLICE_SQL = f"""
SELECT * FROM rx_sales_raw
WHERE datekey = '{CHECK_MONTH}' AND contains(lower(product), 'cenovoka') AND starts_with(lower(manufacturer), 'vopiko')
"""


def sales_month_slice(
    spark: SparkSession, folder: str, month: str = CHECK_MONTH, brand: str = "cenovoka", maker: str = "vopiko"
) -> DataFrame:
    """One month of raw rows for a brand and maker, patterns matched ignoring case."""
    raw = read_table(spark, folder, "rx_sales_raw")
    return cl.filter_slice(
        raw,
        equals={"datekey": month},
        contains={"product": brand},
        startswith={"manufacturer": maker},
        ignore_case=True,
    ).select(*RAW_COLUMNS)


MASTER_BRAND_LOOKUP_SQL = f"""
SELECT * FROM product_master WHERE contains(product, '{BRAND_PATTERN}')
ORDER BY product, create_date NULLS LAST, brand NULLS LAST, manufacturer NULLS LAST, atc NULLS LAST,
         ingredient NULLS LAST, source_file NULLS LAST
"""


def master_brand_lookup(spark: SparkSession, folder: str, brand: str = BRAND_PATTERN) -> DataFrame:
    """The master rows of one brand in name order, so a missing variant stands out."""
    master = read_table(spark, folder, "product_master")
    order = ["product", "create_date", "brand", "manufacturer", "atc", "ingredient", "source_file"]
    return cl.lookup_master(master, "product", brand, order).select(*MASTER_COLUMNS)


MASTER_DUPLICATE_KINDS_SQL = """
SELECT product, count(*)::BIGINT AS cnt,
       count(DISTINCT (product, brand, manufacturer, atc, ingredient, create_date, source_file))::BIGINT AS versions,
       count(DISTINCT atc)::BIGINT AS atc_values,
       CASE WHEN count(DISTINCT (product, brand, manufacturer, atc, ingredient, create_date, source_file)) = 1
            THEN 'replica' ELSE 'conflict' END AS kind
FROM product_master WHERE product IS NOT NULL GROUP BY product HAVING count(*) > 1
"""


def master_duplicate_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Products listed more than once: identical reloads or conflicting versions."""
    master = read_table(spark, folder, "product_master").select(*MASTER_COLUMNS)
    kinds = duplicate_kinds(master, PRODUCT)
    codes = master.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count_distinct("atc").alias("atc_values")
    )
    return kinds.join(codes, PRODUCT, "inner").select("product", "cnt", "versions", "atc_values", "kind")


# --- conforming and audits ----------------------------------------------------------

SALES_TEXT_CONFORM_SQL = """
SELECT datekey, product, manufacturer, filled_amt::VARCHAR AS filled_amt, region FROM rx_sales_raw
"""


def sales_text_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows under the declared all-text schema: declared columns, then extras."""
    raw = read_table(spark, folder, "rx_sales_raw")
    return conform_schema(raw, ["datekey", "product", "manufacturer", "filled_amt"], extra=["region"])


DATEKEY_CAST_AUDIT_SQL = """
SELECT 'datekey' AS "column", count(datekey)::BIGINT AS non_null,
       count(*) FILTER (WHERE datekey IS NOT NULL AND (NOT regexp_full_match(datekey, '[0-9]{8}')
                        OR try_strptime(datekey, '%Y%m%d') IS NULL))::BIGINT AS failed
FROM rx_sales_raw
"""


def datekey_cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the text month key to a date, write the typed rows, and count failures.

    The typed rows (``datekey_date`` NULL where conversion failed) are written
    to a table; the audit row is computed from the table as written.
    """
    raw = read_table(spark, folder, "rx_sales_raw")
    typed, _ = cast_with_audit(raw, {"datekey": ("datekey_date", parse_yyyymmdd)})
    db = scratch_database(spark, "datekey_cast_audit")
    target = f"{db}.rx_sales_typed"
    typed.write.format("parquet").saveAsTable(target)
    return audit_conversions(spark.table(target), {"datekey": "datekey_date"})


PRODUCT_MASTER_CELL_PROFILE_SQL = """
WITH t AS (
  SELECT 1 AS o, 'product' AS col, product AS v FROM product_master
  UNION ALL SELECT 2, 'brand', brand FROM product_master
  UNION ALL SELECT 3, 'manufacturer', manufacturer FROM product_master
  UNION ALL SELECT 4, 'atc', atc FROM product_master
  UNION ALL SELECT 5, 'ingredient', ingredient FROM product_master),
s AS (SELECT o, col, regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS v FROM t),
k AS (SELECT o, col, CASE WHEN v IS NULL OR v = '' THEN 'b'
                          WHEN regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'n'
                          ELSE 't' END AS kind FROM s)
SELECT col AS "column", count(*) FILTER (WHERE kind = 'b')::BIGINT AS blank_cnt,
       count(*) FILTER (WHERE kind = 'n')::BIGINT AS numeric_cnt,
       count(*) FILTER (WHERE kind = 't')::BIGINT AS text_cnt,
       count(*) FILTER (WHERE kind = 'n') > 0 AND count(*) FILTER (WHERE kind = 't') > 0 AS mixed
FROM k GROUP BY o, col ORDER BY o
"""


def product_master_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Master columns mixing numbers, text and blanks, the cause of failed type inference."""
    master = read_table(spark, folder, "product_master")
    return profile_cell_types(master, ["product", "brand", "manufacturer", "atc", "ingredient"])


# --- patching and reconciliation ------------------------------------------------------


def patch_product_master(master: DataFrame, additions: DataFrame, target: str) -> DataFrame:
    """Add the ``additions`` whose product is absent from the master and write the result.

    Additions repeating a product are rejected, and products already present
    are left alone, so applying the same additions again changes nothing.
    Returns ``target`` as written.
    """
    cl.patch_master(master.select(*MASTER_COLUMNS), additions.select(*MASTER_COLUMNS), PRODUCT).write.format(
        "parquet"
    ).saveAsTable(target)
    return master.sparkSession.table(target)


def reconcile_master_patch(
    raw: DataFrame, master: DataFrame, mapping: DataFrame, additions: DataFrame, database: str
) -> DataFrame:
    """Money by market class before and after patching the master and rebuilding the fact.

    The patched master is written to ``database``, the classified fact is
    rebuilt from it there, and the after totals are read from the rebuilt
    table; the before totals come from the unpatched classification, reduced
    per product. Moved money shows as opposite deltas that sum to zero; lost
    or multiplied money does not.
    """
    spark = raw.sparkSession
    patched = patch_product_master(master, additions, f"{database}.product_master")
    fact = f"{database}.fct_market_sales"
    tables.rebuild_table(cl.classify_fact(raw, patched, mapping), fact, ["datekey"])
    before = cl.classified_groups(raw, master, mapping, [])
    after = spark.table(fact).groupBy(CLASS).agg(F.sum("filled_amt").alias("_a"))
    out = cl.reconcile_totals(before, after, [CLASS])
    return out.orderBy("delta", F.col(CLASS).asc_nulls_last())


# --- monthly close and warehouse gates -------------------------------------------------

MARKET_MONTHLY_CLOSE_SQL = f"""
WITH f AS (SELECT r.datekey, r.product, r.filled_amt, m.product AS mp, c.item_class_group
           FROM rx_sales_raw r LEFT JOIN product_master m ON r.product = m.product
           LEFT JOIN atc_class_map c ON m.atc = c.atc),
o AS (SELECT datekey, count(DISTINCT product) AS n, coalesce(sum(filled_amt), 0) AS a FROM rx_sales_raw r
      WHERE product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product) GROUP BY datekey),
t AS (SELECT datekey, coalesce(sum(filled_amt) FILTER (WHERE item_class_group IS NULL), 0) AS u,
             sum(filled_amt) AS total FROM f GROUP BY datekey)
SELECT t.datekey, coalesce(o.n, 0)::BIGINT AS orphan_products, coalesce(o.a, 0)::BIGINT AS orphan_amt,
       t.u::BIGINT AS unclassified_amt, t.total::BIGINT AS total_amt,
       CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0 ELSE round(t.u::DOUBLE / t.total::DOUBLE, 4) END AS ratio,
       coalesce(o.n, 0) = 0 AS passed
FROM t LEFT JOIN o ON t.datekey IS NOT DISTINCT FROM o.datekey
ORDER BY t.datekey NULLS LAST
"""


def month_close_checks(fact: DataFrame, master: DataFrame) -> DataFrame:
    """Per month key of a written fact: orphan products and money, unclassified money, total, ratio, passed."""
    amounts = fact.groupBy("datekey", "product", CLASS).agg(F.sum("filled_amt").alias("_a"))
    known = master.where(F.col("product").isNotNull()).select("product").distinct().withColumn("_known", F.lit(True))
    groups = amounts.join(known, ["product"], "left")
    orphan = F.col("_known").isNull() & F.col("product").isNotNull()
    # An orphan has no class, so it is one group row per month:
    # counting those rows equals a distinct count, without its extra shuffle.
    out = groups.groupBy("datekey").agg(
        F.count_if(orphan).alias("orphan_products"),
        F.coalesce(F.sum(F.when(orphan, F.col("_a"))), F.lit(0)).cast("bigint").alias("orphan_amt"),
        F.coalesce(F.sum(F.when(F.col(CLASS).isNull(), F.col("_a"))), F.lit(0)).cast("bigint").alias("unclassified_amt"),
        F.sum("_a").alias("total_amt"),
    )
    return out.select(
        "*",
        ratio_or_zero("unclassified_amt", "total_amt", 4).alias("ratio"),
        (F.col("orphan_products") == 0).alias("passed"),
    )


def market_monthly_close(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Monthly close: rebuild the fact, check every month, record the checks, block on failure.

    The month rows are appended to a check history table, and a control
    table records whether the downstream refresh is released (only when
    every month passed; see :func:`martguard.operators.gates.require_released`).
    The checks read the fact as written. Fact, history and control table
    live in ``database`` and last from run to run; without one they go to a new
    scratch database. Returns the month rows as stored.
    """
    raw, master, mapping = _inputs(spark, folder)
    db = database or scratch_database(spark, "market_monthly_close")
    tables.rebuild_table(cl.classify_fact(raw, master, mapping), f"{db}.fct_market_sales", ["datekey"])
    run = uuid.uuid4().hex
    history = f"{db}.month_close_history"
    month_close_checks(spark.table(f"{db}.fct_market_sales"), master).select(F.lit(run).alias("run"), "*").write.mode("append").saveAsTable(
        history
    )
    stored = spark.table(history).where(F.col("run") == F.lit(run)).drop("run")
    if not gates.release_downstream(stored, f"{db}.refresh_control", run):
        log.warning("monthly close %s: a month failed; downstream refresh stays blocked", run)
    return stored.orderBy(F.col("datekey").asc_nulls_last())


WAREHOUSE_LOAD_GATES_SQL = f"""
SELECT 'dim_key_unique' AS "check", count(*) = count(DISTINCT cust_code) AS passed,
       count(*)::BIGINT AS observed, count(DISTINCT cust_code)::BIGINT AS expected,
       'cust_dim total=' || count(*) || ' distinct=' || count(DISTINCT cust_code) AS message
FROM cust_dim
UNION ALL
SELECT 'fact_no_fanout', v.n = f.n, v.n::BIGINT, f.n::BIGINT,
       'join rows=' || v.n || ' fact rows=' || f.n || ' unmatched=' || u.n
FROM (SELECT count(*) AS n FROM order_lines o JOIN cust_dim d ON o.cust_code = d.cust_code) v,
     (SELECT count(*) AS n FROM order_lines) f,
     (SELECT count(*) AS n FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM cust_dim d WHERE d.cust_code = o.cust_code)) u
UNION ALL
SELECT 'sales_no_orphans', count(*) = 0, count(*)::BIGINT, 0::BIGINT, count(*) || ' keys missing from the master'
FROM (SELECT DISTINCT product FROM rx_sales_raw r WHERE product IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product))
UNION ALL
SELECT 'sales_classified', coalesce(sum(filled_amt), 0) = 0, coalesce(sum(filled_amt), 0)::BIGINT, 0::BIGINT,
       'unclassified amount=' || coalesce(sum(filled_amt), 0)
FROM ({CLASSIFIED_FACT_SQL}) f WHERE item_class_group IS NULL
"""


def warehouse_gates(spark: SparkSession, folder: str) -> DataFrame:
    """The four load gates of a warehouse cycle as check rows (not stored).

    Each large table is read once: the dimension gates share one per-key
    aggregate of ``cust_dim`` and ``order_lines``, and the sales gates share
    one per-product reduction of ``rx_sales_raw`` classified through the
    lookups.
    """
    raw, master, mapping = _inputs(spark, folder)
    dim = read_table(spark, folder, "cust_dim")
    lines = read_table(spark, folder, "order_lines")
    groups = cl.classified_groups(raw, master, mapping, [])
    # An orphan matches no master row, so it is exactly one group row.
    sales = groups.agg(
        F.count_if(~F.col("_in_master") & F.col("product").isNotNull()).alias("orphans"),
        F.coalesce(F.sum(F.when(F.col(CLASS).isNull(), F.col("_a"))), F.lit(0)).alias("unclassified_amt"),
    )
    sales_checks = gates.check_rows(
        sales,
        [
            (
                "sales_no_orphans",
                F.col("orphans"),
                F.lit(0),
                F.format_string("%d keys missing from the master", F.col("orphans")),
            ),
            (
                "sales_classified",
                F.col("unclassified_amt"),
                F.lit(0),
                F.format_string("unclassified amount=%d", F.col("unclassified_amt")),
            ),
        ],
    )
    return gates.union_checks(
        gates.dimension_gates(lines, dim.select("cust_code"), ["cust_code"], "cust_dim", "dim_key_unique", "fact_no_fanout"),
        sales_checks,
    )


def warehouse_load_gates(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Run the load gates together, store the check rows, and hold back refresh on failure.

    The check rows are appended to a history table, and a control table
    records for the run whether downstream refreshes are released. Both live in
    ``database``, or in a new scratch database.
    """
    db = database or scratch_database(spark, "warehouse_load_gates")
    run = uuid.uuid4().hex
    stored = gates.store_checks(warehouse_gates(spark, folder), f"{db}.gate_history", run)
    if gates.release_downstream(stored, f"{db}.refresh_control", run):
        log.info("all load gates passed; downstream refresh released")
    else:
        log.warning("load gates failed; downstream refresh blocked for run %s", run)
    return stored


# --- spelling variants ------------------------------------------------------------------

ORPHAN_SPELLING_MATCHES_SQL = r"""
WITH o AS (SELECT product, count(*) AS rows, sum(filled_amt) AS amt FROM rx_sales_raw r
           WHERE product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product)
           GROUP BY product),
m AS (SELECT DISTINCT product AS master_product FROM product_master WHERE product IS NOT NULL)
SELECT o.product, m.master_product, o.rows::BIGINT AS rows, o.amt::BIGINT AS amt
FROM o JOIN m ON trim(regexp_replace(o.product, '\s+', ' ', 'g')) = trim(regexp_replace(m.master_product, '\s+', ' ', 'g'))
ORDER BY amt DESC NULLS LAST, o.product, m.master_product
"""


def orphan_spelling_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan products that are blank-spacing variants of a mastered product.

    A doubled inner blank or a trailing blank makes a sold product miss the
    master; such rows should be mapped to the existing product rather than
    patched in as new ones. Pairs each orphan with its master spelling.
    """
    raw, master, _ = _inputs(spark, folder)
    out = cl.spelling_matches(raw, master, collapse_blanks)
    return out.orderBy(F.desc_nulls_last("amt"), "product", "master_product")


MANUFACTURER_SPELLING_GROUPS_SQL = r"""
WITH s AS (SELECT manufacturer, count(*) AS n, sum(filled_amt) AS a FROM rx_sales_raw GROUP BY manufacturer),
k AS (SELECT *, lower(regexp_replace(regexp_replace(manufacturer, '^(\(주\)|㈜|주식회사)\s*', ''), '\s+', '', 'g')) AS key
      FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY n DESC, manufacturer) AS rn FROM k)
SELECT key AS manufacturer_key, max(manufacturer) FILTER (WHERE rn = 1) AS canonical, count(*)::BIGINT AS spellings,
       sum(n)::BIGINT AS rows, sum(a)::BIGINT AS amt, coalesce(sum(n) FILTER (WHERE rn > 1), 0)::BIGINT AS variant_rows,
       (coalesce(sum(a), 0) - coalesce(sum(a) FILTER (WHERE rn = 1), 0))::BIGINT AS variant_amt
FROM r GROUP BY key HAVING count(*) > 1
ORDER BY variant_amt DESC, manufacturer_key
"""


def manufacturer_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor spellings of one manufacturer grouped under one key, with the money the variants split off.

    The key drops a company-form prefix such as '(주)', all blanks and case;
    the canonical spelling is the most frequent one.
    """
    raw = read_table(spark, folder, "rx_sales_raw")
    out = cl.spelling_groups(raw, "manufacturer", company_key, "filled_amt")
    return out.orderBy(F.desc("variant_amt"), "manufacturer_key")


REPEATED_MARKET_DELIVERIES_SQL = """
WITH r AS (SELECT datekey, product, manufacturer, region, filled_qty, filled_amt, source_file, loaded_at,
                  count(*) AS c
           FROM rx_sales_raw GROUP BY ALL HAVING count(*) > 1)
SELECT source_file, count(*)::BIGINT AS repeated, sum(c - 1)::BIGINT AS extra_rows,
       coalesce(sum(filled_amt * (c - 1)), 0)::BIGINT AS extra_amt
FROM r GROUP BY source_file ORDER BY extra_amt DESC, source_file NULLS LAST
"""


def repeated_market_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows delivered more than once as exact copies, by delivery file.

    Repeated deliveries double money silently; this lists, per file, how many
    rows repeat and the rows and money the copies add.
    """
    raw = read_table(spark, folder, "rx_sales_raw")
    out = exact_copies(raw, ["source_file"], "filled_amt")
    return out.orderBy(F.desc("extra_amt"), F.col("source_file").asc_nulls_last())


ORPHAN_FIRST_SEEN_SQL = """
WITH o AS (SELECT * FROM rx_sales_raw r WHERE product IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product))
SELECT product, min(loaded_at) AS first_loaded_at,
       arg_min(source_file, (loaded_at, source_file)) AS first_file,
       min(datekey) FILTER (WHERE regexp_full_match(datekey, '[0-9]{8}') AND try_strptime(datekey, '%Y%m%d') IS NOT NULL)
           AS first_month,
       count(DISTINCT datekey)::BIGINT AS months, count(*)::BIGINT AS rows, sum(filled_amt)::BIGINT AS amt
FROM o GROUP BY product ORDER BY first_loaded_at, product
"""


def orphan_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When each orphan product first arrived, in which delivery, and for how many months it has sold.

    A product first seen in the latest delivery is probably new and needs a
    master row; one missing for many months is a long-standing gap. Columns:
    ``product, first_loaded_at, first_file, first_month`` (earliest valid
    month key), ``months`` (distinct month keys), ``rows`` and ``amt``.
    """
    raw, master, _ = _inputs(spark, folder)
    known = master.where(F.col("product").isNotNull()).select("product").distinct()
    # One row per product and month before the join, so the hot product is one row a month.
    by_month = raw.where(F.col("product").isNotNull()).groupBy("product", "datekey").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.min_by("source_file", F.struct("loaded_at", "source_file")).alias("source_file"),
        F.count("*").alias("rows"),
        F.sum("filled_amt").alias("amt"),
    )
    out = by_month.join(known, ["product"], "left_anti").groupBy("product").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min_by("source_file", F.struct("loaded_at", "source_file")).alias("first_file"),
        F.min(F.when(parse_yyyymmdd("datekey").isNotNull(), F.col("datekey"))).alias("first_month"),
        F.count("datekey").alias("months"),
        F.sum("rows").alias("rows"),
        F.sum("amt").alias("amt"),
    )
    return out.orderBy("first_loaded_at", "product")
