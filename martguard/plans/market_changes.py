"""What changed in the market data and why: master versions, drivers, level shifts, late deliveries, misspellings.

The ``*_SQL`` constants state the results in plain SQL over the raw tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.functions import parse_yyyymmdd
from martguard.operators import classify as cl
from martguard.operators.compare import differing_rows
from martguard.operators.dependencies import breaking_rows, counted_rows, find_rules, rule_names
from martguard.operators.drivers import change_drivers
from martguard.operators.joins import lookup_join
from martguard.operators.shifts import level_shifts
from martguard.operators.spelling import close_texts
from martguard.operators.versions import key_histories, latest_value, value_at
from martguard.plans.market import CLASS, CLASSIFIED_FACT_SQL, MASTER_COLUMNS, PRODUCT
from martguard.session import read_table, scratch_database, written
from martguard.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "rx_sales_raw"),
        read_table(spark, folder, "product_master"),
        read_table(spark, folder, "atc_class_map"),
    )


def _zero_if_none(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("bigint")


def _month(datekey: str = "datekey") -> Column:
    """The month of a key written as its first day (yyyyMM01), else NULL."""
    return F.when(F.col(datekey).endswith("01") & (F.length(datekey) == 8), parse_yyyymmdd(datekey))


# Months as DuckDB reads them: a valid yyyyMM01 date, else NULL.
_MONTH_OF_KEY = "CASE WHEN regexp_full_match(datekey, '[0-9]{6}01') THEN try_strptime(datekey, '%Y%m%d')::DATE END"


# --- the master of the time ---------------------------------------------------------

CLASS_SALES_BY_MASTER_OF_TIME_SQL = """
WITH s AS (SELECT datekey, product, sum(filled_amt) AS a, ('' || datekey[3:6] || '31')::INT AS last_day FROM rx_sales_raw
           WHERE regexp_full_match(datekey, '20[0-9]{2}(0[1-9]|1[0-2])01') GROUP BY ALL),
v AS (SELECT product, create_date, max(atc) AS atc FROM product_master GROUP BY ALL),
t AS (SELECT s.datekey, s.product, any_value(s.a) AS a,
             arg_max({'atc': v.atc}, v.create_date) FILTER (WHERE v.create_date <= s.last_day) AS was,
             arg_max({'atc': v.atc}, v.create_date) AS now
      FROM s LEFT JOIN v ON s.product = v.product GROUP BY ALL),
b AS (SELECT datekey, item_class_group, a AS a_then, NULL AS a_now FROM t LEFT JOIN atc_class_map c ON t.was.atc = c.atc
      UNION ALL
      SELECT datekey, item_class_group, NULL, a FROM t LEFT JOIN atc_class_map c ON t.now.atc = c.atc)
SELECT datekey, item_class_group, coalesce(sum(a_then), 0)::BIGINT AS amt_then, coalesce(sum(a_now), 0)::BIGINT AS amt_now
FROM b GROUP BY ALL
"""


def class_sales_by_master_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """Class sales by month as the master of that month classified them, beside today's classification.

    The master row of a month is the newest one loaded by its end. Sales are
    reduced to one row per month and product before they meet the master, and
    both classifications come from one join.
    """
    raw, master, mapping = _inputs(spark, folder)
    months = raw.where(F.col("datekey").rlike(r"^20[0-9]{2}(0[1-9]|1[0-2])01\z"))
    sold = months.groupBy("datekey", "product").agg(F.sum("filled_amt").alias("_a"))
    dated = lookup_join(sold, key_histories(master, PRODUCT, "create_date", "atc"), PRODUCT, "left")
    month_end = F.concat(F.substring("datekey", 3, 4), F.lit("31")).cast("int")
    ways = F.array(
        F.struct(F.lit("then").alias("way"), value_at("history", month_end).alias("atc")),
        F.struct(F.lit("now").alias("way"), latest_value("history").alias("atc")),
    )
    coded = dated.select("datekey", "_a", F.inline(ways)).groupBy("datekey", "way", "atc").agg(F.sum("_a").alias("_a"))
    classed = lookup_join(coded, mapping.select("atc", CLASS), ["atc"], "left")
    return classed.groupBy("datekey", CLASS).agg(
        *(_zero_if_none(F.sum(F.when(F.col("way") == way, F.col("_a")))).alias(f"amt_{way}") for way in ("then", "now"))
    )


# --- what drove a change --------------------------------------------------------------

DRIVER_COLUMNS = ["region", "manufacturer", CLASS, "product"]

MARKET_CHANGE_DRIVERS_SQL = f"""
WITH f AS (SELECT {_MONTH_OF_KEY.replace("datekey", "r.datekey")} AS d, r.region, r.manufacturer, c.item_class_group, r.product, r.filled_amt
           FROM rx_sales_raw r LEFT JOIN product_master m ON r.product = m.product LEFT JOIN atc_class_map c ON m.atc = c.atc),
months AS (SELECT DISTINCT d FROM f WHERE d IS NOT NULL),
s AS (SELECT d, region, manufacturer, item_class_group, product, filled_amt AS a FROM f WHERE d IS NOT NULL
      UNION ALL
      SELECT (d + INTERVAL 1 MONTH)::DATE, region, manufacturer, item_class_group, product, -filled_amt FROM f WHERE d IS NOT NULL),
cells AS (SELECT d, region, manufacturer, item_class_group, product, coalesce(sum(a), 0) AS change FROM s
          WHERE d IN (SELECT d FROM months) AND (d - INTERVAL 1 MONTH)::DATE IN (SELECT d FROM months) GROUP BY ALL),
total AS (SELECT d, sum(abs(change)) AS total FROM cells GROUP BY d),
g AS (SELECT d, 15 - grouping_id(region, manufacturer, item_class_group, product) AS fixed,
             region, manufacturer, item_class_group, product, sum(change) AS change, sum(abs(change)) AS movement
      FROM cells GROUP BY d, CUBE (region, manufacturer, item_class_group, product)),
big AS (SELECT g.* FROM g JOIN total USING (d) WHERE fixed > 0 AND movement > 0 AND movement * 10 >= total)
SELECT strftime(d, '%Y%m%d') AS datekey,
       concat_ws('+', CASE WHEN fixed & 8 > 0 THEN 'region' END, CASE WHEN fixed & 4 > 0 THEN 'manufacturer' END,
                 CASE WHEN fixed & 2 > 0 THEN 'item_class_group' END, CASE WHEN fixed & 1 > 0 THEN 'product' END) AS fixed_columns,
       region, manufacturer, item_class_group, product, change::BIGINT AS change, movement::BIGINT AS movement
FROM big b WHERE NOT EXISTS (
  SELECT 1 FROM big n WHERE n.d = b.d AND n.fixed <> b.fixed AND n.fixed & b.fixed = b.fixed
    AND (b.fixed & 8 = 0 OR n.region IS NOT DISTINCT FROM b.region)
    AND (b.fixed & 4 = 0 OR n.manufacturer IS NOT DISTINCT FROM b.manufacturer)
    AND (b.fixed & 2 = 0 OR n.item_class_group IS NOT DISTINCT FROM b.item_class_group)
    AND (b.fixed & 1 = 0 OR n.product IS NOT DISTINCT FROM b.product))
"""


def market_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The few combinations of region, maker, class and product behind each month's change.

    A month is compared with the calendar month before it where both have
    sales. See :func:`martguard.operators.drivers.change_drivers`.
    """
    raw, master, mapping = _inputs(spark, folder)
    dated = raw.withColumn("_month", _month()).where("_month IS NOT NULL")
    groups = cl.classified_groups(dated, master, mapping, ["_month", "region", "manufacturer"])
    amount = F.coalesce("_a", F.lit(0))
    # Every amount counts in its own month, and against the month after.
    both = F.array(
        F.struct(F.col("_month").alias("month"), amount.alias("signed"), F.lit(True).alias("_now")),
        F.struct(F.add_months("_month", 1).alias("month"), (-amount).alias("signed"), F.lit(False).alias("_now")),
    )
    signed = groups.select(*DRIVER_COLUMNS, F.inline(both)).groupBy("month", *DRIVER_COLUMNS)
    cells = written(
        signed.agg(F.sum("signed").alias("change"), F.max("_now").alias("_now"), F.min("_now").alias("_before")), "market_changes"
    )
    comparable = cells.groupBy("month").agg(F.max("_now").alias("_now"), F.min("_before").alias("_before")).where("_now AND NOT _before")
    # One row per month, broadcast so that the cells stay where they are read instead of meeting by month.
    changes = cells.join(F.broadcast(comparable.select("month")), "month").withColumn("movement", F.abs("change"))
    found = change_drivers(changes.drop("_now", "_before"), "month", DRIVER_COLUMNS)
    return found.select(F.date_format("month", "yyyyMMdd").alias("datekey"), "fixed_columns", *DRIVER_COLUMNS, "change", "movement")


# --- misspelled products ----------------------------------------------------------------

MISSPELLED_PRODUCTS_SQL = """
WITH n AS (SELECT DISTINCT product, split_part(product, ' ', 1) AS brand FROM
             (SELECT product FROM rx_sales_raw UNION SELECT product FROM product_master) WHERE product IS NOT NULL),
p AS (SELECT product, brand, replace(product[length(brand) + 1:], ' ', '') AS variant FROM n),
o AS (SELECT r.product, coalesce(sum(filled_amt), 0)::BIGINT AS amt FROM rx_sales_raw r
      WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product) GROUP BY r.product),
c AS (SELECT o.product, m.product AS master_product, levenshtein(p.brand, m.brand)::INT AS distance, o.amt
      FROM o JOIN p USING (product) JOIN p m ON m.variant = p.variant
      WHERE m.product IN (SELECT product FROM product_master))
SELECT * FROM c WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY product)
"""


def _brand_and_variant(product: str) -> tuple[Column, Column]:
    """A product's text before its first blank, and the rest without blanks."""
    brand = F.substring_index(product, " ", 1)
    rest = F.substring(F.col(product), F.length(brand) + 1, F.length(product))
    return brand.alias("_brand"), F.replace(rest, F.lit(" "), F.lit("")).alias("_variant")


def misspelled_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sold products missing from the master, with the mastered products whose brand they probably misspell.

    Form and strength must agree but for blanks; the brand may be up to two
    edits away, and only the closest products count.
    """
    raw, master, _ = _inputs(spark, folder)
    missing = cl.find_orphans(raw.where("product IS NOT NULL"), master, PRODUCT, PRODUCT)
    missing = missing.select("product", _zero_if_none(F.col("amt")).alias("amt"), *_brand_and_variant("product"))
    known = master.where("product IS NOT NULL").select(F.col("product").alias("master_product")).distinct()
    known = known.select("master_product", *_brand_and_variant("master_product"))
    pairs = close_texts(missing, known, "_variant", "_brand")
    nearest = pairs.groupBy("_variant", "_brand").agg(F.min("distance").alias("distance"))
    closest = pairs.join(nearest, ["_variant", "_brand", "distance"])
    named = closest.join(known.withColumnRenamed("_brand", "known_text"), ["_variant", "known_text"])
    return missing.join(named, ["_variant", "_brand"]).select("product", "master_product", "distance", "amt")


# --- level shifts -------------------------------------------------------------------------

PRODUCT_LEVEL_SHIFTS_SQL = f"""
WITH s AS (SELECT product, {_MONTH_OF_KEY} AS d, coalesce(sum(filled_amt), 0) AS a FROM rx_sales_raw GROUP BY ALL),
months AS (SELECT DISTINCT d FROM s WHERE d IS NOT NULL),
p AS (SELECT DISTINCT product FROM s WHERE d IS NOT NULL),
x AS (SELECT p.product, m.d, coalesce(s.a, 0)::DOUBLE AS a FROM p CROSS JOIN months m
      LEFT JOIN s ON s.product = p.product AND s.d = m.d),
w AS (SELECT x.product, m.d AS shift_month, avg(x.a) FILTER (WHERE x.d < m.d) AS level_before,
             avg(x.a) FILTER (WHERE x.d >= m.d) AS level_after,
             1 - (var_pop(x.a) FILTER (WHERE x.d < m.d) * count(*) FILTER (WHERE x.d < m.d)
                  + var_pop(x.a) FILTER (WHERE x.d >= m.d) * count(*) FILTER (WHERE x.d >= m.d))
                 / (var_pop(x.a) * count(*)) AS strength
      FROM x CROSS JOIN months m GROUP BY ALL
      HAVING min(x.a) < max(x.a) AND count(*) FILTER (WHERE x.d < m.d) > 0)
SELECT product, shift_month, level_before, level_after, strength
FROM (SELECT *, max(strength) OVER (PARTITION BY product) AS most FROM w) WHERE most - strength < 1e-9
QUALIFY row_number() OVER (PARTITION BY product ORDER BY shift_month) = 1
"""


def product_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the month in which its sales moved to another level, and how clear the break is."""
    dated = read_table(spark, folder, "rx_sales_raw").withColumn("_month", _month()).where("_month IS NOT NULL AND product IS NOT NULL")
    amounts = written(dated.groupBy("product", "_month").agg(_zero_if_none(F.sum("filled_amt")).alias("_a")), "product_months")
    # The calendar bounds the number of months, not the amount of data.
    months = [r["_month"] for r in amounts.select("_month").distinct().orderBy("_month").collect()]
    shifts = level_shifts(amounts, "product", "_month", "_a", months)
    return shifts.withColumnRenamed("shift", "shift_month")


# --- rules of the master --------------------------------------------------------------------


def product_master_rules(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Columns of the product master that determine another column in at least 99% of the rows.

    ``determinants, dependent, violations``, only the smallest determinants.
    The rows that break each rule go to the table ``rule_violations`` of
    ``database``, or of a new scratch database.
    """
    db = database or scratch_database(spark, "product_master_rules")
    rows = written(counted_rows(read_table(spark, folder, "product_master").select(*MASTER_COLUMNS), MASTER_COLUMNS), "master_rows")
    rules = find_rules(rows, MASTER_COLUMNS)
    tables.rebuild_table(breaking_rows(rows, MASTER_COLUMNS, rules), f"{db}.rule_violations", allow_empty=True)
    named = [(*rule_names(r, MASTER_COLUMNS), r.violations) for r in rules]
    return spark.createDataFrame(named, "determinants string, dependent string, violations bigint")


# --- versions of the fact ---------------------------------------------------------------------


def compare_fact_versions(
    raw: DataFrame, master: DataFrame, other_master: DataFrame, mapping: DataFrame, database: str
) -> DataFrame:
    """Build the market fact with two masters, write both, and return the rows in which they differ.

    The tables are ``fct_before`` and ``fct_after`` of ``database``. A patch
    changes the rows of the products it touches, so the search narrows down by product.
    """
    spark = raw.sparkSession
    versions = []
    for name, own in (("fct_before", master), ("fct_after", other_master)):
        tables.rebuild_table(cl.classify_fact(raw, own, mapping), f"{database}.{name}", allow_empty=True)
        versions.append(spark.table(f"{database}.{name}"))
    return differing_rows(*versions, PRODUCT, cl.FACT_COLUMNS)


# --- late deliveries ----------------------------------------------------------------------------

#: End of the first delivery window of :func:`market_fact_late_load`.
FIRST_WINDOW_END = dt.datetime(2025, 7, 1)

MARKET_FACT_LATE_LOAD_SQL = f"""
WITH a AS (SELECT source_file, min(loaded_at) < TIMESTAMP '{FIRST_WINDOW_END}' AS early FROM rx_sales_raw GROUP BY source_file),
r AS (SELECT r.*, a.early FROM rx_sales_raw r JOIN a ON r.source_file IS NOT DISTINCT FROM a.source_file),
f AS (SELECT r.datekey, r.filled_amt, r.early FROM r LEFT JOIN product_master m ON r.product = m.product
      LEFT JOIN atc_class_map c ON m.atc = c.atc),
n AS (SELECT datekey, count(DISTINCT source_file) FILTER (WHERE early) AS first_files,
             count(DISTINCT source_file) FILTER (WHERE NOT early) AS later_files FROM r GROUP BY datekey),
runs AS (SELECT unnest([1, 2, 3]) AS run)
SELECT run::INT AS run, f.datekey,
       CASE run WHEN 1 THEN any_value(first_files) WHEN 2 THEN any_value(later_files) ELSE 0 END::BIGINT AS new_deliveries,
       count(*)::BIGINT AS fact_rows, coalesce(sum(filled_amt), 0)::BIGINT AS fact_amt
FROM runs JOIN f ON early OR run > 1 JOIN n ON f.datekey IS NOT DISTINCT FROM n.datekey GROUP BY run, f.datekey
"""


def _having(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is one of ``values``, NULL included."""
    return rows.join(values, rows[column].eqNullSafe(values[column]), "left_semi")


def load_new_deliveries(
    raw: DataFrame, master: DataFrame, mapping: DataFrame, database: str, arrived_before: dt.datetime | None = None
) -> DataFrame:
    """Bring deliveries that have not been loaded yet into the lasting fact ``fct_market_sales`` of ``database``.

    A delivery is all rows of one ``source_file``; it arrives with its first
    row. Only months in which new deliveries have rows are rewritten, from
    all deliveries loaded so far and the new ones, so the fact equals a full
    rebuild from them. Partitions of other months keep their files, and
    without new deliveries nothing is written. ``loaded_deliveries`` records a
    delivery after its rows are in the fact: a load that breaks off anywhere
    is repeated in full by the next one and replaces what it left.

    Returns one row per month of the fact as it stands after the load: ``datekey,
    new_deliveries, fact_rows, fact_amt``.
    """
    spark = raw.sparkSession
    fact, ledger = f"{database}.fct_market_sales", f"{database}.loaded_deliveries"
    # Partitions are named by a text of their own, as a partition cannot tell an empty month key from NULL.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {fact} (datekey STRING, product STRING, brand STRING, manufacturer STRING, atc STRING, "
        "ingredient STRING, item_class_group STRING, filled_amt BIGINT, month_key STRING) USING parquet PARTITIONED BY (month_key)"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} (source_file STRING, arrived_at TIMESTAMP_NTZ) USING parquet")
    known = spark.table(ledger).select("source_file").distinct()
    arrivals = raw.groupBy("source_file").agg(F.min("loaded_at").alias("arrived_at"))
    if arrived_before is not None:
        arrivals = arrivals.where(F.col("arrived_at") < F.lit(arrived_before).cast("timestamp_ntz"))
    new = written(arrivals.join(known, arrivals.source_file.eqNullSafe(known.source_file), "left_anti"), "new_deliveries")
    touched = _having(raw, new, "source_file").groupBy("datekey").agg(
        F.count_distinct(F.struct("source_file")).alias("new_deliveries")
    )
    touched = written(touched, "touched_months")
    if not new.isEmpty():
        loaded = known.unionByName(new.select("source_file"))
        rows = cl.classify_fact(_having(_having(raw, touched, "datekey"), loaded, "source_file"), master, mapping)
        month_key = F.coalesce(F.concat(F.lit("m-"), "datekey"), F.lit("none"))
        tables.replace_partitions(rows.withColumn("month_key", month_key), fact)
        tables.append_table(new, ledger)
    months = spark.table(fact).groupBy("datekey").agg(F.count("*").alias("fact_rows"), _zero_if_none(F.sum("filled_amt")).alias("fact_amt"))
    changed = months.join(touched.withColumnRenamed("datekey", "_key"), F.col("datekey").eqNullSafe(F.col("_key")), "left")
    return changed.select("datekey", _zero_if_none(F.col("new_deliveries")).alias("new_deliveries"), "fact_rows", "fact_amt")


def market_fact_late_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Three loads of the lasting market fact: early deliveries, all deliveries, and once more with nothing new.

    Returns the months of the fact after each load. Fact and record of
    deliveries live in ``database``, or in a new scratch database.
    """
    inputs = _inputs(spark, folder)
    db = database or scratch_database(spark, "market_fact_late_load")
    reports = []
    for run, until in enumerate((FIRST_WINDOW_END, None, None), start=1):
        months = load_new_deliveries(*inputs, db, until)
        # Written at once, as the next load changes the fact.
        reports.append(written(months.select(F.lit(run).alias("run"), "*"), "late_load_report"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
