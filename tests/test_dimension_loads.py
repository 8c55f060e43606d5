"""Dimension loads: accumulation from appends, detection, repair by full refresh, guarded publish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martguard.operators import diagnose as dg
from martguard.plans import customer
from martguard.session import scratch_database
from martguard.sources import tables

# Made-up pharmacies, each visited twelve times; the price depends on the visit.
CODES = [f"K{number:03d}" for number in range(120)]
DISTRICTS = ["Jung-gu", "Mapo", "Yeonje"]
PRICES = [4_500, 12_000, 700, 28_900, 3_150]
CUSTOMERS = len(CODES)
LINES = 12 * CUSTOMERS


@pytest.fixture(scope="module")
def stage(spark):
    rows = [(code, f"{DISTRICTS[i % 3]} 약국 {i // 3}", DISTRICTS[i % 3]) for i, code in enumerate(CODES)]
    return spark.createDataFrame(rows, "cust_code string, cust_name string, region string")


@pytest.fixture(scope="module")
def lines(spark):
    visits = [(code, visit, 1 + (visit + i) % 7) for i, code in enumerate(CODES) for visit in range(12)]
    rows = [(f"{code}-{visit}", code, packs, packs * PRICES[visit % 5]) for code, visit, packs in visits]
    return spark.createDataFrame(rows, "order_no string, cust_code string, qty bigint, amt bigint")


@pytest.fixture()
def target(spark, stage):
    db = scratch_database(spark, "loads")
    name = f"{db}.dim_customer"
    stage.limit(0).write.format("parquet").saveAsTable(name)
    return name


def health(spark, stage, target, lines):
    return dg.load_health(stage, spark.table(target), lines, ["cust_code"], "amt").first()


def test_each_append_adds_one_copy(spark, stage, lines, target):
    for k in range(1, 4):
        assert tables.append_table(stage, target) == CUSTOMERS
        h = health(spark, stage, target, lines)
        assert h["dim_total"] == k * CUSTOMERS
        assert h["dim_distinct"] == CUSTOMERS
        assert h["dim_max_dup"] == k
        assert h["view_rows"] == k * LINES
        assert h["fanout"] == float(k)
        assert h["amt_ratio"] == float(k)
    assert h["stg_total"] == h["stg_distinct"] == CUSTOMERS


def test_thirteen_copies_give_fanout_thirteen(spark, stage, lines, target):
    for _ in range(13):
        tables.append_table(stage, target)
    f = dg.join_fanout(lines, spark.table(target), ["cust_code"], "amt").first()
    assert (f["fanout"], f["amt_ratio"], f["view_rows"], f["unmatched_rows"]) == (13.0, 13.0, 13 * LINES, 0)


def test_full_refresh_repairs_and_is_idempotent(spark, stage, lines, target):
    for _ in range(5):
        tables.append_table(stage, target)
    tables.full_refresh(stage, target)
    first = sorted(spark.table(target).collect())
    h = health(spark, stage, target, lines)
    assert (h["dim_total"], h["fanout"], h["amt_ratio"]) == (CUSTOMERS, 1.0, 1.0)
    tables.full_refresh(stage, target)
    assert sorted(spark.table(target).collect()) == first


def test_full_refresh_refuses_empty_input_and_views(spark, stage, target):
    tables.append_table(stage, target)
    with pytest.raises(tables.EmptyInputError):
        tables.full_refresh(stage.limit(0), target)
    assert spark.table(target).count() == CUSTOMERS
    view = target + "_view"
    tables.publish_view(spark, view, target)
    with pytest.raises(tables.TargetError):
        tables.full_refresh(stage, view)


def test_truncate_checks_every_name_before_emptying(spark, stage, target):
    tables.append_table(stage, target)
    with pytest.raises(tables.TargetError):
        tables.truncate_tables(spark, target, target.split(".")[0] + ".no_such_table")
    assert spark.table(target).count() == CUSTOMERS
    schema = spark.table(target).schema
    tables.truncate_tables(spark, target)
    assert spark.table(target).count() == 0
    assert spark.table(target).schema == schema


def test_composite_key_with_a_null_part_counts_as_null(spark):
    df = spark.createDataFrame([("O1", 1), ("O1", 1), ("O1", None), (None, 2)], "order_no string, line_no int")
    p = dg.key_profile(df, ["order_no", "line_no"]).first()
    assert (p["total_cnt"], p["distinct_cnt"], p["null_key_cnt"]) == (4, 1, 2)


def test_empty_tables_give_zero_measures(spark):
    empty = spark.createDataFrame([], "cust_code string, amt bigint")
    f = dg.join_fanout(empty, empty, ["cust_code"], "amt").first()
    assert (f["fact_rows"], f["view_rows"], f["fanout"], f["amt_ratio"]) == (0, 0, 0.0, 0.0)
    assert dg.max_multiplicity(empty, ["cust_code"]).first()["max_dup"] == 0
    h = dg.load_health(empty, empty, empty, ["cust_code"], "amt").first()
    assert (h["stg_total"], h["dim_max_dup"], h["fanout"]) == (0, 0, 0.0)


def test_scratch_databases_are_new_per_call(spark):
    assert scratch_database(spark, "x") != scratch_database(spark, "x")


def test_create_scan_and_count(spark, stage):
    from pyspark.sql import types as T

    db = scratch_database(spark, "create")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in ("cust_code", "cust_name", "region")])
    name = f"{db}.dim_new"
    tables.create_table(spark, name, schema)
    assert spark.table(name).count() == 0 and spark.table(name).schema == schema
    tables.append_table(stage, name)
    tables.create_table(spark, name, schema)
    assert spark.table(name).count() == 0
    tables.append_table(stage, name)
    assert tables.scan_table(spark, name, ["cust_code"]).columns == ["cust_code"]
    assert dg.row_count(tables.scan_table(spark, name)).first()["rows"] == CUSTOMERS
    view = f"{db}.dim_view"
    tables.publish_view(spark, view, name)
    with pytest.raises(tables.TargetError):
        tables.create_table(spark, view, schema)


def test_partition_rebuild_leaves_other_months(spark):
    db = scratch_database(spark, "partitions")
    target = f"{db}.fact"
    # Made-up fact rows over two months, a malformed month key and a NULL one.
    rows = [("20250501", "A", 1), ("20250601", "A", 2), ("20250601", "B", 3), ("2025-06-01", "C", 4), (None, "D", 5)]
    fact = spark.createDataFrame(rows, "datekey string, product string, filled_amt bigint")
    tables.rebuild_table(fact, target, ["datekey"])
    new = spark.createDataFrame([("20250601", "A", 20)], "datekey string, product string, filled_amt bigint")
    tables.rebuild_partition(new, target, "datekey", "20250601")
    got = sorted((r["datekey"] or "", r["product"], r["filled_amt"]) for r in spark.table(target).collect())
    assert got == [("", "D", 5), ("2025-06-01", "C", 4), ("20250501", "A", 1), ("20250601", "A", 20)]
    tables.rebuild_partition(new.limit(0), target, "datekey", "20250601")
    assert spark.table(target).where("datekey = '20250601'").count() == 0
    assert spark.table(target).count() == 3


def test_layer_trace_marks_the_layer_that_repeats_keys(spark, stage, lines):
    dim = stage.unionByName(stage.where(F.col("cust_code") < "K009"))
    trace = {r["layer"]: r for r in dg.dimension_layer_trace(stage, dim, lines, ["cust_code"], ["order_no"]).collect()}
    view = lines.join(dim, "cust_code").agg(F.count("*"), F.count_distinct("order_no")).first()
    assert (trace["view"]["total_cnt"], trace["view"]["distinct_cnt"], trace["view"]["null_key_cnt"]) == (*view, 0)
    assert [r["layer"] for r in sorted(trace.values(), key=lambda r: r["position"]) if r["first_bad"]] == ["dim"]
    assert trace["fact"]["ok"] and not trace["view"]["ok"]


def test_any_number_of_layers_can_be_traced(spark, stage, lines):
    twice = stage.unionByName(stage)
    layers = [("landing", stage, ["cust_code"]), ("stage", stage, ["cust_code"]), ("mart", twice, ["cust_code"])]
    trace = dg.trace_layers([*layers, ("report", lines, ["order_no"]), ("copy", twice, ["cust_code"])]).collect()
    assert [(r["position"], r["layer"], r["first_bad"]) for r in trace] == [
        (1, "landing", False), (2, "stage", False), (3, "mart", True), (4, "report", False), (5, "copy", False)
    ]
    assert dg.trace_layers(layers[:1]).first()["ok"]


def test_an_external_table_stops_emptying_before_it_starts(spark, stage, target, tmp_path):
    tables.append_table(stage, target)
    outside = target + "_outside"
    stage.write.option("path", str(tmp_path / "outside")).saveAsTable(outside)
    with pytest.raises(tables.TargetError, match="external"):
        tables.truncate_tables(spark, target, outside)
    assert spark.table(target).count() == CUSTOMERS


def test_order_fact_is_rebuilt_only_from_unique_customers(spark, stage, lines):
    db = scratch_database(spark, "nightly")
    dimension, fact = f"{db}.customers", f"{db}.orders"
    orders = lines.withColumn("line_no", F.lit(1)).withColumn("order_date", F.lit("20250301"))
    tables.publish_version(stage.unionByName(stage), dimension)
    tables.publish_version(customer.order_view(orders, spark.table(dimension)), fact)

    def run(customers):
        return [(r["status"], r["rows"]) for r in customer.load_sales_orders(customers, orders, dimension, fact).orderBy("seq").collect()]

    assert run(stage.limit(0)) == [("Failed", 2 * CUSTOMERS), ("Skipped", 2 * CUSTOMERS), ("Skipped", 2 * LINES)]
    repeated = stage.unionByName(stage.limit(1))
    assert run(repeated) == [("Succeeded", CUSTOMERS + 1), ("Failed", CUSTOMERS + 1), ("Skipped", 2 * LINES)]
    for _ in range(2):
        assert run(stage) == [("Succeeded", CUSTOMERS), ("Succeeded", CUSTOMERS), ("Succeeded", LINES)]
