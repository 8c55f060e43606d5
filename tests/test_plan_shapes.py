"""Physical plans: anti joins, pushed filters, pruned columns, broadcast lookups, no Python on hot paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from martguard.plans import customer, market, market_changes, uploads
from tests.conftest import data_folder


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_orphans_use_an_anti_join_after_partial_aggregation(spark, folder):
    plan = plan_of(market.orphan_products(spark, folder))
    assert "LeftAnti" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.index("HashAggregate") < plan.index("Scan parquet")


def test_brand_slice_filters_reach_the_scan(spark, folder):
    plan = plan_of(market.brand_month_summary(spark, folder))
    scan = plan[plan.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "EqualTo(datekey,20251201)" in pushed
    assert "StringContains(product,Cenovoka)" in pushed
    assert "StringContains(manufacturer,제약)" in pushed


def test_copies_shuffle_hashes_instead_of_whole_rows(spark, folder):
    plan = plan_of(market.repeated_market_deliveries(spark, folder))
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("manufacturer" in line for line in shuffled)


def test_change_drivers_never_gather_a_month_in_one_task(spark, folder):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to be broadcast by their size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(market_changes.market_change_drivers(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_key_jobs_read_only_the_key_column(spark, folder):
    plan = plan_of(customer.customer_duplicate_keys(spark, folder))
    assert "ReadSchema: struct<cust_code:string>" in plan
    plan = plan_of(customer.customer_join_fanout(spark, folder))
    assert "ReadSchema: struct<cust_code:string,amt:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        market.unclassified_share,
        market.class_month_sales,
        market.market_fact_inner_build,
        customer.order_view_build,
        customer.customer_load_health,
        customer.order_region_month_totals,
    ],
)
def test_no_python_on_table_jobs(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_only_the_workbook_decoder_runs_python(spark, folder):
    plan = plan_of(uploads.workbook_header_check(spark, folder))
    assert "MapInPandas" in plan


def test_fanout_never_joins_raw_rows_to_the_dimension(spark, folder):
    plan = plan_of(customer.customer_join_fanout(spark, folder))
    joins = [line for line in plan.splitlines() if "Join" in line and "(" in line]
    assert joins
    assert plan.count("HashAggregate") >= 4


def test_command_line_lists_and_runs_jobs(spark, folder, capsys):
    from martguard.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "orphan_products" in listed and "class_month_sales" in listed
    try:
        assert main(["run", "orphan_products", folder, "--show", "0", "--partitions", "8"]) == 0
        assert main(["run", "no_such_job", folder]) == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
