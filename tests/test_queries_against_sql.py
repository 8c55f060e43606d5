"""Every job that has a plain-SQL statement of its result agrees with it in DuckDB.

The SQL materialises joins and groups row by row, while the jobs reduce per
key first, so agreement checks the per-key shortcuts. Both the regular
tables and the copy with extra NULLs, repeats and repeated keys are used.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_bag, data_folder, duck

MODULES = ["customer", "market", "market_reports", "market_changes", "runs", "uploads", "streams"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"martguard.plans.{m}")
        for name in sorted(dir(mod)):
            if not name.endswith("_SQL") or not getattr(mod, name):
                continue
            job = getattr(mod, name[:-4].lower(), None)
            if job is not None:
                yield pytest.param(job, getattr(mod, name), id=f"{m}.{job.__name__}")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_sql(spark, dataset, job, sql):
    folder = data_folder(dataset)
    assert_same_bag(job(spark, folder), duck(folder), sql)


@pytest.fixture()
def no_broadcast(spark):
    """Force the shuffle paths: no lookup may be broadcast, and with 32 partitions
    any key holding over 1/32 of a fact (the big wholesaler, the big product) is salted."""
    spark.conf.set("martguard.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield
    spark.conf.unset("martguard.broadcast.maxRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_sql_without_broadcasts(spark, no_broadcast, job, sql):
    folder = data_folder("odd")
    assert_same_bag(job(spark, folder), duck(folder), sql)
