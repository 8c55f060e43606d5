"""Skew-safe joins equal plain joins; per-key fan-out equals the direct join; log analyses.

Rows are generated here: a hot key holding a third of the fact, NULL keys,
repeated dimension keys and keys without a match.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martguard.operators import diagnose as dg
from martguard.operators import runlog
from martguard.operators.joins import hot_keys, lookup_join, salted_join


def skewed(spark, seed: int):
    rnd = random.Random(seed)
    fact = []
    for i in range(900):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"K{rnd.randint(1, 40)}")
        fact.append((i, key, rnd.choice([None, rnd.randint(-50, 500)])))
    dim = [(f"K{k}", f"name{k}-{c}") for k in range(1, 45) for c in range(1 + k % 3) if k % 7] + [("HOT", "hot-1"), ("HOT", "hot-2")]
    return (
        spark.createDataFrame(fact, "id int, key string, amt bigint"),
        spark.createDataFrame(dim, "key string, name string"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    fact, dim = skewed(spark, 7)
    assert [(r["key"], r["_salts"]) for r in hot_keys(fact, ["key"], partitions=8).collect()] == [("HOT", 3)]
    plain = sorted(map(tuple, fact.join(dim, ["key"], how).select("id", "key", "amt", "name").collect()), key=repr)
    salted = sorted(map(tuple, salted_join(fact, dim, ["key"], how, salts=4).select("id", "key", "amt", "name").collect()), key=repr)
    assert salted == plain
    forced = lookup_join(fact, dim, ["key"], how, max_rows=0).select("id", "key", "amt", "name").collect()
    assert sorted(map(tuple, forced), key=repr) == plain


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    fact=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-100, 100))), max_size=30),
    dim=st.lists(st.sampled_from(["a", "b", "d", None]), max_size=12),
)
def test_per_key_fanout_equals_direct_join(spark, fact, dim):
    f = spark.createDataFrame(fact, "k string, amt bigint")
    d = spark.createDataFrame([(k,) for k in dim], "k string")
    got = dg.join_fanout(f, d, ["k"], "amt").first()
    joined = [(fk, a) for fk, a in fact for dk in dim if fk is not None and fk == dk]
    assert got["fact_rows"] == len(fact)
    assert got["view_rows"] == len(joined)
    assert got["unmatched_rows"] == sum(1 for fk, _ in fact if fk is None or fk not in dim)
    assert got["fact_amt"] == sum(a for _, a in fact if a is not None)
    assert got["view_amt"] == sum(a for _, a in joined if a is not None)


def test_appending_k_copies_gives_fanout_k(spark):
    base = spark.createDataFrame([(f"C{i}",) for i in range(50)], "k string")
    fact = spark.createDataFrame([(f"C{i % 50}", i) for i in range(400)], "k string, amt bigint")
    dim = base
    for k in range(1, 5):
        f = dg.join_fanout(fact, dim, ["k"], "amt").first()
        assert (f["fanout"], f["amt_ratio"]) == (float(k), float(k))
        dim = dim.unionByName(base)


LOG_SCHEMA = (
    "run_id bigint, pipeline_run_id bigint, pipeline string, activity string, params string, status string, "
    "message string, started_at timestamp_ntz, ended_at timestamp_ntz, rows_copied bigint"
)


def make_log(seed: int):
    """A made-up activity log: weekly truncate-then-copy runs, some with a failed truncate."""
    rnd = random.Random(seed)
    rows, runs = [], []
    t = dt.datetime(2024, 1, 1, 2, 0)
    rid = 1000
    for week in range(30):
        prid = 500 + week
        empty_ok = rnd.random() > 0.3
        copy_ok = rnd.random() > 0.15
        start = t + dt.timedelta(days=7 * week)
        rows.append((rid, prid, "load_customer_dim", "EmptyTarget", "{}", "Succeeded" if empty_ok else "Failed",
                     "" if empty_ok else "bad parameter", start, start + dt.timedelta(minutes=5), None if not empty_ok else 0))
        rows.append((rid + 1, prid, "load_customer_dim", "CopyRows", "{}", "Succeeded" if copy_ok else "Failed", "",
                     start + dt.timedelta(minutes=6), None if week % 11 == 0 else start + dt.timedelta(minutes=9),
                     100 + week if copy_ok else None))
        runs.append((prid, start, empty_ok, copy_ok))
        rid += 2
    rows += rows[3:6]
    rnd.shuffle(rows)
    return rows, runs


def test_replay_matches_a_step_by_step_simulation(spark):
    rows, runs = make_log(3)
    got = runlog.replay_copies(spark.createDataFrame(rows, LOG_SCHEMA), "load_customer_dim").collect()
    copies, expected = 0, []
    for prid, start, empty_ok, copy_ok in sorted(runs, key=lambda r: (r[1], r[0])):
        copies = (0 if empty_ok else copies) + (1 if copy_ok else 0)
        expected.append((prid, start, empty_ok, copy_ok, copies))
    assert [tuple(r) for r in got] == expected


def test_failed_empty_then_copy_and_summary(spark):
    rows, runs = make_log(5)
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    hits = runlog.failed_empty_then_copy(df).collect()
    assert [r["pipeline_run_id"] for r in hits] == [p for p, _, e, c in runs if not e and c]
    summary = {r["pipeline_run_id"]: r for r in runlog.run_summary(df).collect()}
    assert all(r["activities"] == 2 for r in summary.values())
    for prid, _, empty_ok, copy_ok in runs:
        assert summary[prid]["failed"] == (not empty_ok) + (not copy_ok)
        assert summary[prid]["status"] == ("Succeeded" if empty_ok and copy_ok else "Failed")
    assert summary[500]["ended_at"] is None
    assert df.select(F.count_distinct("run_id")).first()[0] == 60


def test_exact_copies_treat_nulls_as_equal(spark):
    # Made-up rows: a row sent three times, a copy with a NULL amount, and a unique row.
    df = spark.createDataFrame(
        [("f1", "A", 10), ("f1", "A", 10), ("f1", "A", 10), ("f1", "B", None), ("f1", "B", None), ("f2", "C", 5)],
        "source_file string, product string, filled_amt bigint",
    )
    got = [tuple(r) for r in dg.exact_copies(df, ["source_file"], "filled_amt").collect()]
    assert got == [("f1", 2, 3, 20)]


def test_salted_join_spreads_the_hot_key_over_tasks(spark):
    fact, dim = skewed(spark, 11)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(fact, dim, ["key"], "inner")
        parts = joined.where(F.col("key") == "HOT").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = fact.join(dim, ["key"], "inner")
        plain_parts = plain.where(F.col("key") == "HOT").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plain_parts == 1
    assert parts >= 2
