"""Streams: results equal the batch answer, and restarts neither lose nor repeat rows.

Deliveries are small made-up Parquet files written one at a time into a
source folder. A restart is tested twice: by starting again after new files
arrive, and by deleting the last commit marker so the last batch is replayed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martguard.plans.streams import read_sink
from martguard.streaming import streams as st

RAW_SCHEMA = (
    "datekey string, product string, manufacturer string, region string, filled_qty bigint, "
    "filled_amt bigint, source_file string, loaded_at timestamp_ntz"
)


ORPHANS = "product string, manufacturer string, amt long, orphan_rows long, first_loaded_at timestamp_ntz"

T0 = dt.datetime(2025, 2, 1, 1, 0)
BATCH1 = [
    ("20250101", "A 정", "M1", "서울", 1, 100, "f1.csv", T0),
    ("20250101", "B 정", "M2", "부산", 2, 200, "f1.csv", T0),
    ("2025-01-01", "A 정", "M1", "서울", 1, 50, "f1.csv", T0),
    ("20250101", None, "M1", "서울", 1, 10, "f1.csv", T0),
]
BATCH2 = [
    ("20250201", "A 정", "M1", "서울", 3, 300, "f2.csv", T0 + dt.timedelta(days=30)),
    ("20250201", "X 정", None, "서울", 1, None, "f2.csv", T0 + dt.timedelta(days=30)),
    ("202502", "A 정", "M1", "서울", 1, 70, "f2.csv", T0 + dt.timedelta(days=30)),
]
BATCH3 = [
    ("20250101", "A 정", "M1", "서울", 1, 100, "f1.csv", T0),
    ("20250101", "X 정", "M9", "대구", 1, 40, "f1_rev.csv", T0 + dt.timedelta(days=90)),
    (None, "A 정", "M1", "서울", 1, 5, "f3.csv", T0 + dt.timedelta(days=90)),
]


@pytest.fixture()
def source(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    count = {"n": 0}
    schema = spark.createDataFrame([], RAW_SCHEMA).schema

    def land(rows):
        count["n"] += 1
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_tmp{count['n']}")
        part = [f for f in os.listdir(f"{folder}/_tmp{count['n']}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{count['n']}/{part}", f"{folder}/delivery_{count['n']:03d}.parquet")

    return folder, land, schema


def _stream(spark, folder, schema):
    return st.read_stream(spark, folder, "delivery_*.parquet", schema)


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


def _valid(rows):
    return [r for r in rows if r[1] is not None and r[0] is not None and len(r[0]) == 8 and r[0].isdigit()]


def test_ingest_survives_restarts_without_loss_or_duplicates(spark, source):
    folder, land, schema = source
    out = tempfile.mkdtemp(prefix="ingest-")
    valid = st.StreamPaths(f"{out}/valid", f"{out}/ck/valid")
    bad = st.StreamPaths(f"{out}/bad", f"{out}/ck/bad")
    land(BATCH1)
    land(BATCH2)
    st.ingest_market_stream(_stream(spark, folder, schema), valid, bad)
    land(BATCH3)
    st.ingest_market_stream(_stream(spark, folder, schema), valid, bad)
    _drop_last_commit(valid.checkpoint)
    _drop_last_commit(bad.checkpoint)
    st.ingest_market_stream(_stream(spark, folder, schema), valid, bad)

    table = read_sink(spark, valid.output, RAW_SCHEMA)
    expected = _valid(BATCH1 + BATCH2 + BATCH3)
    got = sorted((r["datekey"], r["product"], r["filled_amt"], r["source_file"]) for r in table.collect())
    assert got == sorted((r[0], r[1], r[5], r[6]) for r in expected)
    reasons = sorted(r["reason"] for r in spark.read.parquet(bad.output).collect())
    assert reasons == ["malformed datekey", "malformed datekey", "missing datekey", "missing product"]


def test_unclassified_share_updates_late_months(spark, source):
    folder, land, schema = source
    out = tempfile.mkdtemp(prefix="share-")
    paths = st.StreamPaths(f"{out}/share", f"{out}/ck")
    master = spark.createDataFrame([("A 정", "C01"), ("B 정", "C99")], "product string, atc string")
    mapping = spark.createDataFrame([("C01", "단일제")], "atc string, item_class_group string")
    land(BATCH1)
    st.unclassified_share_stream(_stream(spark, folder, schema), master, mapping, paths)
    first = {r["datekey"]: r for r in st.latest_result(spark, paths.output, "datekey string, unclassified_amt long, total_amt long").collect()}
    assert (first["20250101"]["unclassified_amt"], first["20250101"]["total_amt"]) == (210, 310)
    land(BATCH2)
    land(BATCH3)
    st.unclassified_share_stream(_stream(spark, folder, schema), master, mapping, paths)
    _drop_last_commit(paths.checkpoint)
    st.unclassified_share_stream(_stream(spark, folder, schema), master, mapping, paths)
    final = {r["datekey"]: r for r in st.latest_result(spark, paths.output, "datekey string, unclassified_amt long, total_amt long").collect()}
    assert (final["20250101"]["unclassified_amt"], final["20250101"]["total_amt"]) == (250, 450)
    assert (final["20250201"]["unclassified_amt"], final["20250201"]["total_amt"]) == (None, 300)
    assert final[None]["total_amt"] == 5


def test_orphan_watch_counts_each_row_once(spark, source):
    folder, land, schema = source
    out = tempfile.mkdtemp(prefix="orphans-")
    paths = st.StreamPaths(f"{out}/orphans", f"{out}/ck")
    master = spark.createDataFrame([("A 정",), ("B 정",)], "product string")
    land(BATCH1)
    land(BATCH2)
    st.orphan_watch_stream(_stream(spark, folder, schema), master, paths)
    land(BATCH3)
    st.orphan_watch_stream(_stream(spark, folder, schema), master, paths)
    _drop_last_commit(paths.checkpoint)
    st.orphan_watch_stream(_stream(spark, folder, schema), master, paths)
    got = {(r["product"], r["manufacturer"]): r for r in st.latest_result(spark, paths.output, ORPHANS).collect()}
    assert set(got) == {(None, "M1"), ("X 정", None), ("X 정", "M9")}
    assert (got[("X 정", None)]["amt"], got[("X 정", None)]["orphan_rows"]) == (None, 1)
    assert got[("X 정", "M9")]["first_loaded_at"] == T0 + dt.timedelta(days=90)


def test_order_view_stream_replays_a_batch_in_place(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    schema = "order_no string, line_no int, cust_code string, order_date date, qty bigint, amt bigint"
    day = dt.date(2025, 1, 1)
    batches = [
        [("O1", 1, "C1", day, 1, 10), ("O1", 2, None, day, 1, 20)],
        [("O2", 1, "C2", day, 2, 30), ("O2", 1, "C2", day, 2, 30), ("O3", 1, "C9", day, 1, 5)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_t{i}")
        part = [f for f in os.listdir(f"{folder}/_t{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_t{i}/{part}", f"{folder}/lines_{i}.parquet")
    dim = spark.createDataFrame(
        [("C1", "n1", "R1"), ("C1", "n1", "R1"), ("C2", "n2", "R2")], "cust_code string, cust_name string, region string"
    )
    out = tempfile.mkdtemp(prefix="view-")
    paths = st.StreamPaths(f"{out}/view", f"{out}/ck")
    stream = st.read_stream(spark, folder, "lines_*.parquet", spark.createDataFrame([], schema).schema)
    st.order_view_stream(stream, dim, paths)
    _drop_last_commit(paths.checkpoint)
    st.order_view_stream(st.read_stream(spark, folder, "lines_*.parquet", spark.createDataFrame([], schema).schema), dim, paths)
    got = sorted((r["order_no"], r["line_no"], r["cust_name"]) for r in spark.read.parquet(paths.output).collect())
    assert got == [("O1", 1, "n1"), ("O1", 1, "n1"), ("O2", 1, "n2"), ("O2", 1, "n2")]
    assert spark.read.parquet(paths.output).where(F.col("cust_code").isNull()).count() == 0


def test_streams_read_tables_stored_as_part_files(spark, tmp_path):
    from martguard.plans import streams
    from tests.conftest import data_folder

    for name in ("rx_sales_raw", "order_lines", "product_master", "atc_class_map", "cust_dim"):
        table = spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.rx_sales_stream_ingest, streams.orphan_watch_stream, streams.order_view_stream, streams.unclassified_share_stream):
        whole = job(spark, data_folder("sf0.001"))
        assert sorted(map(repr, job(spark, str(tmp_path)).collect())) == sorted(map(repr, whole.collect())), job.__name__


def test_rows_delivered_again_are_kept_once(spark, source):
    folder, land, schema = source
    out = tempfile.mkdtemp(prefix="unique-")
    paths = st.UniquePaths(f"{out}/table", f"{out}/aside", f"{out}/progress", f"{out}/ck")

    def run():
        st.unique_rows_stream(_stream(spark, folder, schema), "loaded_at", paths)

    # BATCH3 repeats a row of BATCH1, and the last deliveries repeat rows or are new but long overdue.
    overdue = ("20250101", "C 정", None, "서울", 1, 1, "f1.csv", T0)
    timeless = ("20250101", "D 정", None, None, None, None, "f9.csv", None)
    deliveries = [BATCH1 + BATCH1[:1], BATCH3, [BATCH1[1], overdue, timeless], [overdue, timeless, BATCH3[1]]]
    for rows in deliveries:
        land(rows)
        run()
    _drop_last_commit(paths.checkpoint)
    run()
    assert st.read_batches(spark, paths.aside, schema).count() == 3
    expected = sorted({r for rows in deliveries for r in rows}, key=repr)
    for _ in range(2):
        table = st.settle_rows_aside(spark, schema, paths)
        assert sorted((tuple(r) for r in table.collect()), key=repr) == expected
    land(BATCH1 + BATCH3)
    run()
    assert st.settle_rows_aside(spark, schema, paths).count() == len(expected)
