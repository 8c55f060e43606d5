"""Upload jobs end to end over a generated warehouse folder, and the approximate key profile.

Product master rows from the small tables are written into generated
workbooks (split over two files, one with reordered headers and an extra
column) next to decoys; ingesting them must give the same rows back.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from martguard.plans import customer, uploads
from martguard.session import read_table, scratch_database
from martguard.sources import tables
from tests.conftest import data_folder
from tests.test_workbooks import CORRUPT, HEADER, make_xlsx

PRODUCT = uploads.PRODUCT_FOLDER
MAKER = uploads.MANUFACTURER_FOLDER
MAKERS = [
    ["Manufacturer", "Mfr_Code", "Country", "Active"],
    ["Vopiko제약", "M0001", "KR", 1],
    ["Tiruse Pharma", "M0002", None, 0],
]


def _master_rows(spark):
    master = spark.read.parquet(os.path.join(data_folder("sf0.001"), "product_master.parquet"))
    rows = master.select("product", "brand", "manufacturer", "atc", "ingredient").distinct().collect()
    rows = sorted(rows, key=repr)
    return [tuple(r) for r in rows if r["product"] is not None]


def _warehouse(spark, master_rows, duplicate: bool = False) -> str:
    half = len(master_rows) // 2
    first = [HEADER] + [[r[4], r[0], r[1], r[2], r[3]] for r in master_rows[:half]]
    reordered = ["Product", "ATC", "Remark", "Ingredient", "Manufacturer", "Brand"]
    second = [reordered] + [[r[0], r[3], "note", r[4], r[2], r[1]] for r in master_rows[half:]]
    if duplicate:
        second.append([master_rows[0][0], "X", None, None, None, "B"])
    files = [
        (PRODUCT + "제품마스터_2501.xlsx", make_xlsx([first])),
        (PRODUCT + "제품마스터_2502 (수정).xlsx", make_xlsx([second])),
        (PRODUCT + "~$제품마스터_2502.xlsx", b"\x00lock"),
        (PRODUCT + "broken.xlsx", CORRUPT),
        (PRODUCT + "notes.csv", b"a,b\n"),
        (MAKER + "제조사마스터_2512.xlsx", make_xlsx([MAKERS])),
        (MAKER + "제조사마스터_2601.xlsx", make_xlsx([MAKERS[:2]])),
    ]
    folder = tempfile.mkdtemp(prefix="warehouse-")
    listing = spark.createDataFrame(
        [(p, None, len(b), bytearray(b)) for p, b in files],
        "path string, modified_at timestamp_ntz, length bigint, content binary",
    )
    listing.write.parquet(os.path.join(folder, "upload_files.parquet"))
    master = spark.read.parquet(os.path.join(data_folder("sf0.001"), "product_master.parquet"))
    master.write.parquet(os.path.join(folder, "product_master.parquet"))
    return folder


@pytest.fixture(scope="module")
def master_rows(spark):
    return _master_rows(spark)


@pytest.fixture(scope="module")
def warehouse(spark, master_rows):
    return _warehouse(spark, master_rows)


def test_ingest_round_trips_master_rows(spark, warehouse, master_rows):
    rows = uploads.product_master_workbook_ingest(spark, warehouse)
    got = sorted(
        ((r["Product"], r["Brand"], r["Manufacturer"], r["ATC"], r["Ingredient"]) for r in rows.collect()), key=repr
    )
    assert got == sorted(master_rows, key=repr)
    assert {r["Create_Date"] for r in rows.collect()} == {uploads.LOAD_DATE}
    assert rows.select("source_file").distinct().count() == 2


def test_header_check_and_discovery_of_the_folder(spark, warehouse):
    names = [r["file_name"] for r in uploads.workbook_discovery(spark, warehouse).collect()]
    assert names == ["broken.xlsx", "제품마스터_2501.xlsx", "제품마스터_2502 (수정).xlsx"]
    report = {r["file_name"]: r for r in uploads.workbook_header_check(spark, warehouse).collect()}
    assert report["broken.xlsx"]["readable"] is False
    assert report["제품마스터_2502 (수정).xlsx"]["extra"] == ["Remark"]
    assert [r["file_name"] for r in uploads.first_workbook_pick(spark, warehouse).collect()] == ["broken.xlsx"]


def test_master_diff_finds_every_uploaded_product(spark, warehouse, master_rows):
    diff = {r["product"]: r for r in uploads.workbook_master_diff(spark, warehouse).collect()}
    counts = {}
    for r in master_rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert {p: r["workbook_rows"] for p, r in diff.items()} == counts
    assert all(r["in_master"] and r["files"] in (1, 2) for r in diff.values())


def _refresh(spark, folder):
    """Publish the folder's product master through a view, then refresh it from the uploads."""
    db = scratch_database(spark, "refresh_test")
    read_table(spark, folder, "product_master").write.format("parquet").saveAsTable(f"{db}.pm__v0")
    tables.publish_view(spark, f"{db}.pm", f"{db}.pm__v0")
    report = uploads.refresh_product_master(read_table(spark, folder, "upload_files"), f"{db}.pm", db)
    return report.orderBy("seq").collect(), spark.table(f"{db}.pm")


def test_refresh_publishes_unique_upload(spark, master_rows):
    seen, unique = set(), []
    for r in master_rows:
        if r[0] not in seen:
            seen.add(r[0])
            unique.append(r)
    report, published = _refresh(spark, _warehouse(spark, unique))
    assert [(r["step"], r["status"]) for r in report] == [
        ("discover", "Succeeded"),
        ("ingest", "Succeeded"),
        ("product_unique", "Succeeded"),
        ("publish", "Succeeded"),
    ]
    assert "1 files quarantined" in report[1]["message"]
    assert sorted(r["product"] for r in published.collect()) == sorted(r[0] for r in unique)


def test_refresh_stops_on_a_repeated_product(spark, master_rows):
    folder = _warehouse(spark, master_rows, duplicate=True)
    report, published = _refresh(spark, folder)
    assert [r["status"] for r in report] == ["Succeeded", "Succeeded", "Failed", "Skipped"]
    assert published.count() == read_table(spark, folder, "product_master").count()


def test_manufacturer_ingest_picks_the_first_workbook(spark, warehouse):
    rows = uploads.manufacturer_master_workbook_ingest(spark, warehouse).orderBy("row_no").collect()
    assert [(r["Manufacturer"], r["Mfr_Code"], r["Country"], r["Active"]) for r in rows] == [
        ("Vopiko제약", "M0001", "KR", "1"),
        ("Tiruse Pharma", "M0002", None, "0"),
    ]
    assert {r["source_file"] for r in rows} == {"제조사마스터_2512.xlsx"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approximate_distinct_keys_within_five_percent(spark, dataset):
    folder = data_folder(dataset)
    approx = {r["layer"]: r for r in customer.dim_key_profile_approx(spark, folder).collect()}
    exact = {r["layer"]: r for r in customer.customer_key_profile(spark, folder).collect()}
    for layer in ("cust_stage", "cust_dim"):
        a, e = approx[layer], exact[layer]
        assert (a["total_cnt"], a["null_key_cnt"]) == (e["total_cnt"], e["null_key_cnt"])
        assert abs(a["approx_distinct"] - e["distinct_cnt"]) <= 0.05 * e["distinct_cnt"]
        assert a["dup_ratio"] == pytest.approx(e["total_cnt"] / a["approx_distinct"])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_guarded_dimension_refresh_keeps_accumulated_dimension_readable(spark, dataset):
    folder = data_folder(dataset)
    db = scratch_database(spark, "guarded_job")
    read_table(spark, folder, "cust_dim").write.format("parquet").saveAsTable(f"{db}.dim__v0")
    tables.publish_view(spark, f"{db}.dim", f"{db}.dim__v0")
    stage, lines = read_table(spark, folder, "cust_stage"), read_table(spark, folder, "order_lines")
    report = customer.guarded_dimension_refresh(stage, lines, f"{db}.dim").orderBy("seq").collect()
    assert [r["step"] for r in report] == ["load", "key_unique", "no_fanout", "publish"]
    assert report[0]["status"] == "Succeeded"
    has_null = stage.where("cust_code IS NULL").count() > 0
    if has_null:
        assert [r["status"] for r in report[1:]] == ["Failed", "Skipped", "Skipped"]
        assert spark.table(f"{db}.dim").count() == read_table(spark, folder, "cust_dim").count()


def test_merged_master_keeps_the_newest_row_of_each_product(spark):
    folder = data_folder("sf0.01")
    rows = uploads.product_master_workbook_ingest(spark, folder).collect()
    files = spark.read.parquet(f"{folder}/upload_files.parquet").select("path", "modified_at").collect()
    modified = {f.path.rsplit("/", 1)[1]: f.modified_at for f in files if f.path.startswith(uploads.PRODUCT_FOLDER)}
    newest, versions = {}, {}
    for r in sorted(rows, key=lambda r: (modified[r.source_file], r.source_file.encode(), r.row_no)):
        if r.Product is not None:
            details = (r.Ingredient, r.Brand, r.Manufacturer, r.ATC)
            newest[r.Product] = (*details, r.source_file, r.row_no)
            versions.setdefault(r.Product, set()).add(details)
    merged = uploads.product_master_consolidate(spark, folder).collect()
    assert len(merged) == len(newest) > 0
    assert {r.Product: (r.Ingredient, r.Brand, r.Manufacturer, r.ATC, r.source_file, r.row_no) for r in merged} == newest
    assert {r.Product: r.versions for r in merged} == {p: len(v) for p, v in versions.items()}
