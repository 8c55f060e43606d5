"""Master-data workbooks from the upload folder: discover, validate, ingest, publish.

Each job takes the session and the folder holding ``upload_files`` (a listing
of the upload area with file contents) and, where needed, ``product_master``.
Workbooks are decoded on executors; no column type is ever inferred.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.operators.gates import check_key_unique
from martguard.session import read_table, scratch_database
from martguard.sources import tables
from martguard.sources import workbooks as wb

log = logging.getLogger(__name__)

PRODUCT_FOLDER = "/landing/upload/master/product/"
MANUFACTURER_FOLDER = "/landing/upload/master/manufacturer/"
MANUFACTURER_HEADERS = ["Manufacturer", "Mfr_Code", "Country", "Active"]
LOAD_DATE = 251231

WORKBOOK_DISCOVERY_SQL = f"""
WITH f AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name,
                  substr(path, {len(PRODUCT_FOLDER) + 1}) AS rest
           FROM upload_files WHERE starts_with(path, '{PRODUCT_FOLDER}'))
SELECT path, file_name, length FROM f
WHERE rest <> '' AND NOT contains(rest, '/') AND ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$')
ORDER BY file_name
"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def workbook_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Product master workbooks waiting in the upload folder, lock files and other types skipped."""
    return wb.discover_workbooks(_files(spark, folder), PRODUCT_FOLDER)


FIRST_WORKBOOK_PICK_SQL = WORKBOOK_DISCOVERY_SQL + " LIMIT 1"


def first_workbook_pick(spark: SparkSession, folder: str) -> DataFrame:
    """The one workbook a single-file load reads: the first candidate by name."""
    return wb.first_workbook(_files(spark, folder), PRODUCT_FOLDER)


def workbook_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate workbook: readable, missing/repeated/extra headers, data rows, accepted."""
    grid = wb.decode_workbooks(wb.candidate_files(_files(spark, folder), PRODUCT_FOLDER))
    return wb.header_check(grid, wb.PRODUCT_HEADERS).select(*wb.HEADER_REPORT_COLUMNS)


def _ingest_products(files: DataFrame, db: str) -> str:
    wb.require_workbook(wb.discover_workbooks(files, PRODUCT_FOLDER), PRODUCT_FOLDER)
    rows, quarantine = wb.ingest_workbooks(files, PRODUCT_FOLDER, wb.PRODUCT_HEADERS, LOAD_DATE)
    staging = f"{db}.stg_product_master"
    rows.write.format("parquet").saveAsTable(staging)
    quarantine.write.format("parquet").saveAsTable(f"{db}.quarantine_product_master")
    return staging


def product_master_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded product workbooks as all-text staging rows under the declared headers.

    Unreadable or rejected files load nothing and are written to a quarantine
    table with their reason. Returns the staging table as written.
    """
    db = scratch_database(spark, "product_master_workbook_ingest")
    return spark.table(_ingest_products(_files(spark, folder), db))


def manufacturer_master_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the manufacturer master workbook, chosen inside the job, into staging.

    The first workbook by name in the manufacturer folder is read (the job
    fails clearly when there is none), bound by header name, kept as text and
    stamped with the load date.
    """
    files = _files(spark, folder)
    first = wb.first_workbook(files, MANUFACTURER_FOLDER).select("path")
    wb.require_workbook(first, MANUFACTURER_FOLDER)
    chosen = files.join(first, ["path"], "left_semi")
    rows, quarantine = wb.ingest_workbooks(chosen, MANUFACTURER_FOLDER, MANUFACTURER_HEADERS, LOAD_DATE)
    db = scratch_database(spark, "manufacturer_master_workbook_ingest")
    staging = f"{db}.stg_manufacturer_master"
    rows.write.format("parquet").saveAsTable(staging)
    quarantine.write.format("parquet").saveAsTable(f"{db}.quarantine_manufacturer_master")
    return spark.table(staging)


def workbook_master_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the uploaded workbooks against the staged master: which are still missing."""
    rows, _ = wb.ingest_workbooks(_files(spark, folder), PRODUCT_FOLDER, wb.PRODUCT_HEADERS, LOAD_DATE)
    master = read_table(spark, folder, "product_master").select("product").distinct()
    per_product = rows.where(F.col("Product").isNotNull()).groupBy(F.col("Product").alias("product")).agg(
        F.count(F.lit(1)).alias("workbook_rows"), F.count_distinct("source_file").alias("files")
    )
    known = master.withColumn("in_master", F.lit(True))
    out = per_product.join(known, ["product"], "left")
    return out.select("product", "workbook_rows", "files", F.coalesce("in_master", F.lit(False)).alias("in_master"))


def product_master_consolidate(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """One current row per product from overlapping monthly workbooks, the newest workbook winning.

    A product's row is taken whole from the file modified last (ties: the
    greatest name), there from its last line; ``versions`` counts its
    different rows over all files. Rejected files go to a quarantine table. The
    merged master is written to ``database``, or to a new scratch database.
    """
    db = database or scratch_database(spark, "product_master_consolidate")
    files = _files(spark, folder)
    staged = spark.table(_ingest_products(files, db))
    modified = wb.candidate_files(files.select("path", "modified_at"), PRODUCT_FOLDER)
    modified = modified.groupBy(F.col("file_name").alias("source_file")).agg(F.max("modified_at").alias("_modified"))
    details = ["Ingredient", "Brand", "Manufacturer", "ATC"]
    merged = (
        staged.where(F.col("Product").isNotNull())
        .join(modified, ["source_file"], "left")
        .groupBy("Product")
        .agg(
            F.max_by(F.struct(*details, "source_file", "row_no"), F.struct("_modified", "source_file", "row_no")).alias("_row"),
            F.count_distinct(F.struct(*details)).alias("versions"),
        )
        .select("_row.Ingredient", "Product", "_row.Brand", "_row.Manufacturer", "_row.ATC", "_row.source_file", "_row.row_no", "versions")
    )
    target = f"{db}.product_master_merged"
    tables.rebuild_table(merged, target)
    return spark.table(target)


def refresh_product_master(files: DataFrame, view: str, database: str) -> DataFrame:
    """From uploaded workbooks to the published product master, one reported step at a time.

    Steps: discover, ingest (staging and quarantine tables in ``database``),
    product_unique, publish. Readers query ``view``, which moves to the
    ingested rows only when every step succeeds; otherwise it keeps showing
    the previous master. Returns one row per step.
    """
    spark = files.sparkSession
    names = ["discover", "ingest", "product_unique", "publish"]
    steps: list[tables.Step] = []

    found = wb.candidate_files(files, PRODUCT_FOLDER).count()
    if found == 0:
        steps.append(tables.Step(1, "discover", "Failed", "no workbook in the upload folder"))
        return tables.step_report(spark, steps, names)
    steps.append(tables.Step(1, "discover", "Succeeded", f"{found} workbooks"))

    staging = _ingest_products(files, database)
    ingested = spark.table(staging)
    loaded = ingested.count()
    rejected = spark.table(f"{database}.quarantine_product_master").count()
    if loaded == 0:
        steps.append(tables.Step(2, "ingest", "Failed", f"no data rows; {rejected} files quarantined"))
        return tables.step_report(spark, steps, names)
    steps.append(tables.Step(2, "ingest", "Succeeded", f"{loaded} rows; {rejected} files quarantined"))

    check = check_key_unique(ingested, ["Product"], "stg_product_master").first()
    steps.append(tables.Step(3, "product_unique", "Succeeded" if check["passed"] else "Failed", check["message"]))
    if not check["passed"]:
        return tables.step_report(spark, steps, names)

    version = f"{database}.product_master__v{uuid.uuid4().hex[:12]}"
    ingested.select(
        F.col("Product").alias("product"),
        F.col("Brand").alias("brand"),
        F.col("Manufacturer").alias("manufacturer"),
        F.col("ATC").alias("atc"),
        F.col("Ingredient").alias("ingredient"),
        F.col("Create_Date").alias("create_date"),
        "source_file",
    ).write.format("parquet").saveAsTable(version)
    tables.publish_view(spark, view, version)
    steps.append(tables.Step(4, "publish", "Succeeded", f"{view} now reads {version}"))
    return tables.step_report(spark, steps, names)
