"""Workbooks in an upload folder: discovery, decoding, header checks, binding.

The input is a listing with contents (``path, length, content`` and
optionally ``modified_at``), either a table or ``binaryFile`` rows read by
:func:`read_upload_folder`. Each workbook is decoded whole inside one task by
``mapInPandas`` (a workbook cannot be split), so parallelism comes from the
number of files. Everything after decoding (header validation, binding by
name, row filters) is Spark expressions over the decoded grid.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.operators.conform import stamp_load_date
from martguard.session import parallelism, scratch_dir
from martguard.sources import xlsx

# The decoder is shipped inside each task, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(xlsx)

PRODUCT_HEADERS = ["Ingredient", "Product", "Brand", "Manufacturer", "ATC"]

GRID_SCHEMA = (
    "path string, file_name string, readable boolean, error string, "
    "header array<string>, rows array<struct<row_no:int, cells:array<string>>>"
)


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def read_upload_folder(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """List a folder's files with their bytes: ``path, modified_at, length, content``.

    ``pattern`` is an optional file-name glob applied while listing. Contents
    are read only when a later step uses ``content``, so discovery costs a
    listing. Paths are written the way ``folder`` is: a folder given without a
    URI scheme gets local paths without ``file:``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(folder)
    path = F.col("path") if ":" in folder.split("/")[0] else F.regexp_replace("path", "^file:", "")
    return df.select(path.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def candidate_files(files: DataFrame, folder: str, suffix: str = ".xlsx") -> DataFrame:
    """Rows of ``files`` that are workbook candidates, with a ``file_name`` column.

    Direct children of ``folder`` whose name ends with ``suffix`` exactly
    (case matters) and does not start with ``~$`` (Office lock files).
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    child = F.col("path").startswith(prefix) & ~rest.contains("/") & (rest != F.lit(""))
    named = files.where(child).withColumn("file_name", file_name(F.col("path")))
    return named.where(F.col("file_name").endswith(suffix) & ~F.col("file_name").startswith("~$"))


def discover_workbooks(
    files: DataFrame, folder: str, suffix: str = ".xlsx", first_only: bool = False
) -> DataFrame:
    """Workbook candidates as ``path, file_name, length``, by name in binary order.

    Contents are not opened, so corrupt files are still listed. With
    ``first_only`` only the first candidate by name is kept (no row when the
    folder has none).
    """
    found = candidate_files(files, folder, suffix).select("path", "file_name", "length").orderBy("file_name")
    return found.limit(1) if first_only else found


def first_workbook(files: DataFrame, folder: str) -> DataFrame:
    """The candidate with the smallest name, or no row when there is none."""
    return discover_workbooks(files, folder, first_only=True)


class NoWorkbookFound(RuntimeError):
    """A load needs a workbook and the upload folder has none."""


def require_workbook(candidates: DataFrame, folder: str) -> None:
    if candidates.isEmpty():
        raise NoWorkbookFound(f"no workbook to load in {folder}")


def decode_workbooks(files: DataFrame, files_per_task: int = 1) -> DataFrame:
    """Decode each file's first sheet into a grid (``GRID_SCHEMA``).

    The first row of the sheet is the header; ``rows`` holds the later rows.
    Unreadable files get ``readable = false`` and an ``error``. Decoding is
    CPU-bound, so the files are spread by path over an explicit number of
    tasks (about ``files_per_task`` files each, at most four tasks per core);
    an explicit count is kept as is by AQE rather than coalesced by bytes.
    """
    spark = files.sparkSession
    count = files.select("path").count()
    tasks = max(1, min(-(-count // files_per_task), 4 * parallelism(spark)))
    spread = files.select("path", "file_name", "content").repartition(tasks, "path")
    return spread.mapInPandas(xlsx.decode_batches, GRID_SCHEMA)


def header_check(grid: DataFrame, declared: list[str]) -> DataFrame:
    """Validate each decoded workbook's header against ``declared`` names.

    ``file_name, readable, missing, repeated, extra, data_rows, accepted``;
    lists are sorted and empty when none, NULL for unreadable files.
    ``accepted`` means readable with nothing missing or repeated.
    """
    names = F.array(*[F.lit(n) for n in declared])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(names, lambda n: ~F.exists(header, lambda h: h.eqNullSafe(n)))
    repeated = F.filter(names, lambda n: F.size(F.filter(header, lambda h: h == n)) > 1)
    extra = F.array_sort(
        F.array_distinct(F.filter(header, lambda h: h.isNotNull() & ~F.array_contains(names, h)))
    )
    data_rows = F.size(F.filter(F.col("rows"), lambda r: F.exists(r["cells"], lambda c: c.isNotNull())))
    readable = F.col("readable")
    out = grid.select(
        "*",
        F.when(readable, F.array_sort(missing)).alias("missing"),
        F.when(readable, F.array_sort(repeated)).alias("repeated"),
        F.when(readable, extra).alias("extra"),
        F.when(readable, data_rows.cast("bigint")).alias("data_rows"),
    )
    ok = readable & (F.size(F.col("missing")) == 0) & (F.size(F.col("repeated")) == 0)
    return out.withColumn("accepted", F.coalesce(ok, F.lit(False)))


HEADER_REPORT_COLUMNS = ["file_name", "readable", "missing", "repeated", "extra", "data_rows", "accepted"]


def reject_reason() -> Column:
    """Why a checked workbook is not loaded, NULL when accepted."""
    return (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(F.size("missing") > 0, F.concat(F.lit("missing headers: "), F.array_join("missing", ", ")))
        .when(F.size("repeated") > 0, F.concat(F.lit("repeated headers: "), F.array_join("repeated", ", ")))
    )


def bind_rows(grid: DataFrame, declared: list[str]) -> DataFrame:
    """Explode accepted grids into rows bound by header name.

    Output: the declared columns as text, ``source_file`` and ``row_no``.
    Rows whose declared cells are all absent are skipped.
    """
    rows = grid.select("file_name", "header", F.explode("rows").alias("r"))
    bound = rows.select(
        *[
            F.try_element_at(F.col("r.cells"), F.nullif(F.array_position(F.col("header"), F.lit(n)), F.lit(0)).cast("int")).alias(n)
            for n in declared
        ],
        F.col("file_name").alias("source_file"),
        F.col("r.row_no").alias("row_no"),
    )
    any_value = F.lit(False)
    for n in declared:
        any_value = any_value | F.col(n).isNotNull()
    return bound.where(any_value)


def read_workbooks(
    files: DataFrame, columns: list[str], extra: tuple[str, ...] | list[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Decode the given workbook files into text rows bound by header name.

    ``files`` needs ``path``, ``file_name`` and ``content``. Returns ``(rows,
    quarantine)``: ``rows`` has ``columns`` then ``extra`` as text plus
    ``source_file`` and ``row_no``, blanks as NULL; a file lacking or
    repeating a wanted header, or not a workbook, goes to ``quarantine``.
    """
    wanted = list(columns) + list(extra)
    checked = header_check(decode_workbooks(files), wanted).withColumn("reason", reject_reason())
    # Written once, so that rows and quarantine don't decode every file again.
    decoded = scratch_dir(files.sparkSession, "decoded_workbooks")
    checked.write.parquet(decoded)
    checked = files.sparkSession.read.schema(checked.schema).parquet(decoded)
    rows = bind_rows(checked.where("accepted"), wanted)
    return rows, checked.where(~F.col("accepted")).select("path", "file_name", "reason")


def ingest_workbooks(
    files: DataFrame, folder: str, declared: list[str], load_date: int
) -> tuple[DataFrame, DataFrame]:
    """Discovered workbooks to all-text rows under ``declared`` names, stamped with ``load_date``.

    Returns ``(rows, quarantine)``: ``rows`` has the declared columns,
    ``Create_Date``, ``source_file`` and ``row_no``; ``quarantine`` lists
    unreadable or rejected files with a ``reason``. No type is inferred.
    """
    rows, quarantine = read_workbooks(candidate_files(files, folder), declared)
    stamped = stamp_load_date(rows, load_date)
    return stamped.select(*declared, "Create_Date", "source_file", "row_no"), quarantine
