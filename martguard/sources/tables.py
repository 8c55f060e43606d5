"""Table scans and writers: create, empty, append, refresh, rebuild, publish.

Plain Parquet tables have no atomic overwrite: a failed overwrite can leave
a table empty or missing. :func:`full_refresh` and :func:`rebuild_table`
therefore promise idempotence only; :func:`guarded_refresh` is the safe path,
writing each load as a new version table and repointing a view only after
the checks passed on the written data. Writers refuse view targets, which
Spark would otherwise replace silently.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TargetError(ValueError):
    """The named target does not exist, is a view, or cannot take the write."""


class EmptyInputError(ValueError):
    """A refresh was asked to replace a table with nothing."""


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table or view, or a Parquet path, with all or some columns."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(*columns) if columns else df


def _table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def require_table(spark: SparkSession, name: str) -> None:
    """Raise unless ``name`` is an existing table (not a view)."""
    kind = _table_type(spark, name)
    if kind is None:
        raise TargetError(f"{name}: no such table")
    if kind.upper() in ("VIEW", "TEMPORARY"):
        raise TargetError(f"{name}: is a view, not a table")


def refuse_view(spark: SparkSession, name: str) -> None:
    kind = _table_type(spark, name)
    if kind is not None and kind.upper() in ("VIEW", "TEMPORARY"):
        raise TargetError(f"{name}: is a view, not a table")


def create_table(spark: SparkSession, name: str, schema: T.StructType, replace: bool = True) -> None:
    """Drop and recreate an empty Parquet table with ``schema``."""
    refuse_view(spark, name)
    if replace:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    spark.catalog.createTable(name, source="parquet", schema=schema)


def truncate_tables(spark: SparkSession, *names: str) -> None:
    """Empty each named table, keeping its schema.

    Names are bound as identifiers, never spliced into SQL. Every name is
    checked before anything is emptied, so an unknown name, a view or a table
    whose files Spark does not manage changes nothing.
    """
    if not names:
        raise TargetError("no table named")
    for name in names:
        require_table(spark, name)
        if spark.catalog.getTable(name).tableType != "MANAGED":
            raise TargetError(f"{name}: is an external table")
    for name in names:
        spark.sql("TRUNCATE TABLE IDENTIFIER(:t)", args={"t": name})


def _by_name(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    cols = spark.table(target).columns
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise TargetError(f"{target}: input lacks columns {missing}")
    return df.select(*cols)


def append_table(df: DataFrame, target: str) -> int:
    """Append every row of ``df`` to ``target`` without de-duplicating.

    Columns bind by name. Returns the rows written, counted while writing.
    Running it k times leaves k copies, the behaviour of a load whose emptying
    step failed.
    """
    spark = df.sparkSession
    require_table(spark, target)
    obs = Observation("append_rows")
    _by_name(spark, df, target).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(target)
    return int(obs.get["rows"])


def full_refresh(df: DataFrame, target: str, allow_empty: bool = False) -> int:
    """Replace the contents of ``target`` with ``df`` in one step.

    One run repairs any accumulated copies and a rerun changes nothing. An
    empty input is refused unless ``allow_empty``; the target then keeps its
    rows. Returns the rows written.
    """
    spark = df.sparkSession
    require_table(spark, target)
    if not allow_empty and df.isEmpty():
        raise EmptyInputError(f"{target}: refusing to replace the table with an empty input")
    obs = Observation("refresh_rows")
    _by_name(spark, df, target).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
        target, overwrite=True
    )
    return int(obs.get["rows"])


def rebuild_table(
    df: DataFrame, target: str, partition_by: list[str] | None = None, allow_empty: bool = False
) -> None:
    """Regenerate a derived table in full from ``df``, taking its schema.

    An empty input never replaces an existing table unless ``allow_empty``;
    the table then keeps its rows.
    """
    spark = df.sparkSession
    refuse_view(spark, target)
    if not allow_empty and spark.catalog.tableExists(target) and df.isEmpty():
        raise EmptyInputError(f"{target}: refusing to rebuild the table from an empty input")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rebuild_partition(df: DataFrame, target: str, column: str, value: str) -> None:
    """Replace exactly one partition ``column = value`` of ``target`` with ``df``.

    A static partition overwrite: other partitions are untouched, and the
    partition is emptied even when ``df`` has no rows for it.
    """
    spark = df.sparkSession
    require_table(spark, target)
    cols = [c for c in spark.table(target).columns if c != column]
    view = "_mg_part_" + uuid.uuid4().hex[:12]
    df.where(F.col(column) == F.lit(value)).select(*cols).createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in cols)
        spark.sql(
            f"INSERT OVERWRITE TABLE IDENTIFIER(:t) PARTITION (`{column}` = {_sql_string(value)}) "
            f"SELECT {select} FROM IDENTIFIER(:v)",
            args={"t": target, "v": view},
        )
    finally:
        spark.catalog.dropTempView(view)


def replace_partitions(df: DataFrame, target: str) -> None:
    """Replace the partitions of ``target`` that ``df`` has rows for; all others stay as stored.

    Columns bind by name. Running it again with the same rows changes nothing,
    so a load that broke off is repeated, not repaired.
    """
    spark = df.sparkSession
    require_table(spark, target)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    # Inserting into a catalog table follows the session's setting, not an option of the writer.
    spark.conf.set(mode, "dynamic")
    try:
        _by_name(spark, df, target).write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set(mode, before)


@dataclass
class Step:
    seq: int
    step: str
    status: str
    message: str


STEP_SCHEMA = "seq int, step string, status string, message string"

Check = Callable[[DataFrame], DataFrame]


def _run_checks(checks: list[tuple[str, Check]], version: DataFrame, steps: list[Step]) -> bool:
    for name, check in checks:
        row = check(version).first()
        passed = bool(row["passed"])
        steps.append(Step(len(steps) + 1, name, "Succeeded" if passed else "Failed", row["message"]))
        if not passed:
            return False
    return True


def step_report(spark: SparkSession, steps: list[Step], names: list[str]) -> DataFrame:
    """Rows for the steps run, then ``Skipped`` for the rest of ``names``."""
    done = {s.step for s in steps}
    rows = [(s.seq, s.step, s.status, s.message) for s in steps]
    for name in names:
        if name not in done:
            rows.append((len(rows) + 1, name, "Skipped", "an earlier step failed"))
    return spark.createDataFrame(rows, STEP_SCHEMA)


def publish_view(spark: SparkSession, view: str, table: str) -> None:
    """Point the persistent view ``view`` at ``table``; readers switch at once."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_name(view)} AS SELECT * FROM {_quote_name(table)}")


def publish_version(df: DataFrame, view: str) -> str:
    """Write ``df`` as a new table beside ``view``, then point the view at it. Returns the table's name."""
    version = f"{view}__v{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(version)
    publish_view(df.sparkSession, view, version)
    return version


def _quote_name(name: str) -> str:
    parts = name.split(".")
    if not all(re.fullmatch(r"[A-Za-z0-9_]+", p) for p in parts):
        raise TargetError(f"{name}: not a plain table name")
    return ".".join(f"`{p}`" for p in parts)


def guarded_refresh(
    df: DataFrame,
    view: str,
    checks: list[tuple[str, Check]],
    load_step: str = "load",
    publish_step: str = "publish",
) -> DataFrame:
    """Load ``df`` as a new version, check the written data, publish on success.

    ``view`` is what readers query; it moves to the new version table only
    when the load and every check succeed. Returns one row per step (``seq,
    step, status, message``); after the first failure later steps are
    ``Skipped`` and readers still see the previous version.
    """
    spark = df.sparkSession
    names = [load_step] + [n for n, _ in checks] + [publish_step]
    steps: list[Step] = []
    version = f"{view}__v{uuid.uuid4().hex[:12]}"
    if df.isEmpty():
        steps.append(Step(1, load_step, "Failed", "staging is empty"))
        return step_report(spark, steps, names)
    try:
        obs = Observation("version_rows")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(version)
        steps.append(Step(1, load_step, "Succeeded", f"wrote {obs.get['rows']} rows to {version}"))
    except Exception as exc:
        steps.append(Step(1, load_step, "Failed", f"write failed: {type(exc).__name__}"))
        return step_report(spark, steps, names)
    if not _run_checks(checks, spark.table(version), steps):
        spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": version})
        return step_report(spark, steps, names)
    publish_view(spark, view, version)
    steps.append(Step(len(steps) + 1, publish_step, "Succeeded", f"{view} now reads {version}"))
    return step_report(spark, steps, names)
