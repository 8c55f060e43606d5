"""Tables that readers see change together.

Every version of a table is kept in ``<name>_versions``, and readers query
the view ``<name>``, which shows the version released last. One row in
``releases`` switches all views of a database at once, so nobody ever joins a new
master to an old fact. A version that is not released is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.sources import tables


def new_version() -> str:
    return uuid.uuid4().hex


def has_release(spark: SparkSession, database: str) -> bool:
    return spark.catalog.tableExists(f"{database}.releases") and not spark.table(f"{database}.releases").isEmpty()


def stage(df: DataFrame, database: str, name: str, version: str) -> DataFrame:
    """Write ``df`` as a version of the table ``name``, unseen by readers; returns it as written."""
    spark, store = df.sparkSession, f"{database}.{name}_versions"
    df.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").format("parquet").saveAsTable(store)
    return spark.table(store).where(F.col("version") == version).drop("version")


def release(spark: SparkSession, database: str, names: list[str], version: str) -> None:
    """Let the readers of all ``names`` see ``version``."""
    releases = f"{database}.releases"
    if not spark.catalog.tableExists(releases):
        spark.sql(f"CREATE TABLE {releases} (number BIGINT, version STRING) USING parquet")
    for name in names:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{c}`" for c in spark.table(f"{database}.{name}_versions").columns if c != "version")
            spark.sql(
                f"CREATE VIEW {database}.{name} AS SELECT {columns} FROM {database}.{name}_versions "
                f"WHERE version = (SELECT max_by(version, number) FROM {releases})"
            )
    number = (spark.table(releases).agg(F.max("number")).first()[0] or 0) + 1
    # One row is one file, which appears whole or not at all.
    tables.append_table(spark.createDataFrame([(number, version)], "number bigint, version string"), releases)
