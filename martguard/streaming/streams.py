"""Structured Streaming jobs: ingest deliveries, watch orphans, keep shares current, enrich orders.

Every stream reads Parquet files as they land in a source folder, keeps its
progress and state in a checkpoint folder, and writes through a sink that
makes a restart neither lose nor repeat output:

* row outputs use the Parquet file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* aggregates run in ``complete`` mode and every batch writes its result to a
  folder of its own; readers take the newest one that is whole;
* the order enrichment joins each micro-batch in ``foreachBatch`` and
  overwrites that batch's own folder, so a replay replaces its output.

Static lookups are broadcast only after a count proves they are small; a
larger dimension is joined per micro-batch with the skew-safe salted join.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martguard.functions import parse_yyyymmdd
from martguard.operators.joins import fits_broadcast, salted_join
from martguard.session import parallelism


@dataclass
class StreamPaths:
    """Where a stream keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def read_stream(
    spark: SparkSession, source: str, pattern: str | None, schema: T.StructType, bytes_per_batch: str | None = None
) -> DataFrame:
    """Parquet files in ``source`` in arrival order, all of them or those named like ``pattern``.

    A batch takes every file that has arrived, or about ``bytes_per_batch`` (such as ``"50g"``).
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(source)


#: Tasks over which the rows of one key are spread when a lookup is too large to broadcast.
STREAM_SALTS = 16


def _lookup(stream: DataFrame, static: DataFrame, keys: list[str], how: str) -> DataFrame:
    if fits_broadcast(static):
        return stream.join(F.broadcast(static), keys, how)
    row = F.pmod(F.xxhash64(*stream.columns), F.lit(STREAM_SALTS)).cast("int")
    copies = static.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1))))
    return stream.withColumn("_salt", row).join(copies, [*keys, "_salt"], how).drop("_salt")


def _run(queries: list) -> None:
    """Wait for every query to drain the available files, then release them."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _result_of_each_batch(target: str):
    """Write every batch's full result to a folder of its own, so readers always have a whole one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/_batch={batch_id:012d}")

    return write


def latest_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest result that was written in full; no rows before the first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_batch=*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(status.getPath().getParent().toString() for status in done or ())
    return spark.read.schema(schema).parquet(folders[-1]) if folders else spark.createDataFrame([], schema)


# --- ingest ----------------------------------------------------------------------

def invalid_reason() -> F.Column:
    return (
        F.when(F.col("product").isNull(), F.lit("missing product"))
        .when(F.col("datekey").isNull(), F.lit("missing datekey"))
        .when(parse_yyyymmdd("datekey").isNull(), F.lit("malformed datekey"))
    )


def ingest_market_stream(stream: DataFrame, valid: StreamPaths, quarantine: StreamPaths) -> None:
    """Append valid rows to a table partitioned by datekey, the rest to quarantine with a reason.

    A row is valid when its datekey is eight digits forming a calendar date
    and its product is present. Runs until the available files are done.
    """
    reason = invalid_reason()
    good = stream.where(reason.isNull())
    bad = stream.withColumn("reason", reason).where(F.col("reason").isNotNull())
    queries = [
        good.writeStream.format("parquet")
        .partitionBy("datekey")
        .option("path", valid.output)
        .option("checkpointLocation", valid.checkpoint)
        .trigger(availableNow=True)
        .start(),
        bad.writeStream.format("parquet")
        .option("path", quarantine.output)
        .option("checkpointLocation", quarantine.checkpoint)
        .trigger(availableNow=True)
        .start(),
    ]
    _run(queries)


# --- rows that arrive more than once ---------------------------------------------------

#: How long an arrived row is remembered, in event time.
REMEMBERED = "60 days"


@dataclass
class UniquePaths:
    """Where a stream of unique rows keeps its table, the rows set aside, its progress and its checkpoint."""

    table: str
    aside: str
    progress: str
    checkpoint: str


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches below ``path`` with their ``_batch``; none before the first was written."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = T.StructType([*schema.fields, T.StructField("_batch", T.StringType())])
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _without(rows: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that differ from every known one in some column; two NULLs are equal."""
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in columns])
    return rows.join(known, same, "left_anti")


def unique_rows_stream(stream: DataFrame, event_time: str, paths: UniquePaths, remembered: str = REMEMBERED) -> None:
    """Keep each arriving row once, comparing it only with rows that are still remembered.

    Copies of a row are equal in all columns, ``event_time`` included. The
    newest time of earlier batches less ``remembered`` is the limit: a row from
    before it goes to ``aside``, any other is compared with the rows
    of the table from that limit on, so the work of a batch does not grow with
    the table. Rows without a time always count as remembered. Every batch
    writes folders of its own, which a replay replaces.
    """
    spark, columns, schema = stream.sparkSession, stream.columns, stream.schema
    when = T.StructType([T.StructField("newest", schema[event_time].dataType)])

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"_batch={batch_id:012d}"
        earlier = F.col("_batch") < own.removeprefix("_batch=")
        newest = read_batches(spark, paths.progress, when).where(earlier).agg(F.max("newest")).first()[0]
        limit = F.lit(newest).cast(when["newest"].dataType) - F.expr(f"INTERVAL {remembered}")
        late = F.coalesce(F.col(event_time) < limit, F.lit(False))
        rows = batch.dropDuplicates()
        table = read_batches(spark, paths.table, schema).where(earlier & ~late).select(*columns)
        _without(rows.where(~late), table, columns).write.mode("overwrite").parquet(f"{paths.table}/{own}")
        rows.where(late).write.mode("overwrite").parquet(f"{paths.aside}/{own}")
        batch.agg(F.max(event_time).alias("newest")).write.mode("overwrite").parquet(f"{paths.progress}/{own}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run([query])


def settle_rows_aside(spark: SparkSession, schema: T.StructType, paths: UniquePaths) -> DataFrame:
    """Add the rows set aside that the table lacks, and return the table.

    A row already added is in the table, so settling again, or after a crash, adds nothing twice.
    """
    columns = schema.names
    aside = read_batches(spark, paths.aside, schema).select(*columns).dropDuplicates()
    missing = _without(aside, read_batches(spark, paths.table, schema).select(*columns), columns)
    missing.write.parquet(f"{paths.table}/_batch=settled-{uuid.uuid4().hex}")
    return read_batches(spark, paths.table, schema).select(*columns)


# --- running aggregates --------------------------------------------------------------

def unclassified_share_stream(
    stream: DataFrame, master: DataFrame, mapping: DataFrame, paths: StreamPaths
) -> None:
    """Keep per-month unclassified and total money current as rows arrive.

    Each row is classified by stream-static left joins; the state is one row
    per month key, with no watermark, so revision rows months late still land
    in their month.
    """
    classified = _lookup(stream, master.select("product", "atc"), ["product"], "left")
    classified = _lookup(classified, mapping.select("atc", "item_class_group"), ["atc"], "left")
    sums = classified.groupBy("datekey").agg(
        F.sum(F.when(F.col("item_class_group").isNull(), F.col("filled_amt"))).alias("unclassified_amt"),
        F.sum("filled_amt").alias("total_amt"),
    )
    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(_result_of_each_batch(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run([query])


def orphan_watch_stream(stream: DataFrame, master: DataFrame, paths: StreamPaths) -> None:
    """Running amount, row count and first arrival per orphan (product, manufacturer)."""
    known = master.where(F.col("product").isNotNull()).select("product").distinct().withColumn("_known", F.lit(True))
    marked = _lookup(stream, known, ["product"], "left")
    orphans = marked.where(F.col("_known").isNull())
    sums = orphans.groupBy("product", "manufacturer").agg(
        F.sum("filled_amt").alias("amt"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(_result_of_each_batch(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run([query])


# --- enrichment ----------------------------------------------------------------------

ORDER_VIEW_COLUMNS = ["order_no", "line_no", "cust_code", "cust_name", "region", "order_date", "qty", "amt"]


def order_view_stream(stream: DataFrame, dim: DataFrame, paths: StreamPaths) -> None:
    """Join arriving order lines to every customer dimension row with their code.

    Each micro-batch is joined as a batch and written to ``batch=<id>`` under
    the output folder with overwrite, so a replayed batch replaces its own
    rows. A micro-batch is often one delivery file in a few partitions while
    the join multiplies its rows, so the lines are first spread by order line
    over the cluster's task slots. A dimension too large to broadcast is
    joined with hot customer codes salted across tasks.
    """
    customers = dim.select("cust_code", "cust_name", "region")
    small = fits_broadcast(customers)
    slots = parallelism(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.repartition(slots, "order_no", "line_no")
        if small:
            joined = batch.join(F.broadcast(customers), ["cust_code"], "inner")
        else:
            joined = salted_join(batch, customers, ["cust_code"], "inner")
        joined.select(*ORDER_VIEW_COLUMNS).write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run([query])
