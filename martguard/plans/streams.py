"""Streaming jobs over the warehouse folder, run until the available files are processed.

Each job streams a table's Parquet files from the folder (new files landing
there are picked up by the next run), keeps its checkpoint and output in a
fresh folder under the session's shared checkpoint root, and returns its
result as read back from the sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.functions import ratio_or_zero
from martguard.plans.customer import ORDER_VIEW_BUILD_SQL
from martguard.plans.market import UNCLASSIFIED_SHARE_BY_MONTH_SQL
from martguard.session import read_table, scratch_dir
from martguard.streaming import streams as st

RAW_COLUMNS = [
    "datekey", "product", "manufacturer", "region", "filled_qty", "filled_amt", "source_file", "loaded_at",
]


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a stream: a table stored as a folder by its part files, a single file by its name."""
    schema = read_table(spark, folder, name).schema
    path = f"{folder.rstrip('/')}/{name}.parquet"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return st.read_stream(spark, path, None, schema)
    return st.read_stream(spark, folder, f"{name}.parquet", schema)


def _paths(root: str, name: str) -> st.StreamPaths:
    return st.StreamPaths(output=f"{root}/{name}", checkpoint=f"{root}/_checkpoints/{name}")


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a sink has committed, or none when it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


RAW_SCHEMA = (
    "datekey string, product string, manufacturer string, region string, filled_qty bigint, "
    "filled_amt bigint, source_file string, loaded_at timestamp_ntz"
)


RX_SALES_STREAM_INGEST_SQL = """
SELECT * FROM rx_sales_raw
WHERE product IS NOT NULL AND regexp_full_match(datekey, '[0-9]{8}') AND try_strptime(datekey, '%Y%m%d') IS NOT NULL
"""


def rx_sales_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream market deliveries: valid rows to a datekey-partitioned table, the rest to quarantine."""
    root = scratch_dir(spark, "rx_sales_stream_ingest")
    valid, bad = _paths(root, "rx_sales"), _paths(root, "rx_sales_quarantine")
    st.ingest_market_stream(_stream(spark, folder, "rx_sales_raw"), valid, bad)
    return read_sink(spark, valid.output, RAW_SCHEMA).select(*RAW_COLUMNS)


RX_SALES_STREAM_UNIQUE_SQL = "SELECT DISTINCT * FROM rx_sales_raw"


def rx_sales_stream_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Stream market deliveries into a table that holds every row once, however often it was delivered."""
    root = scratch_dir(spark, "rx_sales_stream_unique")
    paths = st.UniquePaths(f"{root}/rx_sales", f"{root}/late_rows", f"{root}/progress", f"{root}/_checkpoint")
    stream = _stream(spark, folder, "rx_sales_raw").select(*RAW_COLUMNS)
    st.unique_rows_stream(stream, "loaded_at", paths)
    return st.settle_rows_aside(spark, stream.schema, paths)


UNCLASSIFIED_SHARE_STREAM_SQL = UNCLASSIFIED_SHARE_BY_MONTH_SQL


def unclassified_share_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unclassified share of market money, kept current as deliveries stream in."""
    root = scratch_dir(spark, "unclassified_share_stream")
    paths = _paths(root, "unclassified_share")
    master = read_table(spark, folder, "product_master")
    mapping = read_table(spark, folder, "atc_class_map")
    st.unclassified_share_stream(_stream(spark, folder, "rx_sales_raw"), master, mapping, paths)
    sums = st.latest_result(spark, paths.output, "datekey string, unclassified_amt bigint, total_amt bigint")
    return sums.select(
        "datekey",
        F.coalesce("unclassified_amt", F.lit(0)).cast("bigint").alias("unclassified_amt"),
        "total_amt",
        ratio_or_zero(F.coalesce("unclassified_amt", F.lit(0)), "total_amt", 4).alias("ratio"),
    ).orderBy(F.col("datekey").asc_nulls_last())


ORPHAN_WATCH_STREAM_SQL = """
SELECT product, manufacturer, sum(filled_amt)::BIGINT AS amt, count(*)::BIGINT AS orphan_rows,
       min(loaded_at) AS first_loaded_at
FROM rx_sales_raw r WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.product = r.product)
GROUP BY product, manufacturer
"""


def orphan_watch_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running amount and first arrival of each orphan product as market rows stream in."""
    root = scratch_dir(spark, "orphan_watch_stream")
    paths = _paths(root, "orphan_watch")
    master = read_table(spark, folder, "product_master")
    st.orphan_watch_stream(_stream(spark, folder, "rx_sales_raw"), master, paths)
    return st.latest_result(
        spark,
        paths.output,
        "product string, manufacturer string, amt bigint, orphan_rows bigint, first_loaded_at timestamp_ntz",
    )


ORDER_VIEW_SCHEMA = (
    "order_no string, line_no int, cust_code string, cust_name string, region string, "
    "order_date date, qty bigint, amt bigint"
)


ORDER_VIEW_STREAM_SQL = ORDER_VIEW_BUILD_SQL


def order_view_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines enriched with customer attributes as they arrive, written to a sink."""
    root = scratch_dir(spark, "order_view_stream")
    paths = _paths(root, "order_view")
    dim = read_table(spark, folder, "cust_dim")
    st.order_view_stream(_stream(spark, folder, "order_lines"), dim, paths)
    return read_sink(spark, paths.output, ORDER_VIEW_SCHEMA).select(*st.ORDER_VIEW_COLUMNS)
