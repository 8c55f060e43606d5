"""Session helpers: table loading and shared scratch locations.

Jobs that write tables or keep streaming state need a folder every executor
can reach. The folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the setting must exist; a local session without it gets a
    fresh temporary folder, which is also registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception as exc:  # sessions without a local SparkContext, such as Spark Connect
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors") from exc
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martguard-"))
    return context.getCheckpointDir().rstrip("/")


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle partition count where that is unknown."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext, such as Spark Connect
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, one per call."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{checkpoint_root(spark)}/martguard/{safe}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database whose managed tables live under the shared root.

    Tables created in it are managed (so TRUNCATE works) and each call gets its
    own name, so reruns never collide with earlier results.
    """
    name = "mg_" + re.sub(r"[^a-z0-9_]", "_", label.lower()) + "_" + uuid.uuid4().hex[:10]
    location = scratch_dir(spark, label) + "/db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    Column selection and filters applied later reach the scan, so callers
    never need to project here.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int = 8, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for.

    ``master=None`` leaves the master to the launcher (for example
    ``spark-submit`` on a cluster). AQE re-plans joins and coalesces
    partitions at run time and splits skewed partitions; the UI stays off.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName("martguard")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


MIB = 1 << 20


def scale_settings(input_bytes: int, shuffle_fraction: float = 0.1) -> dict[str, str]:
    """Session settings sized for jobs that read about ``input_bytes``.

    Scans are split into 256 MiB partitions. The jobs reduce rows per key
    before they shuffle, so the shuffled volume is taken as ``shuffle_fraction``
    of the input; AQE starts from one partition per 128 MiB of it, coalesces
    small ones towards 256 MiB and splits skewed join partitions.
    """
    shuffled = max(int(input_bytes * shuffle_fraction), 1)
    initial = max(200, shuffled // (128 * MIB))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    For results that several later steps read: they are computed once, and a
    lost executor costs a read of the files, not everything before them.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
