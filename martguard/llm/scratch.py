"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later stages read
the files again instead of recomputing everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martguard.session import scratch_dir


class Scratch:
    """Tables written by one run, below one new folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_dir(spark, label)
        self.count = 0
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return the written table."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self.written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for table, path in self.written:
            if any(table is other for other in tables):
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self.written = [(t, path) for t, path in self.written if not any(t is other for other in tables)]
