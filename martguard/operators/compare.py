"""What differs between two tables, found by checksums before any rows are compared.

Rows are dealt into nested buckets by a hash of chosen columns. A bucket's
checksum does not depend on the order of its rows, so equal buckets are
settled by two small aggregates. Only rows of buckets that differ are looked
at again, in finer buckets, and at the end row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martguard.operators.joins import lookup_join

#: Buckets of each level; every number is a multiple of the one before it.
BUCKETS = (1 << 10, 1 << 20)


def _with_hashes(table: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    # Hashing skips NULLs, so their positions are hashed as well.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return table.select(
        *columns,
        F.xxhash64(*by).alias("_by"),
        F.xxhash64(nulls, *columns).cast("decimal(38,0)").alias("_h1"),
        F.xxhash64(F.lit(1), nulls, *columns).cast("decimal(38,0)").alias("_h2"),
    )


def _bucket_sums(rows: DataFrame, buckets: int, side: int) -> DataFrame:
    sums = rows.groupBy(F.pmod("_by", F.lit(buckets)).alias("_bucket")).agg(
        F.count("*").alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    return sums.withColumn("_side", F.lit(side))


def _differing_buckets(before: DataFrame, after: DataFrame, buckets: int) -> DataFrame:
    both = _bucket_sums(before, buckets, 0).unionByName(_bucket_sums(after, buckets, 1))
    sums = F.struct("_n", "_s1", "_s2")
    found = both.groupBy("_bucket").agg(F.count("*").alias("_sides"), F.min(sums).alias("_least"), F.max(sums).alias("_most"))
    return found.where((F.col("_sides") < 2) | (F.col("_least") != F.col("_most"))).select("_bucket")


def differing_rows(
    before: DataFrame, after: DataFrame, by: list[str], columns: list[str] | None = None, buckets: tuple[int, ...] = BUCKETS
) -> DataFrame:
    """``columns, before_rows, after_rows``: each distinct row that both tables hold in different numbers.

    Rows are equal when all ``columns`` are, text exactly and NULLs included.
    ``by`` names columns that changed rows tend to share (such as the product
    of a patched master), so that differences gather in few buckets; the
    result is the same for any choice. Two different buckets pass as equal
    only if their row counts and two sums of 64-bit hashes agree.
    """
    columns = columns or before.columns
    sides = [_with_hashes(table, columns, by) for table in (before, after)]
    for count in buckets:
        found = _differing_buckets(*sides, count)
        sides = [lookup_join(s.withColumn("_bucket", F.pmod("_by", F.lit(count))), found, ["_bucket"]).drop("_bucket") for s in sides]
    tagged = [side.select(*columns, F.lit(b).alias("_b"), F.lit(1 - b).alias("_a")) for side, b in zip(sides, (1, 0), strict=True)]
    out = tagged[0].unionByName(tagged[1]).groupBy(*columns)
    counts = out.agg(F.sum("_b").cast("bigint").alias("before_rows"), F.sum("_a").cast("bigint").alias("after_rows"))
    return counts.where("before_rows <> after_rows")
