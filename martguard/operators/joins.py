"""Equi-joins of a large fact with a lookup, safe against size and key skew.

``lookup_join`` broadcasts the lookup only after counting it against a row
limit; beyond the limit it shuffles both sides once, with the hot keys of the
fact (keys holding more than a share of all rows) salted, so one key holding
a third of the fact is spread over many tasks. NULL keys never match, and are
salted too so they do not pile up in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martguard.functions import all_not_null, any_null

# Lookup sides up to this many rows and bytes are broadcast; override per session with
# the settings martguard.broadcast.maxRows and martguard.broadcast.maxBytes.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 100_000_000


def _limit(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(f"martguard.broadcast.{name}", None)
    return int(value) if value else default


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``small`` is within the row and byte limits, from one aggregate over it."""
    width = F.lit(0)
    for field in small.schema:
        text = isinstance(field.dataType, (T.StringType, T.BinaryType))
        width = width + (F.coalesce(F.octet_length(field.name), F.lit(0)) + 8 if text else F.lit(8))
    size = small.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    rows = _limit(small, "maxRows", DEFAULT_BROADCAST_ROWS) if max_rows is None else max_rows
    return size["rows"] <= rows and size["bytes"] <= _limit(small, "maxBytes", DEFAULT_BROADCAST_BYTES)


def hot_keys(big: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Keys holding more than 1/partitions of the non-NULL rows of ``big``, with a salt count.

    ``_salts`` is the number of average-sized partitions the key's rows fill
    (at least 2, at most ``partitions``), so each salted slice of a hot key is
    about one partition's worth of rows however large the key. At most
    ``partitions`` keys can pass the bar, so only as many of the largest are
    collected; the total comes from the same pass.
    """
    spark = big.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = Observation("keyed_rows")
    counts = big.where(all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    largest = counts.observe(total, F.sum("_rows").alias("rows")).orderBy(F.desc("_rows")).limit(parts).collect()
    share = (total.get["rows"] or 0) / parts
    schema = T.StructType([big.schema[k] for k in keys] + [T.StructField("_salts", T.LongType(), False)])
    hot = [r for r in largest if r["_rows"] > share]
    rows = [tuple(r[k] for k in keys) + (min(parts, max(2, math.ceil(r["_rows"] / share))),) for r in hot]
    return spark.createDataFrame(rows, schema)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    salts: int | None = None,
) -> DataFrame:
    """One shuffle join in which hot keys of ``big`` are spread over several tasks.

    Rows of ``big`` whose key is hot (see :func:`hot_keys`) get a salt from a
    hash of the whole row, so it is the same on every retry, in the range of
    that key's salt count (or ``salts`` when given); rows with a NULL key,
    which never match but would all hash to one task, are spread the same
    way; all other rows get salt 0. The lookup rows of each hot key are copied
    once per salt value, the rest once. ``big`` is read once for the join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(big, keys)
    if salts is not None:
        hot = hot.withColumn("_salts", F.lit(salts).cast("bigint"))
    hot = F.broadcast(hot)
    null_salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = F.when(any_null(keys), F.lit(null_salts).cast("bigint")).otherwise(F.col("_salts"))
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), width)
    salted_big = (
        big.join(hot, keys, "left")
        .withColumn("_salt", F.coalesce(row_hash, F.lit(0).cast("bigint")))
        .drop("_salts")
    )
    copies = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0).cast("bigint"), F.col("_salts") - 1)).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    salted_small = (
        small.where(all_not_null(keys))
        .join(hot, keys, "left")
        .withColumn("_salt", F.explode(copies))
        .drop("_salts")
    )
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys`` (NULL never matches).

    ``small`` is broadcast when its own rows and bytes are within the limits;
    otherwise the skew-safe shuffle path of :func:`salted_join` is used.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), keys, how)
    return salted_join(big, small, keys, how)
