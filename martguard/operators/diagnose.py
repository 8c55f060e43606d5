"""Diagnosis of keys and joins: counts, duplicates, fan-out, layer traces.

Every measure of a join is computed from per-key aggregates of both sides,
never from the exploded join: for a key with ``n`` fact rows carrying amount
``a`` and ``m`` dimension rows, the join holds ``n*m`` rows and ``a*m`` money.
Each side is reduced to one row per key before any shuffle, so a hot key
costs one row, and a dimension copied 13 times costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martguard.functions import all_not_null, any_null, ratio_or_zero
from martguard.operators.joins import lookup_join



def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the 64-bit row count."""
    return df.agg(F.count("*").alias("rows"))


def key_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """``total_cnt, distinct_cnt, null_key_cnt``: rows against exact distinct keys.

    A key with any NULL part counts as NULL and is not a distinct key.
    """
    return df.agg(
        F.count("*").alias("total_cnt"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_cnt"),
        F.count_if(any_null(keys)).alias("null_key_cnt"),
    )


def approx_key_profile(df: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """Like :func:`key_profile` but with a HyperLogLog++ estimate of distinct keys.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the
    error within 5% with overwhelming probability. ``dup_ratio`` is
    ``total_cnt / approx_distinct`` (0.0 when nothing is counted).
    """
    key = F.struct(*[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
    out = df.agg(
        F.count("*").alias("total_cnt"),
        F.count_if(any_null(keys)).alias("null_key_cnt"),
        F.approx_count_distinct(F.when(all_not_null(keys), key), rsd).cast("double").alias("approx_distinct"),
    )
    return out.withColumn(
        "dup_ratio",
        F.when(F.col("approx_distinct") > 0, F.col("total_cnt") / F.col("approx_distinct")).otherwise(F.lit(0.0)),
    )


def key_counts(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """One row per key (all NULL keys forming one group) with its row count."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once with ``cnt``, worst first; NULL keys group together."""
    order = [F.desc("cnt")] + [F.col(k).asc_nulls_last() for k in keys]
    return key_counts(df, keys).where(F.col("cnt") > 1).orderBy(*order)


def max_multiplicity(df: DataFrame, keys: list[str]) -> DataFrame:
    """``max_dup``: largest number of rows sharing a key; 0 for an empty table."""
    return key_counts(df, keys).agg(F.coalesce(F.max("cnt"), F.lit(0)).cast("bigint").alias("max_dup"))


def duplicate_kinds(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per duplicated non-NULL key: ``cnt``, ``versions`` and ``kind``.

    ``versions`` counts distinct whole rows (NULLs equal), so ``replica`` marks
    identical copies from repeated loads and ``conflict`` differing versions.
    """
    cols = columns or df.columns
    versions = df.where(all_not_null(keys)).groupBy(*cols).agg(F.count("*").alias("_copies"))
    out = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("cnt"), F.count("*").alias("versions")
    )
    return out.where(F.col("cnt") > 1).withColumn(
        "kind", F.when(F.col("versions") == 1, F.lit("replica")).otherwise(F.lit("conflict"))
    )


def conflict_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct version of the non-NULL keys whose rows are not all identical.

    Returns the whole row with ``copies``, the number of rows equal to it.
    The versions are counted per key over a window rather than joined back, so
    the table is scanned once; a window holds one key's distinct versions,
    however many identical copies the key has.
    """
    versions = df.where(all_not_null(keys)).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key = Window.partitionBy(*keys)
    counted = versions.withColumn("_versions", F.count(F.lit(1)).over(per_key))
    return counted.where(F.col("_versions") > 1).drop("_versions")


def _fact_by_key(fact: DataFrame, keys: list[str], amount: str | None) -> DataFrame:
    aggs = [F.count("*").alias("_n")]
    if amount is not None:
        aggs.append(F.sum(amount).alias("_a"))
    return fact.groupBy(*keys).agg(*aggs)


def _dim_by_key(dim: DataFrame, keys: list[str]) -> DataFrame:
    return dim.where(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias("_m"))


def keyed_fanout(fact: DataFrame, dim: DataFrame, keys: list[str], amount: str | None = None) -> DataFrame:
    """One row per fact key: ``_n`` fact rows, ``_a`` amount, ``_m`` matching dimension rows.

    ``_m`` is NULL when the key has no dimension row or is NULL.
    """
    return _fact_by_key(fact, keys, amount).join(_dim_by_key(dim, keys), keys, "left")


def join_fanout(fact: DataFrame, dim: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """How much the inner join of ``fact`` with ``dim`` inflates rows and money.

    ``fact_rows, view_rows, unmatched_rows, fact_amt, view_amt, fanout,
    amt_ratio``; sums skip NULL amounts and are 0 when empty; ratios have 3
    decimals and are 0.0 for a 0 divisor.
    """
    per_key = keyed_fanout(fact, dim, keys, amount)
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).alias("view_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).alias("unmatched_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).alias("fact_amt"),
        F.coalesce(F.sum(F.col("_a") * F.col("_m")), F.lit(0)).alias("view_amt"),
    )
    return totals.select(
        "*",
        ratio_or_zero("view_rows", "fact_rows", 3).alias("fanout"),
        ratio_or_zero("view_amt", "fact_amt", 3).alias("amt_ratio"),
    )


def fanout_by_key(fact: DataFrame, dim: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Per non-NULL fact key whose dimension multiplicity is not 1: the rows and money it adds.

    ``lines, dim_rows, view_rows, extra_rows, line_amt, view_amt``, worst first.
    """
    per_key = keyed_fanout(fact.where(all_not_null(keys)), dim, keys, amount)
    m = F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    line_amt = F.coalesce(F.col("_a"), F.lit(0)).cast("bigint")
    out = per_key.select(
        *keys,
        F.col("_n").alias("lines"),
        m.alias("dim_rows"),
        (F.col("_n") * m).alias("view_rows"),
        (F.col("_n") * m - F.col("_n")).alias("extra_rows"),
        line_amt.alias("line_amt"),
        (line_amt * m).alias("view_amt"),
    )
    return out.where(F.col("dim_rows") != 1).orderBy(F.desc("extra_rows"), *[F.asc(k) for k in keys])


def unmatched_by_key(fact: DataFrame, dim: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Fact rows with no dimension match, grouped by key (NULL keys together).

    ``lines`` and ``amt`` (NULL when no amount); largest amount first. The fact
    is reduced to one row per key before the anti join.
    """
    per_key = fact.groupBy(*keys).agg(F.count("*").alias("lines"), F.sum(amount).alias("amt"))
    dim_keys = dim.where(all_not_null(keys)).select(*keys).distinct()
    orphans = per_key.join(dim_keys, keys, "left_anti")
    return orphans.orderBy(F.desc_nulls_last("amt"), *[F.col(k).asc_nulls_last() for k in keys])


def load_health(stg: DataFrame, dim: DataFrame, fact: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """One-row health report of a dimension load.

    ``stg_total, stg_distinct, dim_total, dim_distinct, dim_max_dup,
    fct_rows, view_rows, fanout, amt_ratio``. Each table is read once and
    reduced to per-key counts; the three per-key tables are joined on the key.
    """
    s = stg.groupBy(*keys).agg(F.count("*").alias("_s"))
    d = dim.groupBy(*keys).agg(F.count("*").alias("_d"))
    f = _fact_by_key(fact, keys, amount)
    per_key = s.join(d, keys, "full").join(f, keys, "full")
    keyed = all_not_null(keys)
    joined_m = F.when(keyed, F.col("_d"))
    totals = per_key.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("stg_total"),
        F.count_if(keyed & F.col("_s").isNotNull()).alias("stg_distinct"),
        F.coalesce(F.sum("_d"), F.lit(0)).alias("dim_total"),
        F.count_if(keyed & F.col("_d").isNotNull()).alias("dim_distinct"),
        F.coalesce(F.max("_d"), F.lit(0)).cast("bigint").alias("dim_max_dup"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("fct_rows"),
        F.coalesce(F.sum(F.col("_n") * joined_m), F.lit(0)).alias("view_rows"),
        F.sum("_a").alias("_fact_amt"),
        F.sum(F.col("_a") * joined_m).alias("_view_amt"),
    )
    return totals.select(
        "stg_total",
        "stg_distinct",
        "dim_total",
        "dim_distinct",
        "dim_max_dup",
        "fct_rows",
        "view_rows",
        ratio_or_zero("view_rows", "fct_rows", 3).alias("fanout"),
        ratio_or_zero("_view_amt", "_fact_amt", 3).alias("amt_ratio"),
    )


def key_diff(left: DataFrame, right: DataFrame, keys: list[str], left_name: str, right_name: str) -> DataFrame:
    """Non-NULL keys present in exactly one side, with each side's row count.

    ``side`` is ``<left_name>_only`` or ``<right_name>_only``.
    """
    lc = left.where(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias(f"{left_name}_rows"))
    rc = right.where(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias(f"{right_name}_rows"))
    both = lc.join(rc, keys, "full")
    only = both.where(F.col(f"{left_name}_rows").isNull() | F.col(f"{right_name}_rows").isNull())
    return only.select(
        *keys,
        F.when(F.col(f"{right_name}_rows").isNull(), F.lit(f"{left_name}_only"))
        .otherwise(F.lit(f"{right_name}_only"))
        .alias("side"),
        F.coalesce(F.col(f"{left_name}_rows"), F.lit(0)).alias(f"{left_name}_rows"),
        F.coalesce(F.col(f"{right_name}_rows"), F.lit(0)).alias(f"{right_name}_rows"),
    )


def mark_first_bad(rows: DataFrame) -> DataFrame:
    """Add ``ok`` and ``first_bad`` to layer profile rows (one row per layer, so the window is tiny)."""
    ok = F.col("distinct_cnt") == F.col("total_cnt") - F.col("null_key_cnt")
    marked = rows.withColumn("ok", ok)
    first = F.min(F.when(~F.col("ok"), F.col("position"))).over(Window.partitionBy())
    return marked.withColumn("first_bad", F.coalesce(F.col("position") == first, F.lit(False))).orderBy("position")


def layer_rows(profiles: list[tuple[str, DataFrame]]) -> DataFrame:
    """Key profiles of named layers as numbered rows, in the order given."""
    counts = ("total_cnt", "distinct_cnt", "null_key_cnt")
    rows = [
        profile.select(F.lit(position).alias("position"), F.lit(name).alias("layer"), *(F.col(c).cast("bigint").alias(c) for c in counts))
        for position, (name, profile) in enumerate(profiles, start=1)
    ]
    return reduce(DataFrame.unionByName, rows)


def trace_layers(layers: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Profile any layers in load order and mark the first whose key is not unique.

    ``layers`` holds ``(name, rows, keys)``, as a key may be named or built
    differently in each. Output: ``position, layer, total_cnt, distinct_cnt,
    null_key_cnt, ok, first_bad``. Rows without a key don't make a layer fail.
    """
    return mark_first_bad(layer_rows([(name, key_profile(rows.select(*keys), keys)) for name, rows, keys in layers]))


def dimension_layer_trace(
    stage: DataFrame,
    dim: DataFrame,
    fact: DataFrame,
    keys: list[str],
    fact_keys: list[str],
    names: tuple[str, str, str, str] = ("stage", "dim", "fact", "view"),
) -> DataFrame:
    """Trace key uniqueness through staging, dimension, fact and the fact-to-dimension view.

    Each table is read once. The dimension is reduced to its multiplicity
    per key, which gives its own profile and, joined to the fact rows, the
    number of view rows each fact row stands for; the fact is then reduced
    per fact key (rows, view rows), which gives both the fact and the view
    profiles in one aggregate. The view is never built.
    """
    stage_p = key_profile(stage.select(*keys), keys)
    per_key = dim.groupBy(*keys).agg(F.count("*").alias("_m"))
    keyed = all_not_null(keys)
    dim_p = per_key.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).alias("total_cnt"),
        F.count_if(keyed).alias("distinct_cnt"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_m"))), F.lit(0)).alias("null_key_cnt"),
    )
    cols = list(dict.fromkeys(keys + fact_keys))
    matched = lookup_join(fact.select(*cols), per_key.where(keyed), keys, "left")
    per_line = matched.groupBy(*fact_keys).agg(
        F.count("*").alias("_n"), F.coalesce(F.sum("_m"), F.lit(0)).alias("_v")
    )
    line_keyed = all_not_null(fact_keys)
    both = per_line.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("t3"),
        F.count_if(line_keyed).alias("d3"),
        F.coalesce(F.sum(F.when(~line_keyed, F.col("_n"))), F.lit(0)).alias("n3"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("t4"),
        F.count_if(line_keyed & (F.col("_v") > 0)).alias("d4"),
        F.coalesce(F.sum(F.when(~line_keyed, F.col("_v"))), F.lit(0)).alias("n4"),
    )
    fact_rows = both.select(
        F.inline(
            F.array(
                F.struct(F.lit(3).alias("position"), F.lit(names[2]).alias("layer"), F.col("t3").alias("total_cnt"),
                         F.col("d3").alias("distinct_cnt"), F.col("n3").alias("null_key_cnt")),
                F.struct(F.lit(4).alias("position"), F.lit(names[3]).alias("layer"), F.col("t4").alias("total_cnt"),
                         F.col("d4").alias("distinct_cnt"), F.col("n4").alias("null_key_cnt")),
            )
        )
    )
    first_rows = layer_rows([(names[0], stage_p), (names[1], dim_p)])
    rows = first_rows.unionByName(
        fact_rows.select(
            "position",
            "layer",
            F.col("total_cnt").cast("bigint").alias("total_cnt"),
            F.col("distinct_cnt").cast("bigint").alias("distinct_cnt"),
            F.col("null_key_cnt").cast("bigint").alias("null_key_cnt"),
        )
    )
    return mark_first_bad(rows)


def exact_copies(df: DataFrame, group_by: list[str], amount: str, columns: list[str] | None = None) -> DataFrame:
    """Rows repeated as exact copies (all ``columns`` equal, NULLs equal), summed by ``group_by``.

    Output per group holding repeats: ``repeated`` (distinct rows that occur
    more than once), ``extra_rows`` (copies beyond the first) and
    ``extra_amt`` (the ``amount`` those copies add; 0 when none). Rows are
    told apart by two 64-bit hashes of all columns, so only these, the
    grouping columns and the amount are shuffled.
    """
    cols = columns or df.columns
    # Hashing skips NULLs, so their positions are hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    marked = df.select(*group_by, F.col(amount).alias("_amount"), F.xxhash64(nulls, *cols).alias("_h1"), F.xxhash64(F.lit(1), nulls, *cols).alias("_h2"))
    per_row = marked.groupBy("_h1", "_h2", *group_by, "_amount").agg(F.count("*").alias("_copies")).where("_copies > 1")
    extra = F.col("_copies") - 1
    out = per_row.groupBy(*group_by).agg(
        F.count("*").alias("repeated"),
        F.sum(extra).alias("extra_rows"),
        F.coalesce(F.sum(F.col("_amount") * extra), F.lit(0)).cast("bigint").alias("extra_amt"),
    )
    return out
