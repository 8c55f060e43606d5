"""Classification of market sales through the product master and class map.

The classified fact is ``raw`` left-joined to the master on ``product`` and
then to the class map on ``atc``; repeated master or map rows multiply a raw
row, and a miss leaves the later attributes NULL.

Row-level outputs (the fact itself) join through :func:`lookup_join`, which
broadcasts the lookups only after counting them. Every measure over the fact
is computed from :func:`classified_groups` instead: the raw rows are first
reduced to one row per (grouping columns, product), with their row count and
amount, and only those rows meet the lookups. The hot product costs one row
per group, and the large raw table is shuffled once, after partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martguard.functions import all_not_null, div_round_half_away, fold_case, ratio_or_zero
from martguard.functions.columns import LOWER_TO_FOLD_FROM, LOWER_TO_FOLD_TO
from martguard.operators.joins import lookup_join


FACT_COLUMNS = [
    "datekey",
    "product",
    "brand",
    "manufacturer",
    "atc",
    "ingredient",
    "item_class_group",
    "filled_amt",
]


def _master_lookup(master: DataFrame, columns: list[str], product: str) -> DataFrame:
    cols = [c for c in columns if c != product]
    return master.select(product, *cols).withColumn("_in_master", F.lit(True))


def _class_lookup(mapping: DataFrame, atc: str, label: str) -> DataFrame:
    return mapping.select(atc, label)


def classify_fact(
    raw: DataFrame,
    master: DataFrame,
    mapping: DataFrame,
    how: str = "left",
    product: str = "product",
    atc: str = "atc",
    label: str = "item_class_group",
    master_columns: tuple[str, ...] = ("brand", "atc", "ingredient"),
    columns: list[str] | None = None,
) -> DataFrame:
    """Row-level classified fact.

    ``how='left'`` keeps misses with NULL attributes; ``how='inner'`` drops
    rows failing either lookup. Attributes other than ``master_columns`` come
    from the raw row, so ``manufacturer`` is the vendor's spelling.
    """
    lookup = _master_lookup(master, list(master_columns), product).drop("_in_master")
    step1 = lookup_join(raw, lookup, [product], how)
    step2 = lookup_join(step1, _class_lookup(mapping, atc, label), [atc], how)
    return step2.select(*(columns or FACT_COLUMNS))


def classified_groups(
    raw: DataFrame,
    master: DataFrame,
    mapping: DataFrame,
    group_by: list[str],
    amount: str = "filled_amt",
    master_columns: tuple[str, ...] = ("atc",),
    how: str = "left",
    product: str = "product",
    atc: str = "atc",
    label: str = "item_class_group",
) -> DataFrame:
    """The classified fact reduced to groups, without building it row by row.

    Output: one row per (``group_by``, product, master row, map row) with
    ``_n`` (fact rows), ``_a`` (sum of ``amount``, NULL if none),
    ``_in_master`` (the product matched a master row) and the requested master
    columns plus ``label``. Summing ``_n`` and ``_a`` over any coarser grouping
    gives exactly the row counts and sums of the classified fact.
    """
    keys = list(dict.fromkeys(group_by + [product]))
    reduced = raw.groupBy(*keys).agg(F.count("*").alias("_n"), F.sum(amount).alias("_a"))
    cols = list(dict.fromkeys(list(master_columns) + [atc]))
    step1 = lookup_join(reduced, _master_lookup(master, cols, product), [product], how)
    step2 = lookup_join(step1, _class_lookup(mapping, atc, label), [atc], how)
    return step2.withColumn("_in_master", F.coalesce(F.col("_in_master"), F.lit(False)))


def filter_slice(
    df: DataFrame,
    equals: dict[str, str] | None = None,
    contains: dict[str, str] | None = None,
    startswith: dict[str, str] | None = None,
    ignore_case: bool = False,
    like: dict[str, str] | None = None,
) -> DataFrame:
    """Rows equal to every ``equals`` value and matching every pattern.

    ``contains`` and ``startswith`` take plain text; ``like`` takes SQL LIKE
    patterns (``%`` and ``_``). Case-sensitive patterns become
    ``Contains``/``StartsWith`` predicates that reach the Parquet scan; with
    ``ignore_case`` both sides are case-folded (:func:`fold_case`). A NULL in
    a tested column never matches.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (contains or {}).items():
        cond = cond & (fold_case(c).contains(_fold(v)) if ignore_case else F.col(c).contains(v))
    for c, v in (startswith or {}).items():
        cond = cond & (fold_case(c).startswith(_fold(v)) if ignore_case else F.col(c).startswith(v))
    for c, v in (like or {}).items():
        cond = cond & (F.col(c).ilike(v) if ignore_case else F.col(c).like(v))
    return df.where(cond)


def _fold(text: str) -> str:
    return text.lower().translate(str.maketrans(LOWER_TO_FOLD_FROM, LOWER_TO_FOLD_TO))


def lookup_master(master: DataFrame, column: str, pattern: str, order: list[str] | None = None) -> DataFrame:
    """Master rows whose ``column`` contains ``pattern`` (case-sensitive), in name order."""
    order = order or [column] + [c for c in master.columns if c != column]
    return master.where(F.col(column).contains(pattern)).orderBy(*[F.col(c).asc_nulls_last() for c in order])


def find_orphans(
    raw: DataFrame,
    master: DataFrame,
    keys: list[str],
    group_by: list[str],
    amount: str = "filled_amt",
) -> DataFrame:
    """Raw rows whose key is in no master row, summed by ``group_by``.

    Output: ``group_by``, ``rows`` and ``amt`` (NULL when no amount). The raw
    side is reduced per group before the anti join, which Spark plans as a
    ``LeftAnti`` join, not an outer join with a NULL filter.
    """
    cols = list(dict.fromkeys(group_by + keys))
    reduced = raw.groupBy(*cols).agg(F.count("*").alias("rows"), F.sum(amount).alias("amt"))
    master_keys = master.where(all_not_null(keys)).select(*keys).distinct()
    orphans = reduced.join(master_keys, keys, "left_anti")
    if set(cols) != set(group_by):
        orphans = orphans.groupBy(*group_by).agg(F.sum("rows").alias("rows"), F.sum("amt").alias("amt"))
    return orphans


def orphan_codes(
    raw: DataFrame,
    master: DataFrame,
    mapping: DataFrame,
    amount: str = "filled_amt",
    product: str = "product",
    atc: str = "atc",
) -> DataFrame:
    """Second lookup hop: codes of matched products that have no class mapping.

    ``atc, products, amt``: raw rows inner-joined to every master row with
    their product, kept when their code equals no mapped code (a NULL code
    never matches), grouped by code with NULL as its own group.
    """
    reduced = raw.groupBy(product).agg(F.sum(amount).alias("_a"))
    matched = lookup_join(reduced, master.select(product, atc), [product], "inner")
    mapped = mapping.where(F.col(atc).isNotNull()).select(atc).distinct()
    unmapped = matched.join(mapped, [atc], "left_anti")
    out = unmapped.groupBy(atc).agg(F.count_distinct(product).alias("products"), F.sum("_a").alias("amt"))
    return out.orderBy(F.desc_nulls_last("amt"), F.col(atc).asc_nulls_last())


def sales_summary(fact: DataFrame, group_by: list[str], amount: str = "_a", scale: float = 1e6) -> DataFrame:
    """Sum of ``amount`` by ``group_by`` in rounded units of ``scale``, largest first.

    ``fact`` is a classified fact or its reduction by :func:`classified_groups`
    (whose amounts are in ``_a``). NULL groups are kept; ``amt_m`` is rounded
    half away from zero.
    """
    out = fact.groupBy(*group_by).agg(F.sum(amount).alias("_amt"))
    out = out.select(*group_by, div_round_half_away("_amt", F.lit(int(scale)), 0).alias("amt_m"))
    return out.orderBy(F.desc_nulls_last("amt_m"), *[F.col(c).asc_nulls_last() for c in group_by])


def unclassified_share(
    fact: DataFrame,
    period: list[str] | None = None,
    label: str = "item_class_group",
    amount: str = "_a",
) -> DataFrame:
    """Share of the amount (not rows) whose class is NULL (per period when ``period`` is given).

    ``unclassified_amt`` (0 if none), ``total_amt`` (NULL if no amount) and
    ``ratio`` to 4 decimals, 0.0 when the total is 0 or NULL.
    """
    period = period or []
    aggs = [
        F.coalesce(F.sum(F.when(F.col(label).isNull(), F.col(amount))), F.lit(0)).cast("bigint").alias("unclassified_amt"),
        F.sum(amount).cast("bigint").alias("total_amt"),
    ]
    out = fact.groupBy(*period).agg(*aggs) if period else fact.agg(*aggs)
    return out.withColumn("ratio", ratio_or_zero("unclassified_amt", "total_amt", 4))


def unclassified_share_by_period(
    fact: DataFrame, period: str = "datekey", label: str = "item_class_group", amount: str = "_a"
) -> DataFrame:
    """:func:`unclassified_share` for each value of ``period``, NULL periods last."""
    out = unclassified_share(fact, [period], label, amount)
    return out.orderBy(F.col(period).asc_nulls_last())


def reconcile_totals(before: DataFrame, after: DataFrame, group_by: list[str], amount: str = "_a") -> DataFrame:
    """Compare ``amount`` totals of two facts by ``group_by``.

    ``before_amt, after_amt`` (0 when a side has nothing) and ``delta``. NULL
    groups from both sides fall together, as in a GROUP BY. Reclassified money
    moves between groups with a zero total delta; lost or multiplied money
    changes the total.
    """
    none = F.lit(None).cast("bigint")
    tagged = before.select(*group_by, F.col(amount).alias("_b"), none.alias("_f")).unionByName(
        after.select(*group_by, none.alias("_b"), F.col(amount).alias("_f"))
    )
    out = tagged.groupBy(*group_by).agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("before_amt"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("after_amt"),
    )
    return out.withColumn("delta", F.col("after_amt") - F.col("before_amt"))


def enrich_fact(
    fact: DataFrame,
    dim: DataFrame,
    keys: list[str],
    columns: list[str],
    view: str | None = None,
) -> DataFrame:
    """Inner-join dimension ``columns`` onto the fact rows, optionally as a temp view.

    A key present m times in ``dim`` multiplies its fact rows by m; fact rows
    without a match, NULL keys included, drop. The dimension is broadcast only
    after a count bounds it; otherwise hot keys are salted.
    """
    out = lookup_join(fact, dim.select(*keys, *columns), keys, "inner")
    if view:
        out.createOrReplaceTempView(view)
        return fact.sparkSession.table(view)
    return out


class RepeatedKeyError(ValueError):
    """Raised when rows meant to be unique by key repeat a key."""


def patch_master(master: DataFrame, additions: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``additions`` whose key is absent from ``master``.

    Additions repeating a key are rejected, so a patch can never double a
    product; applying the same additions again adds nothing.
    """
    repeated = additions.where(all_not_null(keys)).groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise RepeatedKeyError(f"additions repeat the key {keys}")
    present = master.where(all_not_null(keys)).select(*keys).distinct()
    new_rows = additions.join(present, keys, "left_anti").select(*master.columns)
    return master.unionByName(new_rows)


def hop_fanout(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Fan-out of joining grouped ``facts`` (``_n``, ``_a`` per key) to ``lookup`` on ``key``."""
    m = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_m"))
    per_key = facts.groupBy(key).agg(F.sum("_n").alias("_n"), F.sum("_a").alias("_a")).join(m, [key], "left")
    return fanout_totals(per_key)


def fanout_totals(per_key: DataFrame) -> DataFrame:
    """Fan-out totals from one row per join key: fact rows ``_n``, amount ``_a``
    and lookup matches ``_m`` (NULL when the key has none)."""
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).cast("bigint").alias("view_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("fact_amt"),
        F.coalesce(F.sum(F.col("_a") * F.col("_m")), F.lit(0)).cast("bigint").alias("view_amt"),
    )
    return totals.select(
        "*",
        ratio_or_zero("view_rows", "fact_rows", 3).alias("fanout"),
        ratio_or_zero("view_amt", "fact_amt", 3).alias("amt_ratio"),
    )


def classification_fanout(
    raw: DataFrame,
    master: DataFrame,
    mapping: DataFrame,
    amount: str = "filled_amt",
    product: str = "product",
    atc: str = "atc",
) -> DataFrame:
    """Rows and money each lookup hop drops or multiplies.

    Hop ``product``: raw rows against the master. Hop ``atc``: the rows of the
    inner product join against the class map.

    Both hops read one left join of the per-product reduction with the master.
    The second hop keeps the matched rows by conditional sums rather than a
    filter: a filter would let the optimizer push a NULL test into its copy of
    the reduction, and the raw fact would then be scanned and shuffled twice
    instead of the exchange being reused.
    """
    by_product = raw.groupBy(product).agg(F.count("*").alias("_n"), F.sum(amount).alias("_a"))
    hits = master.select(product, atc, F.lit(True).alias("_hit"))
    joined = lookup_join(by_product, hits, [product], "left")
    per_product = joined.groupBy(product).agg(
        F.max("_n").alias("_n"),
        F.max("_a").alias("_a"),
        F.when(F.count("_hit") > 0, F.count("_hit")).alias("_m"),
    )
    first = fanout_totals(per_product)
    matched = joined.select(
        atc, F.when(F.col("_hit"), F.col("_n")).alias("_n"), F.when(F.col("_hit"), F.col("_a")).alias("_a")
    )
    second = hop_fanout(matched, mapping.select(atc), atc)
    return first.select(F.lit("product").alias("hop"), "*").unionByName(second.select(F.lit("atc").alias("hop"), "*"))


def spelling_matches(
    raw: DataFrame,
    master: DataFrame,
    key: Callable[[Column], Column],
    amount: str = "filled_amt",
    product: str = "product",
) -> DataFrame:
    """Orphan values of ``raw`` whose spelling key equals that of a master value.

    ``product, master_product, rows, amt``: each sold value missing from the
    master exactly, paired with every master value sharing its key (for
    example the same text up to blanks). Raw rows are reduced per value
    before any join.
    """
    reduced = raw.where(F.col(product).isNotNull()).groupBy(product).agg(
        F.count("*").alias("rows"), F.sum(amount).alias("amt")
    )
    known = master.where(F.col(product).isNotNull()).select(product).distinct()
    orphans = reduced.join(known, [product], "left_anti").withColumn("_key", key(F.col(product)))
    keyed_master = known.select(F.col(product).alias("master_product"), key(F.col(product)).alias("_key"))
    matched = lookup_join(orphans, keyed_master, ["_key"], "inner")
    return matched.select(product, "master_product", "rows", "amt")


def spelling_groups(
    df: DataFrame,
    column: str,
    key: Callable[[Column], Column],
    amount: str,
    by: list[str] | None = None,
) -> DataFrame:
    """Values of ``column`` that share a spelling key, with the money each spelling carries.

    Per key (and ``by`` columns): ``canonical`` (the spelling with most rows,
    ties to the smallest text), ``spellings``, ``rows``, ``amt``, and the
    ``variant_rows``/``variant_amt`` held by the other spellings. Only keys
    with more than one spelling are kept. The data is reduced per spelling
    first, so the final grouping sees a handful of rows per key.
    """
    by = by or []
    per_spelling = df.groupBy(*by, column).agg(F.count("*").alias("_n"), F.sum(amount).alias("_a"))
    keyed = per_spelling.withColumn("_key", key(F.col(column)))
    top = F.struct(F.col(column).alias("s"), F.col("_n").alias("n"), F.col("_a").alias("a"))
    out = keyed.groupBy(*by, "_key").agg(
        F.min_by(top, F.struct(-F.col("_n"), F.col(column))).alias("_top"),
        F.count("*").alias("spellings"),
        F.sum("_n").alias("rows"),
        F.sum("_a").alias("amt"),
    )
    return out.where(F.col("spellings") > 1).select(
        *by,
        F.col("_key").alias(f"{column}_key"),
        F.col("_top.s").alias("canonical"),
        "spellings",
        "rows",
        "amt",
        (F.col("rows") - F.col("_top.n")).alias("variant_rows"),
        (F.coalesce(F.col("amt"), F.lit(0)) - F.coalesce(F.col("_top.a"), F.lit(0))).alias("variant_amt"),
    )
