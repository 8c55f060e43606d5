"""Columns that determine other columns in nearly all rows, and the rows that break the rule.

The search goes level by level: first single columns, then pairs, and so on.
A set of columns is only tried for a dependent column if none of its subsets
determines it already. Each level counts all its column sets in one pass
over the distinct rows; only one number per rule tried reaches the caller,
and their number depends on the columns, not on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``determinants`` fix ``dependent`` (column positions) but for ``violations`` rows."""

    determinants: frozenset[int]
    dependent: int
    violations: int


def _masked(members: Column) -> Column:
    """The row's values with those outside the set ``members`` (a bit each) emptied."""
    return F.transform("_values", lambda v, i: F.when(F.getbit(members, i) == 1, v))


def _bits(columns: frozenset[int]) -> int:
    return sum(1 << c for c in columns)


def _kept_rows(rows: DataFrame, tried: list[tuple[frozenset[int], int]]) -> dict[tuple[int, int], int]:
    """For each rule tried, the most rows that can stay: the largest group per value of the determinants."""
    sets = sorted({_bits(d | {a}) for d, a in tried})
    each = rows.withColumn("_set", F.explode(F.array(*(F.lit(s).cast("bigint") for s in sets))))
    counts = each.groupBy("_set", _masked(F.col("_set")).alias("_values")).agg(F.sum("_copies").alias("_copies"))
    rules = F.array(
        *(F.struct(*(F.lit(n).cast("bigint").alias(c) for c, n in (("set", _bits(d | {a})), ("by", _bits(d)), ("dependent", a)))) for d, a in tried)
    )
    own = F.filter(rules, lambda r: r["set"] == F.col("_set"))
    split = counts.select("_values", "_copies", F.inline(own))
    largest = split.groupBy("by", "dependent", _masked(F.col("by")).alias("_key")).agg(F.max("_copies").alias("_copies"))
    return {(r["by"], r["dependent"]): r["kept"] for r in largest.groupBy("by", "dependent").agg(F.sum("_copies").alias("kept")).collect()}


def counted_rows(table: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with ``_values`` (all columns as text) and ``_copies``."""
    texts = F.array(*(F.col(c).cast("string") for c in columns))
    return table.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_values", texts)


def find_rules(rows: DataFrame, columns: list[str], percent: int = 1) -> list[Rule]:
    """The smallest column sets that determine another column in all but ``percent`` of the rows.

    ``rows`` comes from :func:`counted_rows`. Violations are the fewest rows to
    remove so that the rule holds without exception. NULLs agree with each other.
    """
    total = rows.agg(F.sum("_copies")).first()[0] or 0
    found: list[Rule] = []
    for size in range(1, len(columns)) if total else ():
        tried = [
            (frozenset(chosen), a)
            for a in range(len(columns))
            for chosen in combinations([c for c in range(len(columns)) if c != a], size)
            if not any(r.dependent == a and r.determinants < set(chosen) for r in found)
        ]
        if not tried:
            break
        kept = _kept_rows(rows, tried)
        violations = [Rule(d, a, total - kept[_bits(d), a]) for d, a in tried]
        found += [r for r in violations if r.violations * 100 <= percent * total]
    return found


def rule_names(rule: Rule, columns: list[str]) -> tuple[str, str]:
    return "+".join(columns[c] for c in sorted(rule.determinants)), columns[rule.dependent]


def breaking_rows(rows: DataFrame, columns: list[str], rules: list[Rule]) -> DataFrame:
    """``determinants, dependent``, the table's columns and ``copies`` of every row to remove for each rule.

    Among the rows that agree in the determinants, those with the most
    frequent dependent value stay (the greatest of equally frequent ones).
    """
    entries = [
        F.struct(
            *(F.lit(n).alias(c) for n, c in zip(rule_names(r, columns), ("determinants", "dependent"), strict=True)),
            F.lit(_bits(r.determinants)).cast("bigint").alias("_by"),
            F.lit(r.dependent).alias("_at"),
        )
        for r in rules
        if r.violations
    ]
    kind = "array<struct<determinants: string, dependent: string, _by: bigint, _at: int>>"
    each = rows.select("*", F.inline(F.array(*entries).cast(kind)))
    value = F.struct(F.get("_values", F.col("_at")).alias("value"))
    keyed = each.select("determinants", "dependent", _masked(F.col("_by")).alias("_key"), value.alias("_value"), *columns, "_copies")
    key = ["determinants", "dependent", "_key"]
    counts = keyed.groupBy(*key, "_value").agg(F.sum("_copies").alias("_times"))
    chosen = counts.groupBy(*key).agg(F.max(F.struct("_times", "_value")).alias("_top"), F.count("*").alias("_kinds")).where("_kinds > 1")
    return keyed.join(chosen, key).where(F.col("_value") != F.col("_top._value")).select(
        "determinants", "dependent", *columns, F.col("_copies").alias("copies")
    )
