"""Typing at ingestion: declared text schemas, NULL-safe text, audited casts.

Nothing here infers a type. Columns bind by name, never by position, so a
reordered header cannot swap data; blanks and NaN become SQL NULL, never the
text 'nan'.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martguard.functions import is_decimal_text, strip_whitespace


class SchemaMismatch(ValueError):
    """Declared columns are missing or repeated in the input."""


def normalize_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the chosen columns into text, keeping NULL and NaN as NULL.

    Integers become their plain digits ('123'); text is not trimmed. Spark
    writes large doubles in scientific form (1e7 becomes '1.0E7').
    """
    chosen = set(columns or df.columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name not in chosen:
            out.append(c)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            out.append(F.when(~F.isnan(c), c.cast("string")).alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(*out)


def conform_schema(df: DataFrame, columns: list[str], extra: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Impose declared columns, then extras, all as nullable text, bound by name.

    Raises :class:`SchemaMismatch` when a declared or extra column is missing
    or appears twice; undeclared columns are dropped.
    """
    wanted = list(columns) + list(extra)
    names = df.columns
    missing = [c for c in wanted if c not in names]
    repeated = sorted({c for c in names if names.count(c) > 1 and c in wanted})
    if missing or repeated or len(set(wanted)) != len(wanted):
        raise SchemaMismatch(f"missing={missing} repeated={repeated}")
    text = normalize_strings(df.select(*wanted))
    return text.select(*[F.col(c).cast("string").alias(c) for c in wanted])


def stamp_load_date(df: DataFrame, yymmdd: int | str, name: str = "Create_Date") -> DataFrame:
    """Add the batch date as a constant integer column."""
    return df.withColumn(name, F.lit(int(yymmdd)).cast("int"))


def cast_with_audit(
    df: DataFrame, conversions: dict[str, tuple[str, Callable[[Column], Column]]]
) -> tuple[DataFrame, DataFrame]:
    """Convert text columns explicitly and count the values that fail.

    ``conversions`` maps a source column to ``(target_name, converter)``. The
    first result is ``df`` with the typed columns added (NULL where conversion
    failed); the second has one row per source column: ``column, non_null,
    failed``, where a failure is a non-NULL input whose conversion is NULL.
    """
    typed = df
    for source, (target, convert) in conversions.items():
        typed = typed.withColumn(target, convert(F.col(source)))
    return typed, audit_conversions(typed, {s: t for s, (t, _) in conversions.items()})


def audit_conversions(typed: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """``column, non_null, failed`` for each (source, converted) column pair."""
    aggs = []
    for source, target in pairs.items():
        aggs.append(F.count(F.col(source)).alias(f"{source}__n"))
        aggs.append(F.count_if(F.col(source).isNotNull() & F.col(target).isNull()).alias(f"{source}__f"))
    wide = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("column"), F.col(f"{s}__n").alias("non_null"), F.col(f"{s}__f").alias("failed")
            )
            for s in pairs
        ]
    )
    return wide.select(F.inline(rows))


def profile_cell_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Which text columns mix numbers, text and blanks.

    Per column: ``blank_cnt`` (NULL or empty after trimming white space),
    ``numeric_cnt`` (a plain decimal number after trimming; 'nan', 'inf' and
    grouped digits are text), ``text_cnt`` (the rest) and ``mixed`` (numbers
    and text both present). One aggregate pass covers every column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("string")
        blank = v.isNull() | (strip_whitespace(v) == F.lit(""))
        numeric = ~blank & is_decimal_text(v)
        aggs += [
            F.count_if(blank).alias(f"{c}__b"),
            F.count_if(numeric).alias(f"{c}__n"),
            F.count_if(~blank & ~numeric).alias(f"{c}__t"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__b").alias("blank_cnt"),
                F.col(f"{c}__n").alias("numeric_cnt"),
                F.col(f"{c}__t").alias("text_cnt"),
            )
            for c in columns
        ]
    )
    out = wide.select(F.inline(rows))
    return out.withColumn("mixed", (F.col("numeric_cnt") > 0) & (F.col("text_cnt") > 0))
