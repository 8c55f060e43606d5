"""Rows that were in force at a point in time.

A table that keeps a row for every change of a key has one version of the key
in force at any time: the newest that had begun. :func:`key_histories` turns
such a table into a lookup with one row per key, holding its versions in
order, so a fact finds the version of any time, or of several times, with a
single equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martguard.functions import all_not_null


def key_histories(rows: DataFrame, keys: list[str], since: str, value: str) -> DataFrame:
    """``keys, history``: the values of each key as an array of ``since, value``, oldest first.

    Of several rows that begin together the one with the greatest value
    counts, NULL being the lowest. A history has at most one entry per
    distinct beginning, however many rows repeat. Rows without a key or a
    beginning are left out.
    """
    dated = rows.where(all_not_null([*keys, since]))
    begun = dated.groupBy(*keys, F.col(since).alias("since")).agg(F.max(F.struct(F.col(value).alias("value"))).alias("_top"))
    entry = F.struct("since", F.col("_top.value").alias("value"))
    return begun.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("history"))


def value_at(history: Column | str, at: Column) -> Column:
    """The value in force at ``at``; NULL before the first version and without a history."""
    return F.try_element_at(F.filter(history, lambda v: v["since"] <= at), F.lit(-1))["value"]


def latest_value(history: Column | str) -> Column:
    """The value of the newest version."""
    return F.try_element_at(F.col(history) if isinstance(history, str) else history, F.lit(-1))["value"]
