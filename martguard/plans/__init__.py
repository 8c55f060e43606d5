"""Ready-made jobs over the warehouse tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules that needs only ``(spark, folder)``, by name."""
    from martguard.plans import customer, market, market_changes, market_reports, master_rollout, runs, streams, uploads

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (customer, market, market_changes, market_reports, master_rollout, runs, uploads, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty]
            if needed == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
