"""Changes in market data: small made-up tables against plain Python, and loads that break off."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martguard.operators import compare, dependencies, drivers, shifts, spelling
from martguard.plans import customer, market_changes, market_reports
from martguard.plans.market import CLASSIFIED_FACT_SQL, MASTER_COLUMNS, RAW_COLUMNS
from martguard.session import read_table, scratch_database
from martguard.sources import tables
from tests.conftest import data_folder, duck, rows_of


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    draw = random.Random(5)
    # Made-up names over a tiny alphabet, so that many are close; some are empty or NULL.
    names = [("g" + draw.choice("12"), "".join(draw.choices("ab정𝒳", k=draw.randint(0, 7)))) for _ in range(160)]
    left, right = names[:80] + [("g1", None), (None, "ab")], names[80:] + [("g1", None), (None, "ab")]
    schema = "g string, t string"
    found = spelling.close_texts(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "g", "t")
    expected = {(g, a, b, _edits(a, b)) for g, a in names[:80] for h, b in names[80:] if g == h and _edits(a, b) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_change_without_movement_has_no_drivers(spark):
    schema = "m int, a string, b string, change long, movement long"
    cells = spark.createDataFrame([(1, "x", None, 0, 0), (2, "x", None, 9, 9), (2, "y", "z", -1, 1)], schema)
    found = drivers.change_drivers(cells, "m", ["a", "b"]).collect()
    assert sorted(tuple(r) for r in found) == [(2, "a+b", "x", None, 9, 9), (2, "a+b", "y", "z", -1, 1)]
    assert drivers.change_drivers(cells.limit(0), "m", ["a", "b"]).count() == 0


def _plain_rules(rows: list[tuple], columns: list[str]) -> set[tuple]:
    held, names = {}, set()
    for size in range(1, len(columns)):
        for a in range(len(columns)):
            for by in combinations([c for c in range(len(columns)) if c != a], size):
                groups: dict[tuple, Counter] = {}
                for r in rows:
                    groups.setdefault(tuple(r[c] for c in by), Counter())[r[a]] += 1
                broken = len(rows) - sum(max(g.values()) for g in groups.values())
                if broken * 100 <= len(rows) and not any(set(h) < set(by) for h in held.get(a, [])):
                    held.setdefault(a, []).append(by)
                    names.add(("+".join(columns[c] for c in by), columns[a], broken))
    return names


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_master_rules_equal_a_count_of_all_combinations(spark, dataset):
    database = scratch_database(spark, "rules")
    master = read_table(spark, data_folder(dataset), "product_master").select(*MASTER_COLUMNS)
    found = {tuple(r) for r in market_changes.product_master_rules(spark, data_folder(dataset), database).collect()}
    rows = [tuple(r) for r in master.collect()]
    assert found == _plain_rules(rows, MASTER_COLUMNS)
    broken = spark.table(f"{database}.rule_violations")
    sums = {(r[0], r[1]): r[2] for r in broken.groupBy("determinants", "dependent").agg(F.sum("copies")).collect()}
    assert sums == {(d, a): n for d, a, n in found if n}
    for determinants, dependent, n in found:
        if n and "+" not in determinants:
            bad = broken.where((F.col("determinants") == determinants) & (F.col("dependent") == dependent)).collect()
            rest = Counter(rows) - Counter({tuple(r[c] for c in MASTER_COLUMNS): r["copies"] for r in bad})
            by, a = MASTER_COLUMNS.index(determinants), MASTER_COLUMNS.index(dependent)
            assert len({(r[by], r[a]) for r in rest}) == len({r[by] for r in rest})


def test_rules_of_an_empty_table(spark):
    rows = dependencies.counted_rows(spark.createDataFrame([], "a string, b int"), ["a", "b"])
    assert dependencies.find_rules(rows, ["a", "b"]) == []
    assert dependencies.breaking_rows(rows, ["a", "b"], []).count() == 0


def test_doubled_amounts_shift_at_the_same_time(spark):
    rows = [("a", 1, 10**15), ("a", 2, 10**15 + 1), ("a", 3, 10**15 + 1), ("b", 2, 5), ("c", 1, 7), ("c", 2, 7), ("c", 3, 7)]
    once = spark.createDataFrame(rows, "k string, p int, a long")
    found = {r["k"]: r for r in shifts.level_shifts(once, "k", "p", "a", [1, 2, 3]).collect()}
    again = {r["k"]: r for r in shifts.level_shifts(once.withColumn("a", F.col("a") * 2), "k", "p", "a", [1, 2, 3]).collect()}
    assert set(found) == {"a", "b"}
    assert (found["a"]["shift"], found["a"]["strength"]) == (2, pytest.approx(1.0))
    assert found["b"]["shift"] == 2 and found["b"]["strength"] == pytest.approx(0.25)
    assert {k: (r["shift"], r["strength"]) for k, r in found.items()} == {k: (r["shift"], r["strength"]) for k, r in again.items()}
    assert shifts.level_shifts(once.limit(0), "k", "p", "a", []).count() == 0


@pytest.mark.parametrize("buckets", [compare.BUCKETS, (2, 4)])
def test_differences_do_not_depend_on_order_or_side(spark, buckets):
    rows = [(k % 7, None if k % 5 == 0 else f"v{k % 11}") for k in range(300)]
    before = spark.createDataFrame(rows, "k int, v string")
    after = spark.createDataFrame([*reversed(rows[:-1]), (None, "V1"), (3, None), (None, None)], "k int, v string")
    counts = [Counter(tuple(r) for r in side.collect()) for side in (before, after)]
    expected = {(*r, counts[0][r], counts[1][r]) for r in counts[0] | counts[1] if counts[0][r] != counts[1][r]}
    assert {tuple(r) for r in compare.differing_rows(before, after, ["k"], buckets=buckets).collect()} == expected
    assert {(*r[:2], r[3], r[2]) for r in compare.differing_rows(after, before, ["v"], buckets=buckets).collect()} == expected
    assert compare.differing_rows(before, before.repartition(3), ["k"], buckets=buckets).count() == 0
    assert compare.differing_rows(before.limit(0), before.limit(0), ["k"], buckets=buckets).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_customer_spans_are_close_to_exact_counts(spark, dataset):
    exact = {r[:2]: r[2] for r in duck(data_folder(dataset)).sql(customer.EXACT_CUSTOMER_SPANS_SQL).fetchall()}
    found = {(r[0], r[1]): r[2] for r in customer.active_customer_spans(spark, data_folder(dataset)).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[span] - n) <= 0.05 * n for span, n in exact.items())


def _inputs(spark, dataset):
    return [read_table(spark, data_folder(dataset), t) for t in ("rx_sales_raw", "product_master", "atc_class_map")]


def _files(spark, table: str) -> dict[str, float]:
    paths = (r[0].removeprefix("file:") for r in spark.table(table).select(F.input_file_name()).distinct().collect())
    return {os.path.basename(p): os.path.getmtime(p) for p in map(os.path.normpath, paths)}


def test_a_broken_off_load_is_repeated_without_loss_or_copies(spark, monkeypatch):
    raw, master, mapping = _inputs(spark, "odd")
    database = scratch_database(spark, "late_load")
    fact = f"{database}.fct_market_sales"
    market_changes.load_new_deliveries(raw, master, mapping, database, dt.datetime(2025, 7, 1)).collect()

    def fail(*_):
        raise OSError("lost connection")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "append_table", fail)
        with pytest.raises(OSError, match="lost connection"):
            market_changes.load_new_deliveries(raw, master, mapping, database)
    months = market_changes.load_new_deliveries(raw, master, mapping, database).collect()
    expected = sorted((tuple(r) for r in duck(data_folder("odd")).sql(CLASSIFIED_FACT_SQL).fetchall()), key=repr)
    assert rows_of(spark.table(fact).drop("month_key")) == expected
    assert sum(r["new_deliveries"] for r in months) > 0
    files = _files(spark, fact)
    again = market_changes.load_new_deliveries(raw, master, mapping, database).collect()
    assert _files(spark, fact) == files and sum(r["new_deliveries"] for r in again) == 0


def test_only_touched_months_are_rewritten(spark):
    day = dt.datetime(2025, 2, 1)
    schema = read_table(spark, data_folder("odd"), "rx_sales_raw").select(*RAW_COLUMNS).schema
    _, master, mapping = _inputs(spark, "odd")
    first = [(m, "A", "M", "R", 1, 5, "f1", day) for m in ("20250101", "20250201", "", None)]
    late = [(m, "A", "M", "R", 1, 7, "f2", day + dt.timedelta(days=40)) for m in ("20250101", None)]
    database = scratch_database(spark, "touched")
    market_changes.load_new_deliveries(spark.createDataFrame(first, schema), master, mapping, database)
    before = _files(spark, f"{database}.fct_market_sales")
    months = market_changes.load_new_deliveries(spark.createDataFrame(first + late, schema), master, mapping, database)
    assert {tuple(r) for r in months.collect()} == {("20250101", 1, 2, 12), ("20250201", 0, 1, 5), ("", 0, 1, 5), (None, 1, 2, 12)}
    after = _files(spark, f"{database}.fct_market_sales")
    assert len(before.keys() & after.keys()) == 2


def test_an_empty_delivery_changes_nothing_and_is_not_released(spark):
    raw, master, mapping = _inputs(spark, "sf0.001")
    database = scratch_database(spark, "empty_delivery")
    known = master.unionByName(raw.select("product").distinct().join(master, "product", "left_anti"), allowMissingColumns=True)
    assert market_reports.load_market_month(raw, known, mapping, database, 1)
    before = [spark.table(f"{database}.{t}").count() for t in ("fct_market_sales", "class_month_sales", "load_history")]
    assert not market_reports.load_market_month(raw.limit(0), known, mapping, database, 2)
    with pytest.raises(tables.EmptyInputError):
        tables.rebuild_table(raw.limit(0), f"{database}.fct_market_sales")
    assert [spark.table(f"{database}.{t}").count() for t in ("fct_market_sales", "class_month_sales", "load_history")] == before


def test_a_second_repair_cycle_is_released_too(spark):
    raw, master, mapping = _inputs(spark, "sf0.001")
    database = scratch_database(spark, "two_cycles")
    missing = raw.select("product").distinct().join(master, "product", "left_anti")
    additions = master.limit(0).unionByName(missing, allowMissingColumns=True)
    for first in (1, 3):
        rows = market_reports.load_and_repair_market(raw, master, mapping, additions, database).collect()
        assert {(r["run"], r["released"]) for r in rows} == {(first, False), (first + 1, True)}
