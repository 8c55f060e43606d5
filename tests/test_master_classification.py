"""Classification through the product master: gaps in the master and in the class map, and their repair."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martguard.operators import classify as cl

MONTH = "20250301"
# Made-up sales of one month. Two products have no master row, and one has a code without a class.
SALES = [
    (MONTH, "Nadiol 시럽", "한빛약품", 75_500_000),
    (MONTH, "Tervax 주", "Orion Bio", 18_000_000),
    (MONTH, "Nadiol 정 20mg", "한빛약품", 64_500_000),
    (MONTH, "Quilor 겔", "두레제약", 9_000_000),
    (MONTH, "Nadiol 정 5mg", "한빛약품", 42_000_000),
    (MONTH, "Tervax 패치", "Orion Bio", 31_000_000),
]
MASTER = [
    ("Nadiol 시럽", "Nadiol", "한빛약품", "C1", "nadolin"),
    ("Nadiol 정 5mg", "Nadiol", "한빛약품", "C1", "nadolin"),
    ("Quilor 겔", "Quilor", "두레제약", "G9", None),
    ("Tervax 주", "Tervax", "Orion Bio", "D4", "tervacin, lidocaine"),
]
GAPS = [
    ("Nadiol 정 20mg", "Nadiol", "한빛약품", "C1", "nadolin"),
    ("Tervax 패치", "Tervax", "Orion Bio", "D4", "tervacin"),
]
MASTER_SCHEMA = "product string, brand string, manufacturer string, atc string, ingredient string"
SALES_SCHEMA = "datekey string, product string, manufacturer string, filled_amt bigint"


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(SALES, SALES_SCHEMA)


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame(MASTER, MASTER_SCHEMA)


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame([("C1", "순환기"), ("D4", "피부")], "atc string, item_class_group string")


@pytest.fixture(scope="module")
def gaps(spark):
    return spark.createDataFrame(GAPS, MASTER_SCHEMA)


def share_of(raw, master, mapping):
    row = cl.unclassified_share(cl.classified_groups(raw, master, mapping, [])).first()
    return row["unclassified_amt"], row["total_amt"], row["ratio"]


def test_a_brand_shows_its_unclassified_variant(raw, master, mapping):
    month = cl.filter_slice(raw, equals={"datekey": MONTH}, startswith={"product": "Nadiol"})
    groups = cl.classified_groups(month, master, mapping, ["manufacturer"], master_columns=("brand", "atc"))
    rows = cl.sales_summary(groups, ["product", "brand", "item_class_group"]).collect()
    assert [(r["product"], r["brand"], r["item_class_group"], r["amt_m"]) for r in rows] == [
        ("Nadiol 시럽", "Nadiol", "순환기", 76.0),
        ("Nadiol 정 20mg", None, None, 65.0),
        ("Nadiol 정 5mg", "Nadiol", "순환기", 42.0),
    ]


def test_filling_gaps_again_changes_nothing(master, gaps):
    filled = cl.patch_master(master, gaps, ["product"])
    assert sorted(cl.patch_master(filled, gaps, ["product"]).select("product").collect()) == sorted(
        filled.select("product").collect()
    )
    with pytest.raises(cl.RepeatedKeyError):
        cl.patch_master(master, gaps.unionByName(gaps.limit(1)), ["product"])


def test_a_product_listed_twice_counts_twice(raw, master, mapping):
    twice = master.unionByName(master.where(F.col("product") == "Tervax 주"))
    fact = cl.classify_fact(raw, twice, mapping)
    assert fact.count() == 7
    assert fact.where(F.col("product") == "Tervax 주").agg(F.sum("filled_amt")).first()[0] == 36_000_000
    hops = {r["hop"]: r for r in cl.classification_fanout(raw, twice, mapping).collect()}
    assert (hops["product"]["view_rows"], hops["product"]["unmatched_rows"]) == (5, 2)
    assert (hops["atc"]["fact_rows"], hops["atc"]["unmatched_rows"]) == (5, 1)


def test_inner_variant_drops_both_kinds_of_gap(raw, master, mapping):
    fact = cl.classify_fact(raw, master, mapping, how="inner")
    assert fact.agg(F.count("*"), F.sum("filled_amt"), F.count("item_class_group")).first()[:] == (3, 135_500_000, 3)


def test_slices_respect_case_and_nulls(spark):
    # Made-up rows: case variants, a company prefix and a NULL manufacturer.
    df = spark.createDataFrame(
        [
            ("20251201", "CENOVOKA 정", "VOPIKO제약"),
            ("20251201", "cenovoka 정", "(주)Vopiko제약"),
            ("20251201", "Cenovoka 정", None),
            ("20251101", "Cenovoka 정", "Vopiko제약"),
        ],
        "datekey string, product string, manufacturer string",
    )
    hit = cl.filter_slice(
        df, equals={"datekey": "20251201"}, contains={"product": "cenovoka"}, startswith={"manufacturer": "vopiko"},
        ignore_case=True,
    )
    assert [r["product"] for r in hit.collect()] == ["CENOVOKA 정"]
    exact = cl.filter_slice(df, contains={"product": "cenovoka"})
    assert exact.count() == 1


def test_like_patterns_and_enrichment(spark, raw, master):
    assert cl.filter_slice(raw, like={"product": "Nadiol 정 _mg"}).count() == 1
    assert cl.filter_slice(raw, like={"product": "nadiol%"}, ignore_case=True).count() == 3
    enriched = cl.enrich_fact(raw, master, ["product"], ["brand", "atc"], view="v_enriched")
    assert enriched.count() == 4
    assert spark.table("v_enriched").where(F.col("brand") == "Nadiol").count() == 2


def test_spelling_variants(spark):
    from martguard.functions import collapse_blanks, company_key

    # Made-up spellings: a doubled inner blank, a trailing blank, a company prefix, case.
    raw = spark.createDataFrame(
        [
            ("A  정 10mg", "(주)Vopiko제약", 5),
            ("A 정 10mg ", "Vopiko 제약", 7),
            ("A 정 10mg", "Vopiko제약", 11),
            ("A 정 10mg", "Vopiko제약", None),
            ("B 정", "VOPIKO제약 ", 13),
            ("C 정", None, 1),
        ],
        "product string, manufacturer string, filled_amt bigint",
    )
    master = spark.createDataFrame([("A 정 10mg",), ("B 정",)], "product string")
    pairs = sorted(tuple(r) for r in cl.spelling_matches(raw, master, collapse_blanks).collect())
    assert pairs == [("A  정 10mg", "A 정 10mg", 1, 5), ("A 정 10mg ", "A 정 10mg", 1, 7)]
    groups = cl.spelling_groups(raw, "manufacturer", company_key, "filled_amt").collect()
    assert len(groups) == 1
    g = groups[0]
    assert (g["manufacturer_key"], g["canonical"], g["spellings"], g["rows"]) == ("vopiko제약", "Vopiko제약", 4, 5)
    assert (g["amt"], g["variant_rows"], g["variant_amt"]) == (36, 3, 25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    amounts=st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=25),
    missing=st.sets(st.integers(0, 5), max_size=3),
)
def test_left_classification_keeps_the_total_with_unique_lookups(spark, amounts, missing):
    products = [f"P{i} 정" for i in range(6)]
    raw = spark.createDataFrame(
        [(MONTH, products[i % 6], "M", a) for i, a in enumerate(amounts)],
        "datekey string, product string, manufacturer string, filled_amt bigint",
    )
    master = spark.createDataFrame(
        [(p, p[:2], "M", f"A{i % 3}", None) for i, p in enumerate(products) if i not in missing], MASTER_SCHEMA
    )
    mapping = spark.createDataFrame([("A0", "x"), ("A1", "y")], "atc string, item_class_group string")
    fact = cl.classify_fact(raw, master, mapping)
    assert fact.count() == len(amounts)
    total = sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None
    assert fact.agg(F.sum("filled_amt")).first()[0] == total
    share = cl.unclassified_share(cl.classified_groups(raw, master, mapping, [])).first()
    assert share["total_amt"] == total


def test_share_by_period(spark, raw, master, mapping):
    other = spark.createDataFrame([("20250401", "Tervax 패치", "Orion Bio", 700), (None, "Tervax 주", None, 50)], SALES_SCHEMA)
    rows = cl.unclassified_share_by_period(
        cl.classified_groups(raw.unionByName(other), master, mapping, ["datekey"])
    ).collect()
    assert [(r["datekey"], r["unclassified_amt"], r["ratio"]) for r in rows] == [
        (MONTH, 104_500_000, 0.4354),
        ("20250401", 700, 1.0),
        (None, 0, 0.0),
    ]


def test_month_close_counts_each_orphan_once_per_month(spark, master, mapping):
    """The checks read a written fact, whose orphans are group rows; compare with known counts."""
    from martguard.plans.market import month_close_checks

    rows = [
        (MONTH, "Lumir 액", "두레제약", 10),
        (MONTH, "Lumir 액", "두레제약", 20),  # the same orphan twice in one month
        (MONTH, None, "두레제약", 5),  # a NULL product is unclassified but not a named orphan
        (MONTH, "Tervax 주", "Orion Bio", 7),
        ("20250401", "Lumir 액", "두레제약", None),
        ("20250401", "Zemin 산", "한빛약품", 3),
        (None, "Zemin 산", "한빛약품", 4),
        ("20250501", "Tervax 주", "Orion Bio", 6),
    ]
    twice = master.unionByName(master.where(F.col("product") == "Tervax 주"))  # a repeated master key
    fact = cl.classify_fact(spark.createDataFrame(rows, SALES_SCHEMA), twice, mapping)
    checks = month_close_checks(fact, twice).collect()
    assert {r["datekey"]: (r["orphan_products"], r["orphan_amt"], r["passed"]) for r in checks} == {
        MONTH: (1, 30, False),
        "20250401": (2, 3, False),
        "20250501": (0, 0, True),
        None: (1, 4, False),
    }


def test_month_and_brand_can_be_chosen(spark):
    from martguard.plans import market
    from tests.conftest import data_folder

    folder = data_folder("sf0.001")
    raw = spark.read.parquet(f"{folder}/rx_sales_raw.parquet").where("datekey = '20250601' and manufacturer is not null")
    other = raw.first()
    rows = market.sales_month_slice(spark, folder, "20250601", other.product.lower(), other.manufacturer.lower())
    assert {(r.datekey, r.product) for r in rows.collect()} >= {("20250601", other.product)}
