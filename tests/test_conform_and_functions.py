"""Text typing at ingestion, audited casts, cell-type profiles and exact rounding."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martguard.functions import div_round_half_away, is_decimal_text, parse_yyyymmdd, ratio_or_zero
from martguard.operators.conform import (
    SchemaMismatch,
    cast_with_audit,
    conform_schema,
    normalize_strings,
    profile_cell_types,
    stamp_load_date,
)


@pytest.mark.parametrize(
    "num,den,places,expected",
    [
        (10625, 10000, 3, 1.063),
        (-10625, 10000, 3, -1.063),
        (10625, -10000, 3, -1.063),
        (1, 3, 3, 0.333),
        (2, 3, 3, 0.667),
        (5, 10, 0, 1.0),
        (-5, 10, 0, -1.0),
        (260, 2570, 4, 0.1012),
        (4_999_999, 1_000_000, 0, 5.0),
        (2_499_999, 1_000_000, 0, 2.0),
        (9_000_000_000_000_000_000 // 10, 3, 2, 300_000_000_000_000_000.0),
    ],
)
def test_rounding_is_half_away_from_zero_and_exact(spark, num, den, places, expected):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(38,0), d decimal(38,0)")
    assert df.select(div_round_half_away("n", "d", places)).first()[0] == expected


def test_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 5)], "n bigint, d bigint")
    rows = df.select(div_round_half_away("n", "d", 3).alias("r"), ratio_or_zero("n", "d", 3).alias("z")).collect()
    assert [r["r"] for r in rows] == [None, None, None]
    assert [r["z"] for r in rows] == [0.0, 0.0, 0.0]


def test_datekey_parsing_accepts_only_eight_digit_calendar_dates(spark):
    # Made-up keys: good, dashed, short, impossible day, full-width digits, blank, NULL.
    keys = ["20250301", "2025-03-01", "202503", "20250230", "２０２５０３０１", " 20250301", None]
    df = spark.createDataFrame([(k,) for k in keys], "datekey string")
    typed, audit = cast_with_audit(df, {"datekey": ("datekey_date", parse_yyyymmdd)})
    ok = [r["datekey_date"] is not None for r in typed.collect()]
    assert ok == [True, False, False, False, False, False, False]
    row = audit.first()
    assert (row["column"], row["non_null"], row["failed"]) == ("datekey", 6, 5)


def test_decimal_text(spark):
    values = ["123", " 12 ", "-3.5", "+1e5", "1.5E-3", "nan", "inf", "1,000", ".5", "12a", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_decimal_text("v")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False, None]


def test_normalize_keeps_null_and_nan_as_null(spark):
    df = spark.createDataFrame(
        [(1.5, 123, "nan"), (float("nan"), None, None), (None, 2, "text")], "x double, n bigint, s string"
    )
    rows = normalize_strings(df).collect()
    assert [tuple(r) for r in rows] == [("1.5", "123", "nan"), (None, None, None), (None, "2", "text")]
    assert all(t == "string" for _, t in normalize_strings(df).dtypes)


def test_conform_binds_by_name_and_rejects_missing(spark):
    df = spark.createDataFrame([("P1", "B1", 7, "x")], "Product string, Brand string, ATC bigint, Remark string")
    out = conform_schema(df, ["Brand", "Product"], extra=["ATC"])
    assert out.columns == ["Brand", "Product", "ATC"]
    assert tuple(out.first()) == ("B1", "P1", "7")
    with pytest.raises(SchemaMismatch):
        conform_schema(df, ["Ingredient", "Product"])


def test_double_column_nan_is_null_in_both_arrow_modes(spark):
    pdf = pd.DataFrame({"share": [0.5, math.nan, None]})
    results = []
    for arrow in ("true", "false"):
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
        df = normalize_strings(spark.createDataFrame(pdf, "share double"))
        results.append([r[0] for r in df.collect()])
    spark.conf.unset("spark.sql.execution.arrow.pyspark.enabled")
    assert results[0] == results[1] == ["0.5", None, None]


def test_cell_profile_counts_add_up(spark):
    # Made-up master cells: blanks, numbers with blanks around them, 'nan' text, leading zeros.
    rows = [("P1", "123"), ("P2", " 42 "), ("P3", "nan"), ("P4", None), ("P5", "   "), ("P6", "007"), ("P7", "amlo")]
    df = spark.createDataFrame(rows, "product string, ingredient string")
    prof = {r["column"]: r for r in profile_cell_types(df, ["product", "ingredient"]).collect()}
    ing = prof["ingredient"]
    assert (ing["blank_cnt"], ing["numeric_cnt"], ing["text_cnt"], ing["mixed"]) == (2, 3, 2, True)
    prod = prof["product"]
    assert (prod["blank_cnt"], prod["numeric_cnt"], prod["text_cnt"], prod["mixed"]) == (0, 0, 7, False)
    assert df.select(F.count("*")).first()[0] == sum(ing[k] for k in ("blank_cnt", "numeric_cnt", "text_cnt"))


def test_scale_settings_grow_with_input():
    from martguard.session import scale_settings

    small = scale_settings(10 << 30)
    large = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // 10 // (128 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_case_folding_for_slices(spark):
    from martguard.functions import fold_case

    # Made-up names: Latin capitals, Greek final sigma, long s, Hangul.
    df = spark.createDataFrame([("CENOVOKA 정",), ("ΟΔΥΣΣΕΥΣ",), ("ſample",), ("제약",)], "v string")
    got = [r[0] for r in df.select(fold_case("v")).collect()]
    assert got == ["cenovoka 정", "οδυσσευσ", "sample", "제약"]
