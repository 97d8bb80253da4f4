"""Scalar column functions on small hand-made values, odd ones included.

All values (names, codes, dates) are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crecer import config
from crecer.functions import (
    age_band,
    classify_keywords,
    digits_to_long,
    fill_constant,
    months_elapsed,
    normalize_text,
    parse_date,
    prefix_key,
    strip_zero_suffix,
    to_number,
    to_whole_long,
    truncate_to_int,
)


def _map(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_to_whole_long(spark):
    got = _map(spark, ["12", "12.0", "12.5", "s/n", None, " 0042 ", "1e3", "-7", "99999999999999999999"], to_whole_long)
    assert got == [12, 12, None, None, None, 42, 1000, -7, None]


def test_strip_zero_suffix(spark):
    got = _map(spark, ["990.00", "9900", "0990", "9.50", None, "12.0 ", "1100.0"], strip_zero_suffix)
    assert got == ["990", "9900", "0990", "9.50", None, "12.0 ", "1100"]


def test_parse_date(spark):
    got = _map(
        spark,
        ["2020-02-30", "3/4/2020", "2020-02-03 10:00:00", "2020", "sin fecha", " 2021-01-05 ",
         "00/00/0000", "12/31/2019", "2020-1-05", None],
        parse_date,
    )
    assert got == [
        None, dt.date(2020, 3, 4), dt.date(2020, 2, 3), None, None, dt.date(2021, 1, 5),
        None, dt.date(2019, 12, 31), None, None,
    ]


def test_to_number(spark):
    got = _map(spark, ["1e3", ".5", "12,5", "12d", "1_0", "NaN", "inf", "12.0", " -3.25 ", "12.", None], to_number)
    assert got == [1000.0, 0.5, None, None, None, None, None, 12.0, -3.25, 12.0, None]


def test_age_band_both_null_rules(spark):
    ages = [-1.0, 12.0, 12.5, 24.0, 36.0, 60.0, 61.0, None]
    kept = _map(spark, ages, age_band, "double")
    catch_all = _map(spark, ages, lambda c: age_band(c, null_label=config.AGE_BAND_LABELS[-1]), "double")
    assert kept == ["0-12 meses", "0-12 meses", "13-24 meses", "13-24 meses", "25-36 meses",
                    "37-60 meses", "Mayor a 60 meses", None]
    assert catch_all[:-1] == kept[:-1] and catch_all[-1] == "Mayor a 60 meses"


def test_age_band_needs_one_more_label():
    with pytest.raises(ValueError):
        age_band("x", edges=[1, 2], labels=["a", "b"])


def test_normalize_text(spark):
    got = _map(
        spark,
        ["e44.0", "Cañar", "a - b", "nan", None, "n.a.n", "Fernando", "  padded\t", "Niño_1 (x)"],
        normalize_text,
    )
    assert got == ["E440", "CAÑAR", "A  B", "", "", "NAN", "FERNANDO", "PADDED", "NIÑO_1 X"]


def test_fill_constant(spark):
    assert _map(spark, ["Bajo peso", None, " x "], fill_constant) == ["Bajo peso", "DESCONOCIDO", " x "]


def test_classify_keywords(spark):
    got = _map(
        spark,
        ["LEVE A SEVERA", "ANEMIA MODERADA", "RELEVE", "SEVERO", "", None, "DESNUTRICION LEVE"],
        classify_keywords,
    )
    assert got == ["SEVERA", "MODERADA", "LEVE", "NO ESPECIFICADA", "NO ESPECIFICADA",
                   "NO ESPECIFICADA", "LEVE"]


def test_prefix_key(spark):
    got = _map(spark, ["0-12 meses", "13-24 meses", "Mayor a 60 meses", "SEVERA", "leve"], prefix_key)
    assert got == ["000-1", "0013-", "00MAY", "00SEV", "00LEV"]


def test_months_elapsed(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2020, 1, 31), dt.date(2020, 2, 29)),
            (dt.date(2021, 1, 30), dt.date(2021, 2, 28)),
            (dt.date(2020, 1, 15), dt.date(2020, 1, 10)),
            (None, dt.date(2020, 1, 10)),
        ],
        "b date, e date",
    )
    got = [r[0] for r in df.select(months_elapsed("e", "b")).collect()]
    assert got == [1, 0, -1, None]


def test_truncate_and_digits(spark):
    assert _map(spark, [7.5, -7.5, 3e10, None], truncate_to_int, "double") == [7, -7, None, None]
    assert _map(spark, ["010150", "01a", " 1", None], digits_to_long) == [10150, None, None, None]
