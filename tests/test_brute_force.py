"""Column functions against plain-Python versions on random texts.

The texts are random mixes of letters (accented too), digits, punctuation,
ASCII and Unicode spaces, date-like and number-like pieces, generated with a
fixed seed; each function runs once over all of them in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import regex
from pyspark.sql import functions as F

from crecer import config
from crecer.functions import classify_keywords, normalize_text, parse_date, to_number

ALPHABET = list("abcxyzABCXYZáéíóúñÑüÜ0123456789.,-()/#_:;'\"") + [" ", "\t", " ", " "]
PIECES = ["SEVERA", "moderada", "Leve", "nan", "NaN", "1e3", ".5", "12,5", "2020-02-30",
          "3/4/2020", "2021-01-05 10:00:00", "12/31/2019", "inf", "-7.25", "  "]
SPACE = r"[ \t\n\x0b\x0c\r\p{Z}]"


def _texts(n: int = 3000) -> list[str | None]:
    rng = random.Random(20270110)
    out: list[str | None] = [None]
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            if rng.random() < 0.4:
                parts.append(rng.choice(PIECES))
            else:
                parts.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 6))))
        out.append("".join(parts))
    return out


def py_normalize(x: str | None) -> str:
    t = "NAN" if x is None else x
    t = regex.sub(rf"^{SPACE}+|{SPACE}+$", "", t).upper()
    if t == "NAN":
        t = ""
    return regex.sub(r"[^\p{L}\p{N}_ \t\n\x0b\x0c\r\p{Z}]", "", t)


def py_number(x: str | None) -> float | None:
    # \s in the pattern is ASCII white space, as in Java and RE2.
    if x is None or not re.fullmatch(config.NUMBER_PATTERN.strip("^$"), x, flags=re.ASCII):
        return None
    return float(x.strip())


def py_date(x: str | None) -> dt.date | None:
    if x is None:
        return None
    t = regex.sub(rf"^{SPACE}+|{SPACE}+$", "", x)
    for shape, fmt in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
                       (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                       (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")]:
        if re.fullmatch(shape, t, flags=re.ASCII):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def py_classify(x: str) -> str:
    for k in config.LEVEL_KEYWORDS:
        if k in x:
            return k
    return config.UNCLASSIFIED


def test_functions_match_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    rows = df.select(
        "i",
        normalize_text("x").alias("norm"),
        to_number("x").alias("num"),
        parse_date("x").alias("date"),
        classify_keywords(normalize_text("x")).alias("level"),
    ).orderBy("i").collect()
    for r in rows:
        x = texts[r["i"]]
        assert r["norm"] == py_normalize(x), repr(x)
        want = py_number(x)
        assert (r["num"] is None and want is None) or abs(r["num"] - want) <= 1e-9 * max(1, abs(want)), repr(x)
        assert r["date"] == py_date(x), repr(x)
        assert r["level"] == py_classify(py_normalize(x)), repr(x)
