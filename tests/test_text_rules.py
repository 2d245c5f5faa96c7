"""Free-text money, date and duration rules on hand-written vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import extract_film_id, parse_minutes, parse_money, parse_release_date

MONEY = [
    ("$21.5 million", False, 21.5e6),
    ("$1.5 Billion", False, 1.5e9),
    ("US$ 7 millon", False, 7e6),
    ("$3 million", False, 3e6),
    ("$12,345,678", False, 12345678.0),
    ("$1,234.56", False, 1234.0),
    ("$1.234", False, 1.234),
    ("$1.234.567", False, None),
    ("$1,234 million", False, None),
    ("$1,234,567 million", False, 1234.0),
    ("$10–12 million", False, 12e6),
    ("$10-$12 million", False, 12e6),
    ("$5 million (re-release)", False, 5e6),
    ("$5 million (1998–99)", False, None),
    ("$4[2] million", True, 4e6),
    ("$4[2] million", False, None),
    ("$500", False, None),
    ("$1234567", False, None),
    ("£3 million", False, None),
    ("$ 2.5 million", False, 2.5e6),
    (None, False, None),
]


@pytest.mark.parametrize("text,cite,expected", MONEY)
def test_money(spark, text, cite, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_money(F.col("t"), strip_citation_marks=cite).alias("v")).first()["v"]
    assert got == expected


DATES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("1989 (festival) July 11, 1990", dt.date(1989, 1, 1)),
    ("February 31, 1990", None),
    ("1990-13-12", None),
    ("TBA", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_release_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_release_date(F.col("t")).alias("v")).first()["v"] == expected


MINUTES = [
    ("102 minutes", 102.0), ("102m", 102.0), ("1 hour 42 minutes", 102.0), ("1h42", 102.0),
    ("2 hrs", 120.0), ("1 hour, 42 minutes", 60.0), ("1.5 hours", 300.0),
    ("90–95 minutes", 95.0), ("102 Minutes", 0.0), ("unknown", 0.0), (None, None),
]


@pytest.mark.parametrize("text,expected", MINUTES)
def test_minutes(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_minutes(F.col("t")).alias("v")).first()["v"] == expected


@pytest.mark.parametrize("link,expected", [
    ("https://x.example/title/tt1234567/", "tt1234567"),
    ("https://x.example/title/tt12345678/", "tt1234567"),
    ("https://x.example/title/TT1234567/", None),
    ("https://x.example/find?q=x", None),
])
def test_film_id(spark, link, expected):
    df = spark.createDataFrame([(link,)], "t string")
    assert df.select(extract_film_id(F.col("t")).alias("v")).first()["v"] == expected
