"""Domain expressions on hand-built rows: medians, buckets, scores, time parsing, stripping."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from repolens.functions import columns as C
from repolens.operators.marts import upper_median

AS_OF = dt.date(2027, 1, 15)


def test_upper_median(spark):
    df = spark.createDataFrame([("a", 755), ("a", 1644), ("b", 1), ("b", 2), ("b", 3), ("b", 4),
                                ("c", 5), ("d", 3), ("d", 1), ("d", 2)], "g string, x long")
    got = dict(df.groupBy("g").agg(upper_median("x").alias("m")).collect())
    assert got == {"a": 1644.0, "b": 3.0, "c": 5.0, "d": 2.0}


def test_freshness_buckets(spark):
    days = [-1, 30, 31, 90, 91, 180, 181, None]
    rows = [(None if d is None else dt.datetime.combine(AS_OF - dt.timedelta(days=d), dt.time(12)),)
            for d in days]
    df = spark.createDataFrame(rows, "pushed_at timestamp_ntz")
    got = [r[0] for r in df.select(C.freshness_bucket(C.days_since(F.col("pushed_at"), AS_OF))).collect()]
    assert got == ["active", "active", "warm", "warm", "stale", "stale", "cold", "unknown"]


def test_maturity_score(spark):
    cols = ["license_name", "homepage", "has_issues", "has_discussions", "has_wiki", "has_pages",
            "allow_forking", "archived", "disabled"]
    rows = [("MIT", "x", True, True, True, True, True, False, False),
            ("MIT", "x", True, True, True, True, True, True, False),
            ("", "", False, False, False, False, False, False, True)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if i < 2 else 'boolean'}" for i, c in enumerate(cols)))
    assert [r[0] for r in df.select(C.maturity_score()).collect()] == [7, 5, 0]


def test_popularity_score_rounds_half_even(spark):
    df = spark.createDataFrame([(0, 0, 0), (100, 10, 100), (4974, 248, 4974)], "s long, f long, w long")
    got = [r[0] for r in df.select(C.popularity_score(F.col("s"), F.col("f"), F.col("w"))).collect()]
    assert got[0] == 0.0
    assert got[2] == 7.6138
    assert all(round(x, 4) == x for x in got)


def test_round_half_even_matches_binary_rint(spark):
    values = [0.00005, 0.00015, 0.00025, 2.5, 1.23455, 7.61385, 0.000125, 3.14159265]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(C.round_half_even(F.col("x"), 4)).collect()]
    assert got == [float(np.rint(v * 1e4) / 1e4) for v in values]
    # Exact binary ties go to the even neighbour.
    ties = spark.createDataFrame([(0.125,), (0.375,)], "x double")
    assert [r[0] for r in ties.select(C.round_half_even(F.col("x"), 2)).collect()] == [0.12, 0.38]


def test_parse_utc_timestamp(spark):
    texts = ["2026-06-27T18:47:50Z", "2026-06-27T18:47:50+00:00", "2026-06-27T20:47:50+02:00",
             "2026-06-27T18:47:50", "last tuesday", None, "2026-06-27", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_utc_timestamp(F.col("t"))).collect()]
    want = dt.datetime(2026, 6, 27, 18, 47, 50)
    assert got[:4] == [want] * 4
    assert got[4:] == [None] * 4


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("  https://github.com/a/b\t",), (" x　",), ("\r\n",)], "u string")
    got = [r[0] for r in df.select(C.strip_unicode_space(F.col("u"))).collect()]
    assert got == ["https://github.com/a/b", "x", ""]


def test_language_bucket_and_owner_group(spark):
    df = spark.createDataFrame([("", "org", "me"), ("Go", "", "me"), ("go", None, "Me")],
                               "language string, organization_login string, owner_login string")
    got = df.select(C.language_bucket(F.col("language")),
                    C.owner_group(F.col("organization_login"), F.col("owner_login"))).collect()
    assert [tuple(r) for r in got] == [("Unknown", "org"), ("Go", "me"), ("go", "Me")]


def test_iso_utc_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 3, 4, 5),), (dt.datetime(2026, 1, 2, 3, 4, 5, 120000),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(C.iso_utc_text(F.col("t"))).collect()]
    assert got == ["2026-01-02T03:04:05Z", "2026-01-02T03:04:05.120000Z", None]
