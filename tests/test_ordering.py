"""Distributed numbering and the prefix maximum against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from repolens.operators.ordering import max_before, number_rows


def test_number_rows_matches_sorting(spark):
    rng = random.Random(7)
    # A skewed score: most rows share the value 0.
    rows = [(f"n{i:04d}", 0.0 if rng.random() < 0.6 else round(rng.random() * 10, 4), rng.randint(0, 5))
            for i in range(700)]
    df = spark.createDataFrame(rows, "name string, score double, stars int")
    order = [F.col("score").desc(), F.col("stars").desc(), F.col("name").asc()]
    want = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    for partitions in (5, None):
        got = {r.name: r.rank for r in number_rows(df, order, "rank", partitions=partitions).collect()}
        assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = [(base + dt.timedelta(hours=rng.randint(0, 50)), rng.randint(0, 1000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, v long")
    got = {r.t: r.m for r in max_before(df, "t", "v", "m", buckets=4).collect()}
    for t in {r[0] for r in rows}:
        earlier = [v for (u, v) in rows if u < t]
        assert got[t] == (max(earlier) if earlier else None)
