"""Star growth leaders and repository name changes against brute-force Python versions.

The rows are small and made up for the test: ties in growth, null star counts, repositories
seen only once, a month gap, an id of 0 and a null name.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import types as T

from repolens.operators import history as H
from repolens.operators import marts as M

D = dt.date
TS = dt.datetime

TREND_ROWS = [
    (D(2024, 1, 1), "a/one", 10),
    (D(2024, 2, 1), "a/one", 25),
    (D(2024, 4, 1), "a/one", 26),       # no March snapshot: growth is since February
    (D(2024, 1, 1), "b/two", 5),
    (D(2024, 2, 1), "b/two", 20),       # ties with c/three in February
    (D(2024, 1, 1), "c/three", 100),
    (D(2024, 2, 1), "c/three", 115),
    (D(2024, 4, 1), "c/three", None),   # unknown stars: no growth
    (D(2024, 2, 1), "d/new", 500),      # first seen: no growth
    (D(2024, 1, 1), "e/shrink", 50),
    (D(2024, 2, 1), "e/shrink", 40),    # negative growth still ranks
    (D(2024, 4, 1), "e/shrink", 41),
    (D(2024, 4, 1), "f/late", 7),
]


def brute_growth_leaders(rows, k):
    by_repo = defaultdict(list)
    for month, name, stars in rows:
        by_repo[name].append((month, stars))
    per_month = defaultdict(list)
    for name, seen in by_repo.items():
        seen.sort()
        for (prev_month, prev_stars), (month, stars) in zip(seen, seen[1:]):
            if stars is None or prev_stars is None:
                continue
            per_month[month].append((name, prev_month, stars, stars - prev_stars))
    out = []
    for month, cands in per_month.items():
        cands.sort(key=lambda c: (-c[3], c[0]))
        for rank, (name, prev_month, stars, growth) in enumerate(cands[:k], start=1):
            out.append((month, rank, name, prev_month, stars, growth))
    return sorted(out)


def test_star_growth_leaders_matches_brute_force(spark):
    schema = T.StructType([T.StructField("snapshot_month", T.DateType()),
                           T.StructField("repo_full_name", T.StringType()),
                           T.StructField("stargazers_count", T.LongType())])
    trend = spark.createDataFrame(TREND_ROWS, schema)
    for k in (1, 2, 10):
        got = sorted(tuple(r) for r in M.star_growth_leaders(trend, k).collect())
        assert got == brute_growth_leaders(TREND_ROWS, k), k


HISTORY_ROWS = [
    (1, "Owner/Repo", TS(2024, 1, 3)),
    (1, "owner/repo", TS(2024, 2, 3)),   # re-cased owner
    (1, "owner/repo", TS(2024, 3, 3)),
    (2, "x/old", TS(2024, 1, 5)),
    (2, "y/new", TS(2024, 2, 5)),        # renamed
    (2, "y/new", TS(2024, 2, 5)),        # repeated row
    (3, "solo/one", TS(2024, 1, 1)),     # one name only: not reported
    (3, "solo/one", TS(2024, 2, 1)),
    (0, "missing/a", TS(2024, 1, 1)),    # id 0 means unknown: not reported
    (0, "missing/b", TS(2024, 1, 2)),
    (4, None, TS(2024, 1, 1)),           # null name counts as a spelling
    (4, "z/named", TS(2024, 2, 1)),
]


def brute_name_changes(rows):
    groups = defaultdict(list)
    for rid, name, fetched in rows:
        if rid is not None and rid != 0:
            groups[(rid, name)].append(fetched)
    names_per_id = defaultdict(int)
    for rid, _ in groups:
        names_per_id[rid] += 1
    return sorted(((rid, name, min(ts), max(ts), len(ts), names_per_id[rid])
                   for (rid, name), ts in groups.items() if names_per_id[rid] > 1),
                  key=lambda r: (r[0], r[2], r[1] or ""))


def test_name_changes_matches_brute_force(spark):
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("meta_full_name", T.StringType()),
                           T.StructField("meta_fetched_at", T.TimestampType())])
    hist = spark.createDataFrame(HISTORY_ROWS, schema)
    got = sorted((tuple(r) for r in H.name_changes(hist).collect()),
                 key=lambda r: (r[0], r[2], r[1] or ""))
    assert got == brute_name_changes(HISTORY_ROWS)
