"""Marts, publish tables and dashboard queries against plain Python over the staged rows of the odd tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from repolens.operators import discovery as D
from repolens.operators import marts as M
from repolens.plans import publish, warehouse
from repolens.settings import DEFAULT

AS_OF = DEFAULT.as_of


def newest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (r.meta_fetched_at, r.source_path) > (best[k].meta_fetched_at, best[k].source_path):
            best[k] = r
    return best


@pytest.fixture(scope="module")
def history(spark, odd):
    staged = warehouse.Warehouse(spark, odd).staged().collect()
    return list(newest(staged, lambda r: (r.meta_snapshot_month, r.meta_owner, r.meta_repo)).values())


@pytest.fixture(scope="module")
def current(history):
    return list(newest(history, lambda r: r.meta_full_name).values())


def language(r):
    return r.language or "Unknown"


def owner(r):
    return r.organization_login or r.owner_login


def topics(r):
    return r.topics or ["no_topic"]


def days(r, as_of=AS_OF):
    return None if r.pushed_at is None else (as_of - r.pushed_at.date()).days


def active(r, as_of=AS_OF):
    return r.pushed_at is not None and days(r, as_of) <= 30


def score(r):
    return round(0.6 * math.log(1 + r.stargazers_count) + 0.3 * math.log(1 + r.forks_count)
                 + 0.1 * math.log(1 + r.watchers_count), 4)


def total(rows, column):
    return sum(getattr(r, column) for r in rows)


def groups(current, keys_of):
    out = defaultdict(list)
    for r in current:
        for key in keys_of(r):
            out[key].append(r)
    return out


def upper_median(rows):
    return float(sorted(r.stargazers_count for r in rows)[len(rows) // 2])


def language_rows(current):
    return [(k, len(g), total(g, "stargazers_count"), total(g, "stargazers_count") / len(g), upper_median(g), total(g, "forks_count"),
             total(g, "forks_count") / len(g), total(g, "watchers_count"), total(g, "open_issues_count"), sum(r.archived for r in g),
             sum(r.pushed_at is not None and days(r) > 90 for r in g), max(r.meta_fetched_at for r in g))
            for k, g in groups(current, lambda r: [language(r)]).items()]


def owner_rows(current):
    return [(k, len(g), total(g, "stargazers_count"), total(g, "stargazers_count") / len(g), total(g, "forks_count"),
             total(g, "watchers_count"), total(g, "open_issues_count"), sum(r.archived for r in g), sum(map(active, g)),
             len({language(r) for r in g}), max(r.meta_fetched_at for r in g))
            for k, g in groups(current, lambda r: [owner(r)]).items()]


def topic_rows(current):
    return [(k, len(g), len({r.meta_full_name for r in g}), total(g, "stargazers_count"), total(g, "stargazers_count") / len(g),
             upper_median(g), total(g, "forks_count"), total(g, "watchers_count"), sum(r.archived for r in g),
             max(r.meta_fetched_at for r in g)) for k, g in groups(current, topics).items()]


def ranked(current):
    return list(enumerate(sorted(current, key=lambda r: (-score(r), -r.stargazers_count, r.meta_full_name.encode())), 1))


def published(rows):
    """The date of the last column first, and by date, stars, repositories and key."""
    return [(r[-1].date(), *r[:-1]) for r in rows]


@pytest.mark.parametrize("kind,rows_from,stars", [("language", language_rows, 2), ("owner", owner_rows, 2), ("topic", topic_rows, 3)])
def test_summaries(spark, odd, current, kind, rows_from, stars):
    want = rows_from(current)
    assert rows_of(getattr(warehouse, f"{kind}_summary")(spark, odd).collect()) == rows_of(want)
    got = [tuple(r) for r in getattr(warehouse, f"publish_{kind}_summary")(spark, odd).collect()]
    assert rows_of(got) == rows_of(published(want))
    order = [(-r[0].toordinal(), -r[stars + 1], -r[2], r[1].encode()) for r in got]
    assert order == sorted(order)


def test_top_languages_owners_and_topics(spark, odd, current):
    by_stars = {"language": sorted(language_rows(current), key=lambda r: (-r[2], -r[1], r[0].encode()))[:25],
                "owner": sorted(owner_rows(current), key=lambda r: (-r[2], -r[1], r[0].encode()))[:30],
                "topic": sorted(topic_rows(current), key=lambda r: (-r[3], -r[2], r[0].encode()))[:30]}
    for job, kind in ((warehouse.top_languages, "language"), (warehouse.top_owners, "owner"), (warehouse.top_topics, "topic")):
        assert [r[0] for r in job(spark, odd).collect()] == [r[0] for r in by_stars[kind]]


def test_kpis_and_cards(spark, odd, current):
    newest_fetch = max(r.meta_fetched_at for r in current)
    figures = (len(current), len(set(map(owner, current))), len(set(map(language, current))),
               len({t for r in current for t in topics(r)}), total(current, "stargazers_count"), total(current, "forks_count"),
               sum(map(active, current)), sum(r.archived for r in current))
    assert [tuple(r) for r in warehouse.site_kpis(spark, odd).collect()] == [(newest_fetch.date(), newest_fetch, *figures)]
    cards = publish.overview_cards(spark, odd).first()
    build = max(publish.read_table(spark, odd, "releases").collect(), key=lambda r: (r.generated_at, r.build_id))
    now = DEFAULT.freshness_now
    hours = (now.replace(minute=0) - build.generated_at.replace(minute=0, second=0, microsecond=0)).total_seconds() // 3600
    assert tuple(cards) == (newest_fetch.date(), *figures, build.build_id, hours, build.dbt_test_passed and hours <= 48)


def test_rankings(spark, odd, current):
    want = [(r.meta_fetched_at.date(), r.meta_fetched_at, rank, r.meta_full_name, r.meta_owner, r.meta_repo, r.html_url, r.description,
             language(r), r.stargazers_count, r.forks_count, r.watchers_count, days(r), score(r), r.archived, r.fork)
            for rank, r in ranked(current)]
    assert rows_of(warehouse.repo_top(spark, odd).collect()) == rows_of(want)
    assert [r.repo_full_name for r in warehouse.overview_top_repos(spark, odd).collect()] == [r[3] for r in want[:15]]
    assert [(r.popularity_rank, r.repo_url, r.is_archived) for r in warehouse.repo_leaderboard(spark, odd).collect()] == [
        (r[2], r[6], r[14]) for r in want[:50]]
    stars = sorted(current, key=lambda r: (-r.stargazers_count, r.meta_full_name.encode()))[:15]
    assert [tuple(r) for r in warehouse.top_repos_by_stars(spark, odd).collect()] == [
        (i, r.meta_full_name, r.stargazers_count) for i, r in enumerate(stars, 1)]


def test_monthly_totals_and_recent_trends(spark, odd, history):
    trend = newest(history, lambda r: (r.meta_snapshot_month, r.meta_full_name)).values()
    by_month = groups(trend, lambda r: [r.meta_snapshot_month])
    columns = ["stargazers_count", "forks_count", "watchers_count", "open_issues_count"]
    want = [(m, *[total(g, c) for c in columns]) for m, g in sorted(by_month.items())]
    assert [tuple(r) for r in warehouse.monthly_totals(spark, odd).collect()] == want
    assert [tuple(r) for r in warehouse.overview_monthly_totals(spark, odd).collect()] == [r[:4] for r in want]
    recent = sorted(trend, key=lambda r: (-r.meta_snapshot_month.toordinal(), r.meta_full_name.encode()))[:100]
    assert [(r.snapshot_month, r.repo_full_name, r.repo_popularity_score) for r in warehouse.recent_repo_trends(spark, odd).collect()] == [
        (r.meta_snapshot_month, r.meta_full_name, score(r)) for r in recent]


def test_current_repositories_and_topics(spark, odd, current):
    got = warehouse.repo_latest(spark, odd)
    assert got.columns == M.REPO_LATEST_COLUMNS
    assert rows_of(got.collect()) == rows_of([[r[c] for c in got.columns] for r in current])
    want = [(r.meta_full_name, t, r.meta_fetched_at, r.archived, r.stargazers_count, r.forks_count, r.watchers_count)
            for r in current for t in topics(r)]
    assert rows_of(warehouse.explode_topics(spark, odd).collect()) == rows_of(want)


def month_states(history):
    """The newest row of each repository up to each month, for every month between the first and the last."""
    month, last = min(r.meta_snapshot_month for r in history), max(r.meta_snapshot_month for r in history)
    while month <= last:
        yield month, list(newest([r for r in history if r.meta_snapshot_month <= month], lambda r: r.meta_full_name).values())
        month = (month + dt.timedelta(32)).replace(day=1)


def without_some_months(spark, odd):
    """The staged history without the snapshots of a few months in the middle."""
    gone = [dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2026, 2, 1)]
    wh = warehouse.Warehouse(spark, odd)
    kept = wh.history().where(~F.col("meta_snapshot_month").isin(gone))
    return warehouse.Warehouse(spark, odd, history=kept), gone


def test_month_ends_with_missed_months(spark, odd, history):
    wh, gone = without_some_months(spark, odd)
    values, kpis = warehouse._month_ends(wh)
    history = [r for r in history if r.meta_snapshot_month not in gone]
    want, trend = [], []
    for month, state in month_states(history):
        end = (month + dt.timedelta(32)).replace(day=1) - dt.timedelta(1)
        stars = total(state, "stargazers_count")
        want.append((month, len(state), len(set(map(owner, state))), len(set(map(language, state))),
                     len({t for r in state for t in topics(r)}), stars, total(state, "forks_count"),
                     sum(active(r, end) for r in state), sum(r.archived for r in state),
                     sum(r.meta_snapshot_month < month for r in state)))
        for kind, keys in (("language", lambda r: [language(r)]), ("owner", lambda r: [owner(r)]), ("topic", topics)):
            sums = [(total(g, "stargazers_count"), len(g), k) for k, g in groups(state, keys).items()]
            for rank, (s, n, k) in enumerate(sorted(sums, key=lambda x: (-x[0], -x[1], x[2].encode())), 1):
                trend.append((month, kind, k, n, s, s / stars if stars else 0.0, rank))
    assert set(gone) <= {r[0] for r in want}
    assert rows_of(kpis.collect()) == rows_of(want)
    assert rows_of(warehouse.timeline.dominance_trend(values, kpis).collect()) == rows_of(trend)


def test_discovery_filter(spark):
    day = dt.datetime(2026, 12, 1)
    good = ("Notes on a Data WAREHOUSE", False, False, day)
    rows = [(1, "o/a", *good, day), (2, "o/a", *good, day + dt.timedelta(1)), (3, "o/b", *good, day), (4, "o/c", None, *good[1:], day),
            (5, "o/d", "a warehouse of data", *good[1:], day), (6, "o/e", good[0], True, False, day, day),
            (7, "o/f", good[0], False, True, day, day), (8, "o/g", *good[:3], None, day),
            (9, "o/h", *good[:3], dt.datetime(2026, 1, 2, 23), day - dt.timedelta(9)), (10, "o/i", *good[:3], dt.datetime(2026, 1, 1, 23), day)]
    schema = ("candidate_id long, full_name string, readme string, archived boolean, fork boolean, pushed_at timestamp_ntz, "
              "updated_at timestamp_ntz")
    candidates = spark.createDataFrame(rows, schema).selectExpr("*", "'u' AS html_url", "1L AS stargazers_count")
    got = D.discovery_filter(candidates, "data warehouse", dt.date(2027, 1, 2), 10).collect()
    assert [(r.pick_rank, r.full_name) for r in got] == [(1, "o/a"), (2, "o/b"), (3, "o/h")]
    assert Counter(r.updated_at for r in got)[day + dt.timedelta(1)] == 1
    assert len(D.discovery_filter(candidates, "data warehouse", dt.date(2027, 1, 2), 2).collect()) == 2
