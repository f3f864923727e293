"""Renamed repositories, attribute periods, discovery yield and lost months against plain Python on the odd tables."""

from __future__ import annotations

import datetime as dt
import re

from helpers import envelope, files_df, rows_of
from repolens.operators import catalog as C
from repolens.operators import staging
from repolens.plans import ingest, warehouse
from repolens.session import new_work_dir
from repolens.sources.snapshots import snapshot_files
from repolens.sources.tables import read_table


def test_renamed_repositories_have_one_history(spark, odd):
    out = new_work_dir(spark, "t-names")
    got = warehouse.merge_renamed_history(spark, odd, out)
    staged = [(former, r) for former, table in ((0, snapshot_files(spark, odd)), (1, read_table(spark, odd, "former_name_files")))
              for r in staging.stage(table, keep_lineage=True).collect()]
    months, repos = {}, {}
    for former, r in staged:
        if r.id:
            age = (r.meta_fetched_at, r.source_path.encode(), -former)
            for best, key in ((months, (r.id, r.meta_snapshot_month)), (repos, r.id)):
                if key not in best or age > best[key][0]:
                    best[key] = age, r
    name = {i: r.full_name or r.meta_full_name for i, (_, r) in repos.items()}
    want = [(month, i, name[i], r.meta_full_name, r.stargazers_count, r.forks_count, r.watchers_count, r.open_issues_count)
            for (i, month), (_, r) in months.items()]
    assert rows_of(got.collect()) == rows_of(want)
    assert any(row[2] != row[3] for row in want)
    current = spark.read.parquet(f"{out}/merged_current_state")
    assert sorted(r.id for r in current.collect()) == sorted(repos)
    kpis = spark.read.parquet(f"{out}/merged_site_kpis").first()
    assert (kpis.repo_count, kpis.total_stars) == (len(repos), sum(r.stargazers_count for _, r in repos.values()))
    assert spark.read.parquet(f"{out}/rows_without_id").count() == sum(r.id == 0 for _, r in staged)


def test_attribute_periods(spark):
    languages = {1: "Go", 2: "Go", 4: "", 5: "Go", 6: "Go"}
    files = files_df(spark, [(f"{m}.json", envelope("o", "r", f"2026-{m:02}-03T00:00:00Z", {"language": language, "archived": m == 6}),
                              "2026-07-01 00:00:00") for m, language in languages.items()])
    got = warehouse.identity.attribute_periods(staging.stage(files, keep_lineage=True)).orderBy("valid_from").collect()
    months = [(r.valid_from.month, r.valid_to and r.valid_to.month) for r in got]
    assert months == [(1, 4), (4, 5), (5, 6), (6, None)]
    assert [(r.primary_language, r.is_archived, r.snapshot_count) for r in got] == [
        ("Go", False, 2), ("Unknown", False, 1), ("Go", False, 1), ("Go", True, 1)]


def test_discovery_yield(spark, odd):
    stars = {r.meta_full_name: r.stargazers_count for r in warehouse.current_state(spark, odd).collect()}
    runs, found = {}, {}
    for r in read_table(spark, odd, "search_responses").collect():
        runs.setdefault(r.query.split(" pushed:>=")[0], set()).add(r.search_run)
    for r in ingest.search_hits(spark, odd).collect():
        found.setdefault(r.query.split(" pushed:>=")[0], set()).add(r.url)

    def tracked(urls):
        parts = (re.fullmatch(r"[a-z]+://(?:www\.)?github\.com/+([^/?#\s]+)/+([^/?#\s]+)/*(?:[?#]\S*)?", u.strip()) for u in urls)
        return {"/".join(p.groups()) for p in parts if p} & stars.keys()

    want = []
    for query, of_query in runs.items():
        urls = found.get(query, set())
        others = set().union(*(u for q, u in found.items() if q != query))
        names = tracked(urls)
        want.append((query, len(of_query), len(urls), len(urls - others), len(names), sum(stars[n] for n in names)))
    assert rows_of(ingest.discovery_yield(spark, odd).collect()) == rows_of(want)
    assert sum(w[4] for w in want) > 0


def test_lost_snapshots(spark):
    day = "2027-01-03T00:00:00Z"
    # Bodies deliberately broken for the test.
    bodies = {"extract_date=2027-01-01/owner=o/repo=lost/1": "{", "extract_date=2027-01-01/owner=o/repo=lost/2": envelope("o", "lost", None),
              "extract_date=2026-12-01/owner=o/repo=lost/1": envelope("o", "lost", day, entity="user"),
              "extract_date=2027-01-01/owner=o/repo=kept/1": "", "extract_date=2027-01-01/owner=o/repo=kept/2": envelope("o", "kept", day),
              "extract_date=2027-01-01/owner=o/repo=deep/a/1": "", "elsewhere": ""}
    files = files_df(spark, [(p, b, "2027-01-03 00:00:00") for p, b in bodies.items()] * 2)
    got = C.lost_snapshots(staging.parse_envelopes(files, columns=[]), dt.date(2027, 1, 1)).orderBy("extract_date").collect()
    assert [tuple(r) for r in got] == [("2026-12-01", "o", "lost", 1, "not_repository", False),
                                       ("2027-01-01", "o", "lost", 2, "no_fetch_time", True)]
