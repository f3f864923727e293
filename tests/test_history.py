"""History loads on hand-built files: newest wins, high-water mark, keyed merge, evolution."""

from __future__ import annotations

import datetime as dt

from helpers import envelope, files_df
from repolens import schemas as S
from repolens.operators import history as H
from repolens.operators import marts as M
from repolens.operators import staging
from repolens.session import new_work_dir


def _three(spark):
    rows = [("a/1.json", envelope("o", "r", "2026-03-02T00:00:00Z", {"stargazers_count": 1}), "2026-03-02 01:00:00"),
            ("a/2.json", envelope("o", "r", "2026-03-20T00:00:00Z", {"stargazers_count": 2}), "2026-03-20 01:00:00"),
            ("a/3.json", envelope("o", "r", "2026-04-03T00:00:00Z", {"stargazers_count": 3}), "2026-04-03 01:00:00")]
    return files_df(spark, rows)


def test_history_current_and_trend(spark):
    staged = staging.stage(_three(spark), keep_lineage=True).drop("landed_at")
    hist = H.history_rows(staged)
    assert sorted(r.stargazers_count for r in hist.collect()) == [2, 3]
    cur = H.current_rows(hist).collect()
    assert [r.stargazers_count for r in cur] == [3]
    trend = M.repo_trend_monthly(hist).orderBy("snapshot_month").collect()
    assert [(str(r.snapshot_month), r.stargazers_count) for r in trend] == [("2026-03-01", 2), ("2026-04-01", 3)]


def test_equal_fetch_times_break_ties_by_path(spark):
    rows = [("b/1.json", envelope("o", "r", "2026-03-02T00:00:00Z", {"stargazers_count": 1}), "2026-03-02 01:00:00"),
            ("b/2.json", envelope("o", "r", "2026-03-02T00:00:00Z", {"stargazers_count": 2}), "2026-03-02 01:00:00")]
    staged = staging.stage(files_df(spark, rows), keep_lineage=True).drop("landed_at")
    assert [r.stargazers_count for r in H.history_rows(staged).collect()] == [2]


def test_high_water_mark(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-hwm") + "/h")
    first = files_df(spark, [("c/1.json", envelope("o", "r", "2026-03-10T00:00:00Z"), "2026-03-10 01:00:00")])
    table.append_newer_than_mark(staging.stage(first, keep_lineage=True))
    later = files_df(spark, [
        ("c/0.json", envelope("o", "x", "2026-03-09T00:00:00Z"), "2026-05-01 00:00:00"),  # before the mark
        ("c/2.json", envelope("o", "y", "2026-03-10T00:00:00Z"), "2026-05-01 00:00:00"),  # at the mark
        ("c/3.json", envelope("o", "z", "2026-03-11T00:00:00Z"), "2026-05-01 00:00:00")])  # after it
    table.append_newer_than_mark(staging.stage(later, keep_lineage=True))
    assert sorted(r.meta_repo for r in table.read().collect()) == ["r", "z"]
    table.append_newer_than_mark(staging.stage(later, keep_lineage=True))
    assert table.stored().count() == 2


def test_append_new_reload_adds_nothing(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-append") + "/h")
    table.append_new(staging.stage(_three(spark), keep_lineage=True))
    before = table.stored().count()
    table.append_new(staging.stage(_three(spark), keep_lineage=True))
    assert table.stored().count() == before == 2


def test_compaction_keeps_what_the_table_reads(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-compact") + "/h")
    files = _three(spark)
    table.append_new(staging.stage(files.where("path = 'a/1.json'"), keep_lineage=True))
    table.append_new(staging.stage(files, keep_lineage=True))
    before = sorted(map(tuple, table.read().collect()))
    assert table.stored().count() == 3
    table.compact()
    assert table.stored().count() == 2
    assert sorted(map(tuple, table.read().collect())) == before


def test_merge_is_idempotent_and_order_free(spark):
    files = _three(spark)
    late = files.where("path = 'a/1.json'")
    rest = files.where("path != 'a/1.json'")
    results = []
    for batches in ([late, rest], [rest, late], [files, files, late]):
        table = H.HistoryTable(spark, new_work_dir(spark, "t-merge") + "/h")
        for b in batches:
            table.merge(staging.stage(b, keep_lineage=True))
        results.append(sorted((str(r.meta_snapshot_month), r.stargazers_count) for r in table.read().collect()))
        assert table.stored().count() == 2
    assert results[0] == results[1] == results[2] == [("2026-03-01", 2), ("2026-04-01", 3)]


def test_evolution_adds_column_with_default(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-evolve") + "/h")
    first = files_df(spark, [("d/1.json", envelope("o", "r", "2026-03-10T00:00:00Z", {"open_issues": 4}), "2026-03-10 01:00:00")])
    table.append_newer_than_mark(staging.stage(first, keep_lineage=True))
    second = files_df(spark, [("d/2.json", envelope("o", "s", "2026-03-11T00:00:00Z", {"open_issues": 7}), "2026-03-11 01:00:00")])
    table.append_newer_than_mark(staging.stage(second, keep_lineage=True, added={"open_issues": S.LONG}))
    out = table.read().select(*S.HISTORY_COLUMNS, *table.extra_columns())
    assert out.columns == S.HISTORY_COLUMNS + ["open_issues"]
    assert dict((r.meta_repo, r.open_issues) for r in out.collect()) == {"r": 0, "s": 7}


def test_load_log_skips_loaded_files_only(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-log") + "/h")
    landed = _three(spark)
    assert table.new_files(landed).count() == 3
    # The first load sees a later file before an earlier one.
    first = landed.where("path = 'a/3.json'")
    table.append_new(staging.stage(table.new_files(first), keep_lineage=True))
    table.record_load(first)
    new = table.new_files(landed)
    assert sorted(r.path for r in new.collect()) == ["a/1.json", "a/2.json"]
    table.append_new(staging.stage(new, keep_lineage=True))
    table.record_load(new)
    assert table.new_files(landed).count() == 0
    # The load log inside the table folder is not read as table rows.
    assert spark.read.parquet(table.path).columns.count("path") == 0


def test_first_load_without_valid_rows_reads_as_empty(spark):
    table = H.HistoryTable(spark, new_work_dir(spark, "t-none") + "/h")
    table.append_new(staging.stage(files_df(spark, [("a.json", "", "2026-03-10 01:00:00")]), keep_lineage=True))
    assert table.read().count() == 0 and table.read().columns == S.HISTORY_COLUMNS


def test_name_changes_count_every_fetch(spark):
    rows = [("o", "old", "2026-03-02T00:00:00Z"), ("o", "old", "2026-03-20T00:00:00Z"), ("o", "new", "2026-04-01T00:00:00Z")]
    landed = files_df(spark, [(f"{i}.json", envelope(*r), "2026-05-01 00:00:00") for i, r in enumerate(rows)])
    got = {r.meta_full_name: r for r in H.name_changes(staging.stage(landed)).collect()}
    assert got["o/old"].first_fetched_at.day == 2 and got["o/old"].snapshots == 2 and len(got) == 2
