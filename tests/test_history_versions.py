"""Versions of the history table: writes that stop half-way, several writers at a time, earlier versions."""

from __future__ import annotations

import pytest

from helpers import envelope, files_df
from repolens.operators import staging
from repolens.operators.history import HistoryTable
from repolens.plans import warehouse
from repolens.session import new_work_dir
from repolens.sources.versions import VersionLog


class Stopped(Exception):
    pass


def staged(spark, *fetches):
    """Snapshot rows of repositories fetched at days of March 2026, with the day as their stars."""
    return staging.stage(files_df(spark, [
        (f"{repo}/{day:02}.json", envelope("o", repo, f"2026-03-{day:02}T00:00:00Z", {"stargazers_count": day}),
         "2026-05-01 00:00:00") for repo, day in fetches]), keep_lineage=True)


def stars(table, version=None):
    return sorted((r.meta_repo, r.stargazers_count) for r in table.read(version=version).collect())


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize("load", ["merge", "append_new", "compact"])
def test_a_stopped_write_loses_nothing(spark, monkeypatch, load, after_publishing):
    table = HistoryTable(spark, new_work_dir(spark, "t-stop") + "/h")
    table.merge(staged(spark, ("a", 1), ("b", 1)))
    publish = VersionLog.publish

    def stopped(self, version, content):
        if after_publishing:
            publish(self, version, content)
        raise Stopped

    batch = staged(spark, ("a", 2), ("c", 2))
    write = table.compact if load == "compact" else lambda: getattr(table, load)(batch)
    before, after = [("a", 1), ("b", 1)], [("a", 2), ("b", 1), ("c", 2)]
    with monkeypatch.context() as patch:
        patch.setattr(VersionLog, "publish", stopped)
        with pytest.raises(Stopped):
            write()
    assert stars(table) == (after if after_publishing and load != "compact" else before)
    write()
    assert stars(table) == (before if load == "compact" else after)
    assert stars(table, 1) == before


def test_a_write_that_stops_among_its_files_changes_nothing(spark, monkeypatch):
    table = HistoryTable(spark, new_work_dir(spark, "t-files") + "/h")
    table.merge(staged(spark, ("a", 1)))
    broken = staged(spark, ("a", 2), ("b", 2)).selectExpr(
        "* EXCEPT (stargazers_count)", "if(meta_repo = 'b', raise_error('stop'), stargazers_count) AS stargazers_count")
    with pytest.raises(Exception, match="stop"):
        table.merge(broken)
    assert stars(table) == [("a", 1)] and table.version() == 1


@pytest.mark.parametrize("load", ["merge", "append_new"])
def test_a_load_during_compaction_is_kept(spark, monkeypatch, load):
    table = HistoryTable(spark, new_work_dir(spark, "t-both") + "/h")
    table.append_rows(staged(spark, ("a", 1), ("a", 2), ("b", 1)))
    other, write, loads = HistoryTable(spark, table.path), HistoryTable._write, []

    def write_beside_load(self, rows, folder):
        out = write(self, rows, folder)
        if self is table and not loads:
            loads.append(load)
            getattr(other, load)(staged(spark, ("b", 5), ("c", 5)))
        return out

    monkeypatch.setattr(HistoryTable, "_write", write_beside_load)
    table.compact()
    assert loads and stars(table) == [("a", 2), ("b", 5), ("c", 5)]
    assert table.stored().count() == 3


def test_only_one_writer_publishes_a_version(spark):
    log = VersionLog(spark, new_work_dir(spark, "t-log"))
    assert log.latest() == 0 and log.publish(1, {"a": 1}) and not log.publish(1, {"a": 2})
    assert log.latest() == 1 and log.read(1) == {"a": 1}


def test_compacting_again_removes_nothing(spark, odd):
    wh = warehouse.Warehouse(spark, odd)
    table = HistoryTable(spark, f"{wh.work_dir}/h")
    table.append_rows(wh.staged())
    want = table.read().count()
    table.compact()
    assert table.stored().count() == want == wh.history().count()
    files = table.stored().count()
    table.compact()
    assert table.stored().count() == files


def written(table, version):
    """Rows in the files that a version has added."""
    before, after = (
        {f"{table.path}/{folder}" for of_month in table.versions.read(v)["months"].values() for folder in of_month}
        if v else set() for v in (version - 1, version))
    return sum(table.spark.read.parquet(folder).count() for folder in after - before)


def test_a_merge_writes_only_what_it_changes(spark):
    table = HistoryTable(spark, new_work_dir(spark, "t-few") + "/h")
    table.merge(staged(spark, *[(f"r{i}", 5) for i in range(9)]))
    # One row is replaced, one is new, and one is older than the stored one.
    table.merge(staged(spark, ("r0", 6), ("r1", 4), ("x", 1)))
    assert written(table, 1) == 9 and written(table, 2) == 2
    assert table.changes(1) == (9, 0) and table.changes(2) == (1, 1)
    want = sorted([("r0", 6), ("x", 1), *[(f"r{i}", 5) for i in range(1, 9)]])
    assert stars(table) == want and table.stored().count() == 10
    # Rows appended later are stored beside the merged ones until the next merge.
    table.append_rows(staged(spark, ("r0", 7), ("r1", 3)))
    assert table.stored().count() == 12 and table.changes(3) == (0, 1)
    table.merge(staged(spark, ("x", 1)))
    assert table.stored().count() == 10 and table.changes(4) == (0, 0)


def test_merges_rewrite_a_month_of_many_folders(spark, monkeypatch):
    monkeypatch.setattr("repolens.operators.history.MERGED_FOLDERS", 2)
    table = HistoryTable(spark, new_work_dir(spark, "t-many") + "/h")
    for day in range(1, 6):
        table.merge(staged(spark, ("a", day), (f"b{day}", day)))
        assert table.changes(day) == (1 + (day == 1), int(day > 1))
        assert stars(table) == [("a", day), *[(f"b{d}", d) for d in range(1, day + 1)]]
        assert len(table.versions.read(day)["months"]["2026-03-01"]) <= 2
    assert stars(table, 2) == [("a", 2), ("b1", 1), ("b2", 2)]
