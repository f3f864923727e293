"""The archive of snapshot files and the cleaned catalog: what they keep, and that a second run changes nothing."""

from __future__ import annotations

import datetime as dt

from helpers import files_df, rows_of
from repolens.operators import catalog as C
from repolens.operators import history as H
from repolens.operators import staging
from repolens.plans import ingest
from repolens.session import new_work_dir
from repolens.settings import DEFAULT
from repolens.sources.archive import SnapshotArchive
from repolens.sources.catalog import catalog_scan
from repolens.sources.snapshots import snapshot_files
from repolens.sources.tables import read_table


def test_archive_takes_each_file_once(spark):
    late = "2026-05-01 00:00:00"
    first = [("extract_date=2026-03-01/a", "é", late), ("extract_date=2026-03-01/a", "é", late), ("loose", "", late),
             ("extract_date=/b", "x", late)]
    more = [first[0], ("extract_date=2026-03-01/c", "broken {", late), ("extract_date=007", "y", late)]
    archive = SnapshotArchive(spark, new_work_dir(spark, "t-archive"))
    archive.add(files_df(spark, first))
    assert rows_of(archive.report(files_df(spark, first)).collect()) == [("", 2, 2, 1), ("2026-03-01", 2, 1, 2)]
    for _ in range(2):
        archive.add(files_df(spark, more))
        assert rows_of(archive.files().collect()) == rows_of(files_df(spark, {*first, *more}).collect())


def test_history_and_fetch_plan_from_the_archive(spark, odd):
    files = snapshot_files(spark, odd)
    archive = SnapshotArchive(spark, new_work_dir(spark, "t-archive"))
    archive.add(files.where("landed_at < '2026-01-01'"))
    archive.add(files)

    def results(of):
        parsed = C.parse_repo_urls(catalog_scan(read_table(spark, odd, "url_catalog")))
        return (rows_of(H.history_rows(staging.stage(of, keep_lineage=True)).drop("landed_at").collect()),
                rows_of(C.fetch_plan(parsed, of, DEFAULT.run_month).collect()))

    assert results(archive.files()) == results(files)


def test_catalog_verdicts(spark):
    urls = ["https://github.com/o/a", "http://www.github.com/o/a/", "https://github.com/O/a", "https://example.org/o/a",
            "https://github.com/o/gone", "https://github.com/o/back", "https://github.com/o/error"]
    parsed = C.parse_repo_urls(spark.createDataFrame(list(enumerate(urls, 1)), "line_no long, url string"))
    day = dt.datetime(2027, 1, 2)
    outcomes = spark.createDataFrame(
        [(1, "o", "gone", 200, day), (2, "o", "gone", 404, day), (3, "o", "back", 404, day),
         (4, "o", "back", None, day + dt.timedelta(hours=1)), (5, "o", "error", 502, day)],
        "attempt_id long, owner string, repo string, http_status int, requested_at timestamp_ntz")
    got = C.clean_catalog(parsed, outcomes).orderBy("line_no").collect()
    assert [r.verdict for r in got] == ["keep", "repeat", "keep", "invalid", "gone", "keep", "keep"]
    assert [r.clean_url for r in got if r.clean_url] == [urls[i] for i in (0, 2, 5, 6)]


def test_cleaning_twice_changes_nothing(spark, odd):
    out = new_work_dir(spark, "t-clean") + "/url_catalog.parquet"
    judged = ingest.catalog_cleanup(spark, odd, catalog_out=out)
    clean, dropped = spark.read.parquet(out), spark.read.parquet(f"{out}_dropped")
    assert clean.count() + dropped.count() == judged.count() == catalog_scan(read_table(spark, odd, "url_catalog")).count()
    assert [r.line_no for r in clean.collect()] == sorted(r.line_no for r in clean.collect())
    again = C.clean_catalog(C.parse_repo_urls(catalog_scan(clean)), read_table(spark, odd, "fetch_outcomes"))
    assert again.where("verdict != 'keep' OR clean_url != url").count() == 0
    assert again.count() == clean.count()
