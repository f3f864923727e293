"""Streaming loads: equal to the batch rules, and a rerun on the same checkpoint reads nothing."""

from __future__ import annotations

import os

from helpers import envelope, files_df
from repolens.operators import history as H
from repolens.operators import staging
from repolens.session import new_work_dir
from repolens.streaming.history_stream import run_stream


def _landing(spark, folder):
    rows = [("x/1.json", envelope("o", "r", "2026-03-02T00:00:00Z", {"stargazers_count": 1}), "2026-03-02 01:00:00"),
            ("x/2.json", envelope("o", "r", "2026-03-20T00:00:00Z", {"stargazers_count": 2}), "2026-03-20 01:00:00"),
            # A late file: fetched before the newest row had landed.
            ("x/0.json", envelope("o", "s", "2026-03-10T00:00:00Z", {"stargazers_count": 5}), "2026-04-01 00:00:00"),
            ("x/3.json", envelope("o", "r", "2026-04-03T00:00:00Z", {"stargazers_count": 3}), "2026-04-03 01:00:00")]
    files_df(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, "snapshot_files.parquet"))
    return files_df(spark, rows)


def test_stream_append_and_upsert(spark):
    work = new_work_dir(spark, "t-stream")
    files = _landing(spark, f"{work}/in")
    # Spark writes the table as a folder of part files.
    src = f"{work}/in/snapshot_files.parquet"
    ck_a = f"{work}/ck-a"
    appended = run_stream(spark, src, f"{work}/ha", ck_a, "append", "*.parquet")
    got = sorted((r.meta_repo, r.stargazers_count) for r in appended.read().collect())
    assert got == [("r", 2), ("r", 3)]
    before = appended.stored().count()
    run_stream(spark, src, f"{work}/ha", ck_a, "append", "*.parquet")
    assert appended.stored().count() == before

    upserted = run_stream(spark, src, f"{work}/hu", f"{work}/ck-u", "upsert", "*.parquet")
    want = H.history_rows(staging.stage(files, keep_lineage=True).drop("landed_at")).drop("source_path")
    assert sorted(map(tuple, upserted.read().collect())) == sorted(map(tuple, want.collect()))
