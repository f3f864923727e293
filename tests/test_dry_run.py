"""Trial releases: what they write, what they refuse, and what stays as it was."""

from __future__ import annotations

import json
import os

import pytest

from repolens import schemas as S
from repolens.operators import release as R
from repolens.plans import publish
from repolens.session import new_work_dir

MANIFEST = "path string, sha256 string, size_bytes long, content_type string, row_count long"



def test_trial_release_lists_every_file(spark, tiny, monkeypatch):
    roots = []
    monkeypatch.setattr(publish, "new_work_dir", lambda s, label: roots.append(new_work_dir(s, label)) or roots[-1])
    got = {r.path: r for r in publish.release_dry_run(spark, tiny).collect()}
    assert sorted(got) == sorted([*S.EXPECTED_RELEASE_FILES, S.MANIFEST_FILE])
    (build,) = [d for d in os.listdir(f"{roots[-1]}/builds") if d.endswith("Z")]
    folder = f"{roots[-1]}/builds/{build}"
    assert {p: r.size_bytes for p, r in got.items()} == {p: os.path.getsize(f"{folder}/{p}") for p in got}
    assert not any(r.unknown_keys for r in got.values())
    assert got["site_kpis.csv"].row_count == 1 and got[S.MANIFEST_FILE].row_count is None
    assert not os.path.exists(f"{roots[-1]}/releases")


def test_one_dataset_is_for_dry_runs_only(spark, tiny):
    got = [r.path for r in publish.release_dry_run(spark, tiny, dataset="site_kpis").collect()]
    assert got == [S.BUILD_META_FILE, S.MANIFEST_FILE, "site_kpis.csv"]
    with pytest.raises(ValueError, match="dry run"):
        publish.publish_release(spark, {}, publish.DEFAULT, "unused", dataset="site_kpis")
    with pytest.raises(ValueError, match="no dataset"):
        publish.publish_release(spark, {}, publish.DEFAULT, "unused", dataset="secrets", dry_run=True)


def test_what_is_refused(spark, tmp_path):
    folder = str(tmp_path)
    # Metadata files with keys that must not be published, made up for the test.
    (tmp_path / S.BUILD_META_FILE).write_text(json.dumps({"build_id": "b", "user": "u", "host": None}))
    (tmp_path / S.MANIFEST_FILE).write_text(json.dumps(
        {"files": [{"path": "a", "owner_id": 1}, {"path": "b", "mode": 2}], "branch": "x", "snapshot_date": "2027-01-01"}))
    csv = "text/csv"
    manifest = spark.createDataFrame([
        (S.BUILD_META_FILE, "", 40, "application/json", None), ("site_kpis.csv", "", 300, csv, 11),
        ("repo_top.csv", "", 6_000_000, csv, 10), ("owner_summary.csv", "", 900_000, csv, 4000),
        ("language_summary.csv", "", 10, csv, 0), ("topic_summary.csv", "", 700_000, csv, 1900)], MANIFEST)
    before = spark.createDataFrame([
        ("owner_summary.csv", "", 300_000, csv, 1000), ("topic_summary.csv", "", 400_000, csv, 1000),
        (S.BUILD_META_FILE, "", 1, "application/json", None)], MANIFEST)

    def refused(**options):
        rows = R.audit_files(spark, folder, manifest, before, **options).collect()
        return {r.path: (r.rows_refused, r.size_refused) for r in rows if r.rows_refused or r.size_refused}, {
            r.path: r.unknown_keys for r in rows if r.unknown_keys}

    over = {"site_kpis.csv": (True, False), "repo_top.csv": (False, True), "owner_summary.csv": (True, True)}
    keys = {S.BUILD_META_FILE: ["host", "user"], S.MANIFEST_FILE: ["branch", "mode", "owner_id"]}
    assert refused() == (over, keys)
    assert refused(refuse_empty=True) == (over | {"language_summary.csv": (True, False)}, keys)
