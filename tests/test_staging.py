"""Staging of hand-built snapshot files: defaults, rejects and their reasons."""

from __future__ import annotations

import json

from helpers import envelope, files_df
from repolens.operators import staging


def _files(spark):
    good = envelope("o", "r", "2026-03-05T10:00:00Z",
                    {"language": None, "license": None, "topics": ["a", "a"], "description": "  x\n"})
    no_org_lic_url_null = envelope("o", "s", "2026-03-05T10:00:00+00:00",
                                   {"license": {"key": "mit", "name": "MIT", "url": None}})
    # Bodies deliberately broken for the test: truncated, BOM-prefixed, empty, a JSON array.
    rows = [
        ("p/good.json", good, "2026-03-05 10:01:00"),
        ("p/good.json", good, "2026-03-05 10:01:00"),
        ("p/lic.json", no_org_lic_url_null, "2026-03-05 10:01:00"),
        ("p/trunc.json", good[:200], "2026-03-05 10:01:00"),
        ("p/bom.json", "﻿" + good, "2026-03-05 10:01:00"),
        ("p/empty.json", "", "2026-03-05 10:01:00"),
        ("p/array.json", "[1, 2]", "2026-03-05 10:01:00"),
        ("p/user.json", envelope("o", "u", "2026-03-05T10:00:00Z", entity="user"), "2026-03-05 10:01:00"),
        ("p/noentity.json", json.dumps({"_meta": 5, "data": {}}), "2026-03-05 10:01:00"),
        ("p/notime.json", envelope("o", "t", None), "2026-03-05 10:01:00"),
        ("p/badtime.json", envelope("o", "t", "last tuesday"), "2026-03-05 10:01:00"),
        ("p/absent.json", envelope("o", "t", None, drop_meta=("fetched_at",)), "2026-03-05 10:01:00"),
    ]
    return files_df(spark, rows)


def test_stage_defaults_and_repeats(spark):
    staged = staging.stage(_files(spark)).orderBy("meta_repo").collect()
    assert [r.meta_repo for r in staged] == ["r", "r", "s"]
    r, s = staged[0], staged[2]
    assert r.language == "" and r.license_name == "" and r.license_url == ""
    assert r.topics == ["a", "a"] and r.description == "  x\n"
    assert r.organization_login == "" and r.organization_id == 0 and r.organization_site_admin is False
    assert r.homepage == "" and r.has_wiki is False and r.size == 0
    assert str(r.meta_snapshot_month) == "2026-03-01"
    assert s.license_url is None and s.license_key == "mit"


def test_rejects_reasons_and_law(spark):
    files = _files(spark)
    rejects = dict((r.path, r.reason) for r in staging.rejects(files).collect())
    assert rejects == {
        "p/trunc.json": "invalid_json", "p/bom.json": "invalid_json", "p/empty.json": "invalid_json",
        "p/array.json": "invalid_json", "p/user.json": "not_repository",
        "p/noentity.json": "not_repository", "p/notime.json": "no_fetch_time",
        "p/badtime.json": "no_fetch_time", "p/absent.json": "no_fetch_time"}
    assert staging.rejects(files).count() + staging.stage(files).count() == files.count()


def test_only_whole_objects_are_kept(spark):
    good = envelope("o", "r", "2026-03-05T10:00:00Z")
    # Bodies deliberately corrupted for the test.
    broken = [good + end for end in ("]", "] xyz", f"] [{good}", f",{good}", f" {good}", ",", "}")]
    broken += [f"[{good}]", "null", "7", '"text"', "", good[:-1], good + ',{"_end": 1}']
    bodies = [good, f"  {good}\n", *broken]
    files = files_df(spark, [(f"{i}.json", b, "2026-03-05 10:01:00") for i, b in enumerate(bodies)])
    assert staging.stage(files).count() == 2
    assert [r.reason for r in staging.rejects(files).collect()] == ["invalid_json"] * len(broken)


def test_normalize_has_135_columns(spark):
    out = staging.normalize(_files(spark))
    assert len(out.columns) == 135
    assert len(set(out.columns)) == 135


def test_normalize_agrees_with_python_and_staging(spark, odd):
    from pyspark.sql import functions as F

    from repolens.sources.snapshots import snapshot_files

    files = snapshot_files(spark, odd)
    norm = staging.normalize(files.orderBy("path").limit(300))
    rows = norm.select("meta_full_name", "forks", "watchers", "mirror_url", "owner_login",
                       "license_node_id", "owner_json", "web_commit_signoff_required").collect()
    bodies = [r.body for r in files.orderBy("path").limit(300).collect()]
    checked = 0
    for r, body in zip(rows, bodies):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
            continue
        data = doc["data"]
        assert r.forks == (data.get("forks") or 0)
        assert r.mirror_url == data.get("mirror_url")
        assert r.owner_login == ((data.get("owner") or {}).get("login") or "")
        assert r.license_node_id == ((data.get("license") or {}).get("node_id") or "")
        if isinstance(data.get("owner"), dict):
            assert json.loads(r.owner_json) == {k: v for k, v in data["owner"].items()
                                                if k in json.loads(r.owner_json)}
        checked += 1
    assert checked > 200
    staged = staging.stage(files).select("meta_full_name", "forks_count")
    joined = staging.normalize(files).where(F.col("meta_fetched_at").isNotNull()).select(
        "meta_full_name", "forks_count")
    assert staged.exceptAll(joined).count() == 0


def test_landing_folder_of_json_files(spark, tmp_path):
    from helpers import envelope

    from repolens.sources.snapshots import read_landing_text

    body = envelope("007", "x", "2026-03-05T10:00:00Z")
    rel = "extract_date=2026-03-01/owner=007/repo=x/007__x__20260305T100000Z.json"
    target = tmp_path / rel
    target.parent.mkdir(parents=True)
    target.write_text(body)
    (tmp_path / "extract_date=2026-03-01" / "notes.txt").write_text("not a snapshot")
    files = read_landing_text(spark, str(tmp_path))
    rows = files.collect()
    assert [(r.path, r.body) for r in rows] == [(rel, body)]
    staged = staging.stage(files).first()
    assert staged.meta_owner == "007" and staged.owner_login == "007"


def test_only_one_whole_object_is_a_snapshot(spark):
    good = envelope("o", "r", "2026-03-10T00:00Z")
    # Bodies broken on purpose for the test.
    bodies = {"good": good, "two": good + good, "list": f"{good},{good}", "trailing": good + " xyz", "cut": good[:-5],
              "typed": envelope("o", "r", "2026-03-10T00:00:00Z", {"stargazers_count": "many"}), "number": "1"}
    landed = files_df(spark, [(k, v, "2026-04-01 00:00:00") for k, v in bodies.items()])
    kept = {r.source_path: r for r in staging.stage(landed, keep_lineage=True).collect()}
    assert set(kept) == {"good", "typed"}
    assert kept["typed"].stargazers_count == 0 and kept["typed"].meta_repo == "r"
    assert kept["good"].meta_fetched_at.isoformat() == "2026-03-10T00:00:00"
    assert {r.reason for r in staging.rejects(landed).collect()} == {"invalid_json"}


def test_normalized_view_tells_absent_from_null_and_keeps_objects(spark):
    rows = [("a", envelope("o", "r", "2026-03-10T00:00:00Z", {"mirror_url": None, "custom_properties": {"x": None}}),
             "2026-04-01 00:00:00")]
    got = staging.normalize(files_df(spark, rows)).first()
    assert got.mirror_url is None and got.temp_clone_token == ""
    assert got.custom_properties_json == '{"x":null}'
