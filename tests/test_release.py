"""Export contracts, CSV round trip and release audits on hand-built rows."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens import schemas as S
from repolens.operators import release as R
from repolens.session import new_work_dir

TOP = S.CONTRACTS["repo_top"]


def _top_rows(spark, descriptions):
    rows = []
    for i, d in enumerate(descriptions):
        rows.append((dt.date(2027, 1, 2), dt.datetime(2027, 1, 2, 3, 4, 5), i + 1, f"o/r{i}", "o", f"r{i}",
                     f"https://github.com/o/r{i}", d, "Python", 10 - i, 1, 10 - i,
                     None if i == 0 else i, 3.1416 - i / 10, False, i % 2 == 0))
    return spark.createDataFrame(rows, TOP.schema)


def test_csv_round_trip_keeps_text(spark):
    texts = ["plain", "has, comma", 'has "quotes"', "two\nlines", "  outer spaces  ", "",
             "Ünïcödé ✓", "crlf\r\nend"]
    df = _top_rows(spark, texts)
    folder = new_work_dir(spark, "t-csv")
    assert R.export_csv(df, TOP, folder) == len(texts)
    back = {r.repo_full_name: r for r in R.read_published(spark, folder, TOP).collect()}
    for r in df.collect():
        b = back[r.repo_full_name]
        want = r.asDict()
        if want["description"] == "":
            want["description"] = None
        assert b.asDict() == want


def test_contract_format_cells(spark):
    cells = R.contract_format(_top_rows(spark, ["x"]), TOP).first()
    assert cells.snapshot_date == "2027-01-02"
    assert cells.generated_at == "2027-01-02T03:04:05Z"
    assert cells.days_since_push == "" and cells.is_fork == "true" and cells.is_archived == "false"
    assert float(cells.repo_popularity_score) == 3.1416


def test_contract_check_flags_order_and_nulls(spark):
    df = _top_rows(spark, ["x", None])
    ok = R.contract_check(df, TOP).first()
    assert ok.columns_match and ok.null_required == 0 and ok.ok
    swapped = df.select(*reversed(df.columns))
    assert not R.contract_check(swapped, TOP).first().columns_match
    nulls = df.withColumn("repo_url", df.repo_url.substr(0, 0).cast("string").alias("x")).na.replace("", None, ["repo_url"])
    assert R.contract_check(nulls, TOP).first().null_required == 2


def _releases(spark, builds):
    rel = [(b, t, t.date(), t.date().replace(day=1), passed, "d", 1, "1") for b, t, passed in builds]
    return spark.createDataFrame(rel, S.RELEASE_SCHEMA)


def test_growth_thresholds(spark):
    t0 = dt.datetime(2026, 1, 1)
    cases = [(1, 1001), (1, 1002), (2000, 4000), (0, 5000)]
    files, builds = [], []
    for i, (old, new) in enumerate(cases):
        a, b = f"a{i}", f"b{i}"
        builds += [(a, t0 + dt.timedelta(days=2 * i), True), (b, t0 + dt.timedelta(days=2 * i + 1), True)]
        files += [(a, "repo_top.csv", "h", 10, "text/csv", old), (b, "repo_top.csv", "h", 10, "text/csv", new)]
    out = R.growth_check(_releases(spark, builds), spark.createDataFrame(files, S.RELEASE_FILE_SCHEMA))
    got = {r.build_id: r.rows_fail for r in out.collect() if r.build_id.startswith("b")}
    assert got == {"b0": False, "b1": True, "b2": False, "b3": False}


def test_noop_and_completeness(spark):
    t0 = dt.datetime(2026, 1, 1)
    builds = [("b1", t0, True), ("b2", t0 + dt.timedelta(days=1), True), ("b3", t0 + dt.timedelta(days=2), True)]
    same = [("site_kpis.csv", "h1", 10, "text/csv", 1), ("repo_top.csv", "h2", 20, "text/csv", 2)]
    files = ([("b1", *f) for f in same] + [("b2", *f) for f in same]
             + [("b2", "build_meta.json", "m", 5, "application/json", None)]
             + [("b3", "site_kpis.csv", "h9", 10, "text/csv", 1)])
    rel, fl = _releases(spark, builds), spark.createDataFrame(files, S.RELEASE_FILE_SCHEMA)
    assert {r.build_id: r.is_noop for r in R.noop_check(rel, fl).collect()} == {"b1": False, "b2": True, "b3": False}
    comp = {r.build_id: r for r in R.release_completeness(rel, fl).collect()}
    assert comp["b3"].missing == sorted(set(S.EXPECTED_RELEASE_FILES) - {"site_kpis.csv"})
    assert comp["b2"].unexpected == [] and not comp["b2"].complete


def test_freshness(spark):
    now = dt.datetime(2026, 11, 28, 12, 0, 0)
    builds = [("fresh", now - dt.timedelta(hours=48), True), ("old", now - dt.timedelta(hours=49), True),
              ("failed", now - dt.timedelta(hours=1), False), ("edge", dt.datetime(2026, 11, 28, 10, 59), True)]
    out = {r.build_id: r for r in R.site_freshness(_releases(spark, builds), now).collect()}
    assert out["fresh"].is_fresh and not out["old"].is_fresh and not out["failed"].is_fresh
    assert out["edge"].hours_since_generated == 2 and out["old"].hours_since_generated == 49


def test_budget_caps(spark):
    files = [("b", "repo_top.csv", "h", 5242881, "text/csv", 5000),
             ("b", "site_kpis.csv", "h", 10, "text/csv", 11),
             ("b", "other.csv", "h", 30_000_000, "text/csv", 10**7)]
    out = {(r.path, r.violation): (r.value, r.cap) for r in
           R.budget_check(spark.createDataFrame(files, S.RELEASE_FILE_SCHEMA)).collect()}
    assert out == {("repo_top.csv", "bytes"): (5242881, 5242880), ("site_kpis.csv", "rows"): (11, 10),
                   ("*", "total"): (35242891, 26214400)}


def test_release_of_odd_tables_round_trips(spark, odd):
    from repolens.plans.publish import site_release
    from repolens.plans.refresh import refresh_marts
    from repolens.plans.warehouse import Warehouse

    out = site_release(spark, odd).first()
    folder = out.datasets_dir
    meta = R.read_build_meta(spark, folder).first()
    assert meta.build_id == out.build_id and meta.snapshot_date == out.snapshot_date
    assert out.contracts_ok and out.complete
    manifest = {r.path: r for r in R.release_manifest(spark, folder).collect()}
    assert sorted(manifest) == S.EXPECTED_RELEASE_FILES
    tables = refresh_marts(Warehouse(spark, odd))
    for c in S.CONTRACTS.values():
        assert manifest[c.file_name].row_count == tables[c.table].count()
        back = R.read_published(spark, folder, c)
        assert back.count() == tables[c.table].count()


def test_manifest_and_safety_scan_match_python(spark, odd):
    import csv
    import hashlib
    import io
    import os

    from repolens.plans.publish import export_datasets
    from repolens.plans.refresh import refresh_marts
    from repolens.plans.warehouse import Warehouse

    folder = new_work_dir(spark, "t-scan")
    export_datasets(refresh_marts(Warehouse(spark, odd)), folder)
    manifest = {r.path: r for r in R.release_manifest(spark, folder).collect()}
    findings = {(r.dataset, r.kind, r.detail): r.hits for r in
                R.public_safety_scan(spark, folder, list(S.CONTRACTS.values())).collect()}
    want_findings = {}
    for c in S.CONTRACTS.values():
        raw = open(os.path.join(folder, c.file_name), "rb").read()
        rows = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))
        m = manifest[c.file_name]
        assert m.sha256 == hashlib.sha256(raw).hexdigest() and m.size_bytes == len(raw)
        assert m.row_count == len(rows) - 1 and m.content_type == "text/csv"
        header, cells = rows[0], [x for r in rows[1:] for x in r]
        for name in header:
            if name not in R.PUBLIC_COLUMNS:
                want_findings[(c.name, "column", name)] = 1
        for p in R.FORBIDDEN_PATTERNS:
            hits = sum(p.lower() in x.lower() for x in cells + header)
            if hits:
                want_findings[(c.name, "pattern", p)] = hits
    assert findings == want_findings


def test_dataset_over_its_cap_is_one_whole_file(spark, monkeypatch):
    small = dataclasses.replace(TOP, max_rows=2)
    folder = new_work_dir(spark, "t-cap")
    assert R.export_csv(_top_rows(spark, ["a", "b", "c"]), small, folder) == 3
    files = {r.path: r.row_count for r in R.release_manifest(spark, folder).collect()}
    assert files == {"repo_top.csv": 3}


@pytest.mark.parametrize("value", [0.000123456789012345, 1e-9, 12345678.5, 0.5])
def test_numbers_read_back_as_written(spark, value):
    cell = spark.createDataFrame([(value,)], "x double").select(R.format_cell(F.col("x"), T.DoubleType())).first()[0]
    assert float(cell) == value and "E" not in cell


@pytest.mark.parametrize("column, text", [("generated_at", "yesterday"), ("repo_url", "")])
def test_malformed_published_cells_fail(spark, column, text):
    folder = new_work_dir(spark, "t-bad")
    cells = R.contract_format(_top_rows(spark, ["x"]), TOP).withColumn(column, F.lit(text))
    cells.coalesce(1).write.options(**R.CSV_WRITE_OPTIONS).csv(f"{folder}/{TOP.file_name}")
    with pytest.raises(Exception, match=column):
        R.read_published(spark, folder, TOP).collect()
