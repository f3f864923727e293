"""Laws of the jobs on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from repolens.operators import discovery as D
from repolens.operators import history as H
from repolens.plans import ingest
from repolens.plans.refresh import gate_passed, quality_report, refresh_marts
from repolens.plans.warehouse import Warehouse
from repolens.session import new_work_dir
from repolens.sources.catalog import catalog_scan
from repolens.sources.tables import read_table


def test_reloading_history_adds_nothing(spark, odd):
    wh = Warehouse(spark, odd)
    table = H.HistoryTable(spark, new_work_dir(spark, "t-law") + "/h")
    table.append_new(wh.staged())
    n = table.stored().count()
    table.append_new(wh.staged())
    assert table.stored().count() == n
    table.append_newer_than_mark(wh.staged())
    assert table.stored().count() == n
    assert table.read().count() == wh.history().count()


def test_discovery_rerun_adds_nothing(spark, odd):
    out = new_work_dir(spark, "t-cat") + "/url_catalog.parquet"
    merged = ingest.discovery_refresh(spark, odd, catalog_out=out)
    assert [r.entry_no for r in merged.orderBy("entry_no").collect()] == list(range(1, merged.count() + 1))
    found = D.distinct_hits(D.search_hits(read_table(spark, odd, "search_responses")))
    again = D.new_urls(found, catalog_scan(spark.read.parquet(out)))
    assert again.count() == 0


def test_landing_restart_skips_landed(spark, odd):
    landing = new_work_dir(spark, "t-land") + "/landing"
    first = ingest.land(spark, odd, landing).count()
    assert ingest.land(spark, odd, landing).count() == first
    row = ingest.land(spark, odd, landing).first()
    body = json.loads(row.body)
    assert body["_meta"]["entity"] == "repository" and body["_meta"]["full_name"] == f"{row.owner}/{row.repo}"
    assert row.path.startswith(f"extract_date=2027-01-01/owner={row.owner}/repo={row.repo}/")


def test_refresh_and_gate(spark, odd):
    wh = Warehouse(spark, odd)
    tables = refresh_marts(wh)
    report = quality_report(tables, wh.settings.as_of)
    assert report.count() == 186 and gate_passed(report)
    ranks = [r[0] for r in tables["repo_top"].select("popularity_rank").orderBy("popularity_rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))

    # Seeded faults: a repeated current row, a null id and a negative star count are caught.
    broken = dict(tables)
    cur = tables["current_state"]
    broken["current_state"] = cur.unionByName(cur.limit(1)).withColumn(
        "id", F.when(F.col("meta_full_name") == cur.first().meta_full_name, F.lit(None)).otherwise(F.col("id")))
    broken["repo_trend_monthly"] = tables["repo_trend_monthly"].withColumn(
        "stargazers_count", F.col("stargazers_count") - 10**9)
    failed = {(r.model, r.check_type) for r in quality_report(broken, wh.settings.as_of).collect() if not r.passed}
    assert {("current_state", "unique"), ("current_state", "not_null"),
            ("repo_trend_monthly", "expression")} <= failed


def test_every_check_kind_has_a_failing_case(spark, odd):
    wh = Warehouse(spark, odd)
    tables = refresh_marts(wh)
    broken = dict(tables)
    broken["history"] = tables["history"].withColumn("visibility", F.lit("secret"))
    broken["repo_health"] = tables["repo_health"].withColumn("repo_maturity_score", F.lit(-1))
    broken["owner_summary"] = tables["owner_summary"].withColumn("active_repo_count", F.col("repo_count") + 1)
    failed = {(r.model, r.check_type, r.target) for r in
              quality_report(broken, wh.settings.as_of).collect() if not r.passed}
    assert ("history", "accepted_values", "visibility") in failed
    assert ("marts", "invariant", "health_maturity_ge_0") in failed
    assert ("marts", "invariant", "owner_active_le_total") in failed
