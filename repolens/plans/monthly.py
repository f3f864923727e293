"""The monthly end-to-end run.

Optional discovery merges new URLs into the catalog; the fetch step plans the month from that
catalog and lands successful payloads; the history takes the landed and earlier files under
the high-water-mark rule (or a keyed merge); marts and publish tables are rebuilt from the
stored history; the data checks gate a write-audit-promote release.  Every table of the run
is written under one run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import staging
from repolens.operators.history import HistoryTable
from repolens.plans.ingest import discovery_refresh, land
from repolens.plans.publish import publish_release
from repolens.plans.refresh import refresh_marts
from repolens.plans.warehouse import Warehouse
from repolens.session import new_work_dir, use_utc
from repolens.settings import DEFAULT, RunSettings
from repolens.sources.snapshots import snapshot_files
from repolens.sources.tables import read_table


def run_month(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT,
              root: str | None = None, discover: bool = True, force: bool = False,
              merge_history: bool = False, dry_run: bool = False,
              history_path: str | None = None) -> DataFrame:
    """Run one month end to end; returns ``(step, metric, value)`` rows describing the run.

    ``history_path`` names a history table kept across runs (a fresh one under the run folder
    by default); only files that no recorded load has considered are staged.
    """
    use_utc(spark)
    root = (root or new_work_dir(spark, "monthly")).rstrip("/")
    metrics: list[tuple[str, str, int]] = []

    catalog = read_table(spark, tables_dir, "url_catalog")
    if discover:
        discovery_refresh(spark, tables_dir, settings, catalog_out=f"{root}/url_catalog")
        report = spark.read.parquet(f"{root}/url_catalog_report").first()
        metrics += [("discovery", k, int(report[k])) for k in ("found", "added", "existed")]
        catalog = spark.read.parquet(f"{root}/url_catalog")

    landed = land(spark, tables_dir, f"{root}/landing", settings, force=force, catalog=catalog)
    counts = spark.read.parquet(f"{root}/landing_report").first()
    metrics += [("fetch", k, int(counts[k])) for k in ("total", "saved", "skipped", "failed")]

    all_files = snapshot_files(spark, tables_dir).unionByName(landed.select("path", "body", "landed_at"))
    table = HistoryTable(spark, history_path or f"{root}/history")
    files = table.new_files(all_files)
    staged = staging.stage(files, keep_lineage=True)
    if merge_history:
        table.merge(staged)
    else:
        table.append_newer_than_mark(staged)
    table.record_load(files)
    history = table.read(lineage=True)
    metrics.append(("history", "rows", history.count()))

    wh = Warehouse(spark, tables_dir, settings, work_dir=root, history=history)
    tables = refresh_marts(wh, f"{root}/tables")
    metrics.append(("marts", "repositories", tables["current_state"].count()))

    release = publish_release(spark, tables, settings, f"{root}/site",
                              read_table(spark, tables_dir, "releases").distinct(),
                              read_table(spark, tables_dir, "release_files").distinct(),
                              dry_run=dry_run).first()
    report = spark.read.parquet(f"{root}/site/builds/{release['build_id']}_checks")
    metrics.append(("release", "failed_checks", report.where(~F.col("passed")).count()))
    for flag in ("checks_passed", "contracts_ok", "within_budget", "complete", "growth_ok",
                 "is_noop", "promoted"):
        metrics.append(("release", flag, int(bool(release[flag]))))
    return spark.createDataFrame(metrics, "step string, metric string, value bigint")


def monthly_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery, fetch and land, history load, marts, checks and release for the month."""
    return run_month(spark, tables_dir)
