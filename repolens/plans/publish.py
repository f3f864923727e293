"""Release jobs: contracts, CSV export, read-back, audits, freshness and the release itself.

``publish_release`` is write-audit-promote: the six datasets are written to a new build
folder, checked (data checks, contracts, budget, completeness, growth) and only then promoted
by appending the build record to the release table; readers take the newest promoted build,
so a failed build leaves the previous release in place.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import schemas as S
from repolens.operators import marts as M
from repolens.operators import quality as Q
from repolens.operators import release as R
from repolens.plans.refresh import gate_passed, quality_report, refresh_marts
from repolens.plans.warehouse import KPI_COLUMNS, RANK_COLUMNS, Warehouse
from repolens.session import new_work_dir, use_utc
from repolens.settings import DEFAULT, RunSettings
from repolens.sources import files as fsys
from repolens.sources.tables import materialize, read_table


def _publish_tables(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, dict[str, DataFrame]]:
    wh = Warehouse(spark, tables_dir)
    return wh, refresh_marts(wh)


def contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publish table against its export contract."""
    _, t = _publish_tables(spark, tables_dir)
    return Q.union_all([R.contract_check(t[c.table], c) for c in S.CONTRACTS.values()])


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next release changes in the published ranking, against the files the current one had."""
    wh = Warehouse(spark, tables_dir, columns=RANK_COLUMNS)
    released = R.current_build(read_table(spark, tables_dir, "releases")).select("generated_at").scalar()
    rankings = M.ranking_before_and_after(wh.staged(), released, wh.settings.as_of)
    return M.ranking_changes(materialize(rankings, f"{wh.work_dir}/rankings"))


def contract_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """repo_top rendered as the text cells of its CSV file."""
    wh = Warehouse(spark, tables_dir, columns=RANK_COLUMNS)
    contract = S.CONTRACTS["repo_top"]
    top = M.repo_top(wh.current(shared=False), wh.settings.as_of)
    return R.contract_format(top.orderBy(*R.sort_columns(contract)), contract)


def _contracts(dataset: str | None) -> list[S.Contract]:
    if dataset is not None and dataset not in S.CONTRACTS:
        raise ValueError(f"no dataset {dataset}; there are {', '.join(S.CONTRACTS)}")
    return [S.CONTRACTS[dataset]] if dataset else list(S.CONTRACTS.values())


def export_datasets(tables: dict[str, DataFrame], folder: str, dataset: str | None = None) -> DataFrame:
    """Write the six datasets, or one of them, as CSV under ``folder``; one row per dataset with
    its header and row count."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for c in _contracts(dataset):
        n = R.export_csv(tables[c.table], c, folder)
        rows.append((c.name, ",".join(c.column_names), n))
    return spark.createDataFrame(rows, "dataset string, header string, row_count bigint")


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six publish tables as CSV files; header and row count per dataset."""
    _, t = _publish_tables(spark, tables_dir)
    return export_datasets(t, new_work_dir(spark, "export"))


def published_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write repo_top as CSV and read it back typed, sorted as published."""
    wh = Warehouse(spark, tables_dir, columns=RANK_COLUMNS)
    contract = S.CONTRACTS["repo_top"]
    folder = new_work_dir(spark, "export")
    R.export_csv(M.repo_top(wh.current(shared=False), wh.settings.as_of), contract, folder)
    return R.read_published(spark, folder, contract).orderBy(*R.sort_columns(contract))


def build_record(spark: SparkSession, build_id: str, generated_at: dt.datetime,
                 snapshot_date: DataFrame, run_month: dt.date, passed: bool, datasets_dir: str,
                 settings: RunSettings) -> DataFrame:
    """One-row build record; ``snapshot_date`` is the one-row KPI table."""
    return snapshot_date.select(
        F.lit(build_id).alias("build_id"),
        F.lit(generated_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("generated_at"),
        F.col("snapshot_date"), F.lit(run_month).cast("date").alias("source_run_date"),
        F.lit(passed).alias("dbt_test_passed"), F.lit(datasets_dir).alias("datasets_dir"),
        F.lit(settings.dataset_version).cast("int").alias("dataset_version"),
        F.lit(settings.exporter_version).alias("exporter_version"))


def write_release_files(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                        record: DataFrame, generated_at: dt.datetime, dataset_version: int,
                        dataset: str | None = None) -> DataFrame:
    """Write datasets (or one), ``build_meta.json`` and ``manifest.json``; return the manifest."""
    export_datasets(tables, folder, dataset)
    meta = record.select(F.to_json(F.struct(*[
        R.format_cell(F.col(c), record.schema[c].dataType).alias(c)
        if c in ("generated_at", "snapshot_date", "source_run_date") else F.col(c)
        for c in record.columns])).alias("value"))
    fsys.write_single_file(meta.coalesce(1), folder, S.BUILD_META_FILE, "text")
    # Written once beside the build: every audit reads this list and not the files again.
    manifest = materialize(R.release_manifest(spark, folder), f"{folder}_files")
    files = manifest.agg(F.collect_list(F.struct(*manifest.columns)).alias("files"))
    snapshot_date = record.select(F.col("snapshot_date").cast("string")).scalar()
    doc = files.select(F.to_json(F.struct(
        F.lit(dataset_version).alias("dataset_version"),
        F.lit(generated_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generated_at"),
        snapshot_date.alias("snapshot_date"), F.col("files"))).alias("value"))
    fsys.write_single_file(doc.coalesce(1), folder, S.MANIFEST_FILE, "text")
    return manifest


def release_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a release (datasets and build record) and list its files with hashes."""
    wh, t = _publish_tables(spark, tables_dir)
    folder = new_work_dir(spark, "release")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    record = build_record(spark, now.strftime("%Y%m%dT%H%M%SZ"), now, t["site_kpis"],
                          wh.settings.run_month, gate_passed(quality_report(t, wh.settings.as_of)), folder,
                          wh.settings)
    return write_release_files(spark, t, folder, record, now, wh.settings.dataset_version)


def budget_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release files over their row or byte caps, and builds over the total cap."""
    return R.budget_check(read_table(spark, tables_dir, "release_files"))


def release_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per build: missing and unexpected files against the expected release layout."""
    return R.release_completeness(read_table(spark, tables_dir, "releases"),
                                  read_table(spark, tables_dir, "release_files"))


def growth_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharp growth of each published CSV against the previous build."""
    return R.growth_check(read_table(spark, tables_dir, "releases"),
                          read_table(spark, tables_dir, "release_files"))


def noop_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds whose CSV files equal the previous build's."""
    return R.noop_check(read_table(spark, tables_dir, "releases"),
                        read_table(spark, tables_dir, "release_files"))


def public_safety_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-public columns and forbidden substrings in the six written datasets."""
    _, t = _publish_tables(spark, tables_dir)
    folder = new_work_dir(spark, "export")
    export_datasets(t, folder)
    return R.public_safety_scan(spark, folder, list(S.CONTRACTS.values()))


def site_freshness(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Hours since generation, days since snapshot and freshness of every build."""
    return R.site_freshness(read_table(spark, tables_dir, "releases"), settings.freshness_now)


def current_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest build record."""
    return R.current_build(read_table(spark, tables_dir, "releases"))


def overview_cards(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Headline KPIs beside the freshness of the current build (one row)."""
    wh = Warehouse(spark, tables_dir, settings, columns=KPI_COLUMNS)
    kpis = M.site_kpis(wh.current(), settings.as_of).drop("generated_at")
    releases = read_table(spark, tables_dir, "releases")
    fresh = (R.site_freshness(R.current_build(releases), settings.freshness_now)
             .select(F.struct("build_id", "hours_since_generated", "is_fresh").alias("f")).scalar())
    return kpis.select("*", fresh["build_id"].alias("build_id"),
                       fresh["hours_since_generated"].alias("hours_since_generated"),
                       fresh["is_fresh"].alias("is_fresh"))


# -- write, audit, promote ----------------------------------------------------------------------

def publish_release(spark: SparkSession, tables: dict[str, DataFrame], settings: RunSettings,
                    releases_root: str, previous_releases: DataFrame | None = None,
                    previous_files: DataFrame | None = None, build_id: str | None = None,
                    dry_run: bool = False, fail_on_empty: bool = False,
                    block_on_safety: bool = False, dataset: str | None = None) -> DataFrame:
    """Write a build, audit it and promote it when every audit passes.

    The build goes to ``releases_root/builds/<build_id>``.  Audits: all data checks, the six
    export contracts, budget caps, the expected file set and growth against the previous
    build; the no-op flag is reported only, and the safety scan blocks only on request.
    Promotion appends the manifest to ``releases_root/release_files`` and then the build record
    to ``releases_root/releases``.  Returns the build record with the audit outcome.

    ``dataset`` writes just that one, with its metadata files.  That is for trials: a release always has all
    datasets.  Files and totals over their caps are listed in ``<build folder>_over_budget``.
    """
    use_utc(spark)
    contracts = _contracts(dataset)
    if dataset and not dry_run:
        raise ValueError("one dataset can only be exported in a dry run")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    build_id = build_id or now.strftime("%Y%m%dT%H%M%SZ")
    folder = f"{releases_root.rstrip('/')}/builds/{build_id}"
    report = materialize(quality_report(tables, settings.as_of), f"{folder}_checks")
    passed = gate_passed(report)
    kpis = tables["site_kpis"]
    if kpis.where(F.col("snapshot_date").isNotNull()).limit(1).count() == 0:
        raise ValueError("no current repositories: the KPI table has no snapshot date")
    record = build_record(spark, build_id, now, kpis, settings.run_month, passed, folder, settings)
    manifest = write_release_files(spark, tables, folder, record, now, settings.dataset_version, dataset)

    contracts_ok = all(r["ok"] for r in Q.union_all(
        [R.contract_check(tables[c.table], c) for c in contracts]).collect())
    files = manifest.select(F.lit(build_id).alias("build_id"), *manifest.columns)
    over_budget = (materialize(R.budget_check(files), f"{folder}_over_budget").limit(1).count() > 0
                   or fsys.size_of(spark, f"{folder}/{S.MANIFEST_FILE}") > S.MANIFEST_MAX_BYTES)
    meta_ok = (manifest.where(F.col("path") == S.BUILD_META_FILE).count() == 1
               and R.unknown_metadata_keys(spark, folder).where(F.size("unknown_keys") > 0).count() == 0)
    expected = sorted([c.file_name for c in contracts] + [S.BUILD_META_FILE])
    complete = R.release_completeness(record.select("build_id"), files, expected).first()["complete"]
    empty = fail_on_empty and manifest.where(F.col("row_count") == 0).limit(1).count() > 0

    prev_rel = (previous_releases if previous_releases is not None
                else spark.createDataFrame([], S.RELEASE_SCHEMA))
    prev_files = (previous_files if previous_files is not None
                  else spark.createDataFrame([], S.RELEASE_FILE_SCHEMA))
    all_rel = prev_rel.select(*S.RELEASE_SCHEMA.names).unionByName(record)
    all_files = prev_files.select(*S.RELEASE_FILE_SCHEMA.names).unionByName(files)
    growth_ok = R.growth_check(all_rel, all_files).where(
        (F.col("build_id") == build_id) & F.col("fails")).limit(1).count() == 0
    noop = R.noop_check(all_rel, all_files).where(F.col("build_id") == build_id).first()["is_noop"]
    safe = True
    if block_on_safety:
        safe = R.public_safety_scan(spark, folder, contracts).limit(1).count() == 0

    promote = (passed and contracts_ok and not over_budget and meta_ok and complete
               and growth_ok and not empty and safe and not dry_run)
    if promote:
        # The record makes the build current, so it comes last: a stop in between leaves a list of
        # files that no release names.
        files.write.mode("append").parquet(f"{releases_root.rstrip('/')}/release_files")
        record.write.mode("append").parquet(f"{releases_root.rstrip('/')}/releases")
    flags = {"checks_passed": passed, "contracts_ok": contracts_ok, "within_budget": not over_budget,
             "complete": bool(complete and meta_ok), "growth_ok": growth_ok,
             "is_noop": bool(noop), "promoted": promote}
    return record.select("*", *[F.lit(v).alias(k) for k, v in flags.items()])


def site_release(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Build, audit and promote one release against the recorded earlier builds."""
    wh, t = _publish_tables(spark, tables_dir)
    root = new_work_dir(spark, "site")
    return publish_release(spark, t, settings, root,
                           read_table(spark, tables_dir, "releases").distinct(),
                           read_table(spark, tables_dir, "release_files").distinct())


def release_dry_run(spark: SparkSession, tables_dir: str, dataset: str | None = None, refuse_empty: bool = False,
                    settings: RunSettings = DEFAULT) -> DataFrame:
    """Write and audit a release without publishing it: each file with what would make it be refused.

    The trial goes to a work folder of its own.  ``dataset`` limits it to one dataset and its metadata files.
    """
    _, t = _publish_tables(spark, tables_dir)
    releases = read_table(spark, tables_dir, "releases").distinct()
    files = read_table(spark, tables_dir, "release_files").distinct()
    trial = publish_release(spark, t, settings, new_work_dir(spark, "trial"), releases, files, dry_run=True,
                            fail_on_empty=refuse_empty, dataset=dataset).first()
    manifest = spark.read.parquet(f"{trial.datasets_dir}_files")
    previous = files.join(R.current_build(releases).select("build_id"), "build_id", "left_semi")
    return R.audit_files(spark, trial.datasets_dir, manifest, previous, refuse_empty)
