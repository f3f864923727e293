"""Catalog, discovery and fetch jobs.

Discovery turns stored search responses into new catalog URLs; the fetch job plans the month
from the catalog, lands successful payloads as snapshot files and counts outcomes.  Written
tables (the merged catalog, the landing area) go to the run's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import catalog as C
from repolens.operators import discovery as D
from repolens.operators import staging
from repolens.plans.warehouse import Warehouse
from repolens.session import new_work_dir, use_utc
from repolens.settings import DEFAULT, RunSettings
from repolens.sources.archive import SnapshotArchive
from repolens.sources.catalog import catalog_scan as _catalog_scan
from repolens.sources.files import exists, has_partitions
from repolens.sources.snapshots import snapshot_files
from repolens.sources.tables import materialize, read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog_scan(read_table(spark, tables_dir, "url_catalog"))


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.search_hits(read_table(spark, tables_dir, "search_responses"))


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped, non-blank catalog URLs with their line numbers."""
    return _catalog(spark, tables_dir)


def parse_repo_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog URLs classified as valid, invalid or malformed, with owner and repository."""
    return C.parse_repo_urls(_catalog(spark, tables_dir))


def catalog_cleanup(spark: SparkSession, tables_dir: str, catalog_out: str | None = None) -> DataFrame:
    """Rewrite the catalog without invalid, vanished and repeated repositories.

    The cleaned catalog ``(line_no, url)`` is written in line order to ``catalog_out`` (a fresh work folder by
    default), the dropped lines with their verdict to ``<catalog_out>_dropped``.
    """
    out = catalog_out or new_work_dir(spark, "clean-catalog") + "/url_catalog.parquet"
    judged = C.clean_catalog(C.parse_repo_urls(_catalog(spark, tables_dir)), read_table(spark, tables_dir, "fetch_outcomes"))
    judged = materialize(judged, new_work_dir(spark, "judged-catalog")).orderBy("line_no")
    kept = F.col("verdict") == "keep"
    materialize(judged.where(kept).select("line_no", F.col("clean_url").alias("url")), out)
    materialize(judged.where(~kept).drop("clean_url"), f"{out}_dropped")
    return judged


def snapshot_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Pack the landed snapshot files into an archive by extract date; the files of each date."""
    archive = SnapshotArchive(spark, archive_path or new_work_dir(spark, "snapshot-archive"))
    files = snapshot_files(spark, tables_dir)
    archive.add(files)
    return archive.report(files).orderBy("extract_date")


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository URLs of the counted search result pages."""
    return _hits(spark, tables_dir)


def distinct_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hit URLs in first-seen order."""
    return D.distinct_hits(_hits(spark, tables_dir))


def catalog_new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit URLs not yet in the catalog."""
    found = D.distinct_hits(_hits(spark, tables_dir))
    return D.new_urls(found, _catalog(spark, tables_dir)).select("url", "seen_order")


def discovery_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search queries by the repositories that they bring, alone or together with others."""
    return D.discovery_yield(read_table(spark, tables_dir, "search_responses"), _hits(spark, tables_dir),
                             Warehouse(spark, tables_dir, columns=["stargazers_count"]).current(shared=False))


def lost_snapshots(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Repository months lost because every landed file is unusable, and the forced fetches that can mend them."""
    return C.lost_snapshots(staging.parse_envelopes(snapshot_files(spark, tables_dir), columns=[]), settings.run_month)


def discovery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs found, added and already present in one discovery run."""
    found = D.distinct_hits(_hits(spark, tables_dir))
    return D.discovery_report(found, D.new_urls(found, _catalog(spark, tables_dir)))


def discovery_refresh(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT,
                      catalog_out: str | None = None) -> DataFrame:
    """Merge newly found URLs into the catalog and write the merged catalog.

    Existing entries come first in line order, added URLs follow in first-seen order.  The
    catalog is kept as ``(line_no, url)`` in ``catalog_out`` (a fresh work folder by default): the
    first run copies the input catalog there, and later ones append what is new.  The counts found,
    added and existed are written beside it, in ``<catalog_out>_report``.
    """
    use_utc(spark)
    out = catalog_out or new_work_dir(spark, "catalog") + "/url_catalog.parquet"
    kept = exists(spark, out)
    existing = _catalog_scan(spark.read.parquet(out)) if kept else _catalog(spark, tables_dir)
    found = D.distinct_hits(_hits(spark, tables_dir))
    added = D.new_urls(found, existing)
    merged = materialize(D.merged_catalog(existing, added), new_work_dir(spark, "merged-catalog"))
    materialize(D.discovery_report(found, added), f"{out}_report")
    entries = merged.select(F.col("entry_no").alias("line_no"), "url", "origin")
    (entries.where("origin = 'added'") if kept else entries).drop("origin").write.mode("append").parquet(out)
    return merged


def discovery_filter(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """The most recently updated active original candidates whose README has the phrase."""
    return D.discovery_filter(read_table(spark, tables_dir, "search_candidates"),
                              settings.discovery_phrase, settings.discovery_as_of,
                              settings.discovery_limit, settings.discovery_window_days)


def fetch_plan(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT,
               force: bool = False, only: str | None = None) -> DataFrame:
    """Fetch or skip for each catalog repository in the run month."""
    parsed = None if only is not None else C.parse_repo_urls(_catalog(spark, tables_dir))
    return C.fetch_plan(parsed, snapshot_files(spark, tables_dir), settings.run_month, force, only)


def ingest_report(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT) -> DataFrame:
    """Counters of the fetch run: total, saved, skipped and failed."""
    parsed = C.parse_repo_urls(_catalog(spark, tables_dir))
    plan = C.fetch_plan(parsed, snapshot_files(spark, tables_dir), settings.run_month)
    return C.ingest_report(parsed, plan, read_table(spark, tables_dir, "fetch_outcomes"))


LANDING_COLUMNS = ["extract_date", "owner", "repo", "full_name", "fetched_at", "path", "body"]


def land(spark: SparkSession, tables_dir: str, landing_dir: str,
         settings: RunSettings = DEFAULT, force: bool = False,
         catalog: DataFrame | None = None) -> DataFrame:
    """Plan the month, land each saved payload under ``landing_dir`` and return what landed.

    Files already in ``landing_dir`` count as landed, so a run restarted after a stop skips
    what the stopped run wrote.  ``catalog`` replaces the input catalog table (``line_no,
    url``), for example with the catalog merged by discovery.  The landing table holds
    ``path, body, landed_at`` like the snapshot file listing, partitioned by ``extract_date``.
    The run's counters (total, saved, skipped, failed) are written to ``<landing_dir>_report``.
    """
    use_utc(spark)
    files = snapshot_files(spark, tables_dir)
    if has_partitions(spark, landing_dir, "extract_date"):
        files = files.unionByName(spark.read.parquet(landing_dir).select("path", "body", "landed_at"))
    scanned = _catalog(spark, tables_dir) if catalog is None else _catalog_scan(catalog)
    parsed = C.parse_repo_urls(scanned)
    plan = C.fetch_plan(parsed, files, settings.run_month, force=force)
    outcomes = read_table(spark, tables_dir, "fetch_outcomes")
    saved = C.saved_attempts(plan, outcomes)
    # Counted before anything lands, from the plan that this run follows.
    materialize(C.ingest_report(parsed, plan, outcomes), f"{landing_dir}_report")
    rows = C.land_payloads(saved, settings.run_month).withColumn(
        "landed_at", F.current_timestamp().cast("timestamp_ntz"))
    rows.write.mode("append").partitionBy("extract_date").parquet(landing_dir)
    if not has_partitions(spark, landing_dir, "extract_date"):
        return rows
    landed = spark.read.parquet(landing_dir)
    # Partition discovery reads the folder value as a date; the column is text.
    return landed.withColumn("extract_date", F.col("extract_date").cast("string"))


def fetch_and_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land this month's successful payloads as snapshot files (one row per saved pair)."""
    landing_dir = new_work_dir(spark, "landing")
    return land(spark, tables_dir, landing_dir).select(*LANDING_COLUMNS)
