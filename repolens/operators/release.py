"""Export contracts, CSV rendering and release audits.

A release is a folder holding the six CSV datasets, ``build_meta.json`` and ``manifest.json``.
Each dataset is checked against its contract, rendered to exact text cells and written as UTF-8
CSV with a header.  Audits (manifest, budget, completeness, growth, no-op, safety scan,
freshness) are table operations over the written files or over the release records.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens import schemas as S
from repolens.functions.columns import iso_utc_text, lit_timestamp, parse_utc_timestamp
from repolens.settings import FRESH_HOURS
from repolens.sources import files as fsys

# CSV dialect of published datasets: comma, '"' quotes doubled inside quoted fields, outer
# white space kept, empty text written as an empty field.
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000",
                    "encoding": "UTF-8"}
# Growth of a file in bytes and rows that is never sharp.
SIZE_MARGIN, ROW_MARGIN = 262144, 1000
NUMERIC = ("long", "integer", "short", "byte", "double", "float", "decimal")

# Column names allowed in published datasets.
PUBLIC_COLUMNS = [
    "snapshot_date", "snapshot_month", "generated_at", "popularity_rank", "repo_full_name",
    "owner_login", "repo_name", "repo_url", "owner_group", "language", "primary_language",
    "topic", "description", "is_archived", "is_fork", "repo_count", "owner_count",
    "language_count", "topic_count", "total_stars", "avg_stars", "median_stars", "total_forks",
    "avg_forks", "total_watchers", "total_open_issues", "active_repo_count",
    "archived_repo_count", "stale_repo_count", "repo_uniq_count", "stargazers_count",
    "forks_count", "watchers_count", "open_issues_count", "days_since_push",
    "repo_popularity_score",
]
# Substrings that must not appear in published data (compared ignoring case).
FORBIDDEN_PATTERNS = ["node_id", "owner_id", "organization_id", "homepage", "email",
                      "GITHUB_TOKEN", "DWH_PASSWORD", "CLICKHOUSE_PASSWORD", "ghp_",
                      "github_pat_", "AKIA", "-----BEGIN", "debug"]


# Keys allowed in the metadata files of a release, and in each entry of the manifest's list of files.
BUILD_META_KEYS = ["build_id", "generated_at", "snapshot_date", "source_run_date", "dbt_test_passed",
                   "datasets_dir", "dataset_version", "git_commit", "git_branch", "exporter_version"]
MANIFEST_KEYS = ["dataset_version", "generated_at", "snapshot_date", "files"]
MANIFEST_FILE_KEYS = ["path", "sha256", "size_bytes", "row_count", "content_type"]


# -- contracts ----------------------------------------------------------------------------------

def contract_check(df: DataFrame, contract: S.Contract) -> DataFrame:
    """One row: column order match, nulls in required columns, wrongly typed values, ok."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    columns_match = df.columns == contract.column_names
    nulls: list[Column] = []
    bad: list[Column] = []
    for name, ctype in contract.columns:
        if name not in types:
            continue
        c = F.col(name)
        if name not in contract.optional:
            nulls.append(F.count_if(c.isNull()))
        kind = ctype.typeName()
        if kind in NUMERIC and types[name] == "boolean":
            bad.append(F.count_if(c.isNotNull()))
        if kind == "boolean" and types[name] != "boolean":
            text = c.cast("string")
            bad.append(F.count_if(c.isNotNull() & ~text.isin("0", "1", "true", "false")))
    row = df.agg(_total(nulls).alias("null_required"), _total(bad).alias("bad_values"))
    return row.select(F.lit(contract.name).alias("dataset"),
                      F.lit(columns_match).alias("columns_match"), "null_required",
                      "bad_values",
                      (F.lit(columns_match) & (F.col("null_required") == 0)
                       & (F.col("bad_values") == 0)).alias("ok"))


def _total(counts: list[Column]) -> Column:
    if not counts:
        return F.lit(0).cast("long")
    return sum(counts[1:], counts[0]).cast("long")


def _double_text(c: Column) -> Column:
    """Decimal text of a double that reads back as the same double (no exponent)."""
    plain = (F.abs(c) < 1e7) & ((F.abs(c) >= 1e-3) | (c == 0))

    def digits(kind: str) -> Column:
        return F.regexp_replace(F.regexp_replace(c.try_cast(kind).cast("string"), "0+$", ""), r"\.$", ".0")

    return (F.when(plain, c.cast("string")).when(F.abs(c) < 1e-3, digits("decimal(38,30)"))
            .otherwise(digits("decimal(38,12)")))


def format_cell(c: Column, ctype: T.DataType) -> Column:
    """Text of one cell: '' for NULL, digits for integers, true/false, ISO dates and times."""
    kind = ctype.typeName()
    if kind in ("long", "integer"):
        text = c.cast("long").cast("string")
    elif kind in ("double", "float", "decimal"):
        text = _double_text(c.cast("double"))
    elif kind == "boolean":
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    elif kind == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    elif kind in ("timestamp", "timestamp_ntz"):
        text = iso_utc_text(c.cast("timestamp_ntz"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def contract_format(df: DataFrame, contract: S.Contract) -> DataFrame:
    """Every contract column rendered to its CSV text, in contract order."""
    return df.select(*[format_cell(F.col(n), t).alias(n) for n, t in contract.columns])


def sort_columns(contract: S.Contract) -> list[Column]:
    return [F.col(n).asc() if asc else F.col(n).desc() for n, asc in contract.sort]


# -- CSV export and read-back -------------------------------------------------------------------

def export_csv(df: DataFrame, contract: S.Contract, folder: str) -> int:
    """Write ``df`` as the file ``folder/<dataset>.csv`` in contract order and sort; return its rows.

    The dataset is always one whole file, written by one task that sorts on disk if it has to.
    Row and byte caps are for the audit: a dataset over its cap is reported there, not cut here.
    """
    cells = [format_cell(F.col(n), t).alias(n) for n, t in contract.columns]
    ordered = df.repartition(1).sortWithinPartitions(*sort_columns(contract)).select(*cells)
    fsys.write_single_file(ordered, folder, contract.file_name, "csv", CSV_WRITE_OPTIONS)
    return df.count()


def read_published(spark: SparkSession, folder: str, contract: S.Contract) -> DataFrame:
    """Typed read-back of a published dataset, as the dashboard loads it.

    Cells are read as text (failing on malformed rows), then cast strictly to the contract
    types; a value of another type or an empty required cell fails.  An empty optional cell (such
    as a description) reads as NULL.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in contract.column_names])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(text_schema).csv(
        f"{folder.rstrip('/')}/{contract.file_name}")
    cols = []
    for name, ctype in contract.columns:
        c = F.coalesce(F.col(name), F.lit(""))
        kind = ctype.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            v = parse_utc_timestamp(c)
        elif kind == "string":
            v = c
        else:
            v = c.cast(ctype)
        v = v.cast(ctype)
        wrong = F.raise_error(F.concat(F.lit(f"{contract.file_name}: {name} cannot be "), c)).cast(ctype)
        if name in contract.optional:
            v = F.when(c == "", F.lit(None).cast(ctype)).when(v.isNull(), wrong).otherwise(v)
        else:
            v = F.when((c == "") | v.isNull(), wrong).otherwise(v)
        cols.append(v.alias(name))
    return raw.select(*cols)


# -- release audits -----------------------------------------------------------------------------

def content_type(path: Column) -> Column:
    return (F.when(path.endswith(".csv"), F.lit("text/csv"))
            .when(path.endswith(".json"), F.lit("application/json"))
            .otherwise(F.lit("application/octet-stream")))


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a release except the manifest: name, SHA-256, size, type, CSV row count.

    Hashes and sizes are computed on the executors from the file bytes; CSV data rows are
    counted by parsing each file (header excluded).
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.col("path").alias("abs_path"), F.sha2("content", 256).alias("sha256"),
                     F.col("length").alias("size_bytes")))
    rel = F.regexp_replace(F.col("abs_path"), r"^.*?" + re.escape(root.split("://")[-1]) + "/", "")
    files = files.withColumn("path", rel).where(F.col("path") != S.MANIFEST_FILE)
    # Records are counted, not typed: files of different widths share a one-column schema.
    csv_rows = (spark.read.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.csv").schema("c0 string").csv(root)
                .select(F.col("_metadata.file_path").alias("abs_path"))
                .groupBy("abs_path").agg(F.count(F.lit(1)).alias("row_count")))
    out = files.join(csv_rows, "abs_path", "left")
    ctype = content_type(F.col("path"))
    return (out.select("path", "sha256", F.col("size_bytes").cast("long"), ctype.alias("content_type"),
                       F.when(ctype == "text/csv", F.coalesce(F.col("row_count"), F.lit(0)))
                       .cast("long").alias("row_count"))
            .orderBy("path"))


def _caps(spark: SparkSession) -> DataFrame:
    rows = [(c.file_name, c.max_rows, c.max_bytes) for c in S.CONTRACTS.values()]
    rows.append((S.BUILD_META_FILE, None, S.BUILD_META_MAX_BYTES))
    return spark.createDataFrame(rows, "path string, max_rows bigint, max_bytes bigint")


def budget_check(release_files: DataFrame, total_cap: int = S.RELEASE_MAX_BYTES) -> DataFrame:
    """Files over their row or byte cap, and builds over the total size cap."""
    spark = release_files.sparkSession
    files = release_files.distinct()
    capped = files.join(F.broadcast(_caps(spark)), "path", "inner")
    over_rows = capped.where(F.col("row_count") > F.col("max_rows")).select(
        "build_id", "path", F.lit("rows").alias("violation"), F.col("row_count").alias("value"),
        F.col("max_rows").alias("cap"))
    over_bytes = capped.where(F.col("size_bytes") > F.col("max_bytes")).select(
        "build_id", "path", F.lit("bytes").alias("violation"), F.col("size_bytes").alias("value"),
        F.col("max_bytes").alias("cap"))
    totals = (files.groupBy("build_id").agg(F.sum("size_bytes").alias("value"))
              .where(F.col("value") > total_cap)
              .select("build_id", F.lit("*").alias("path"), F.lit("total").alias("violation"),
                      "value", F.lit(total_cap).cast("long").alias("cap")))
    return (over_rows.unionByName(over_bytes).unionByName(totals)
            .select("build_id", "path", "violation", F.col("value").cast("long"),
                    F.col("cap").cast("long")))


def release_completeness(releases: DataFrame, release_files: DataFrame,
                         expected: list[str] = S.EXPECTED_RELEASE_FILES) -> DataFrame:
    """Per build: expected files missing, unexpected files present, and completeness."""
    exp = F.array(*[F.lit(x) for x in sorted(expected)])
    listed = (release_files.select("build_id", "path").distinct().groupBy("build_id")
              .agg(F.collect_set("path").alias("_paths")))
    builds = releases.select("build_id").distinct()
    out = builds.join(listed, "build_id", "left").withColumn(
        "_paths", F.coalesce(F.col("_paths"), F.array().cast("array<string>")))
    return out.select(
        "build_id", F.array_sort(F.array_except(exp, F.col("_paths"))).alias("missing"),
        F.array_sort(F.array_except(F.col("_paths"), exp)).alias("unexpected")).withColumn(
        "complete", (F.size("missing") == 0) & (F.size("unexpected") == 0))


def build_sequence(releases: DataFrame) -> DataFrame:
    """Distinct builds with the build just before each (by generated time, then id).

    The release record table holds one row per build and stays small; the ordering window
    runs over it alone.
    """
    b = releases.select("build_id", "generated_at").distinct()
    w = Window.orderBy("generated_at", "build_id")
    return b.withColumn("previous_build_id", F.lag("build_id").over(w))


def sharp_growth(new: Column, old: Column, margin: int) -> Column:
    """More than twice a positive earlier value and more than ``margin`` above it; false for null."""
    return F.coalesce((old > 0) & (new > 2 * old) & (new - old > margin), F.lit(False))


def growth_check(releases: DataFrame, release_files: DataFrame, size_margin: int = SIZE_MARGIN,
                 row_margin: int = ROW_MARGIN) -> DataFrame:
    """Per build and CSV present in it and its previous build: sharp growth flags."""
    seq = build_sequence(releases).where(F.col("previous_build_id").isNotNull())
    csv = release_files.where(F.col("content_type") == "text/csv").select(
        "build_id", "path", "size_bytes", "row_count").distinct()
    new = csv.alias("n")
    old = csv.select(F.col("build_id").alias("previous_build_id"), "path",
                     F.col("size_bytes").alias("old_size"), F.col("row_count").alias("old_rows"))
    j = seq.join(new, "build_id").join(old, ["previous_build_id", "path"])
    return (j.select("build_id", "previous_build_id", "path",
                     sharp_growth(F.col("size_bytes"), F.col("old_size"), size_margin).alias("size_fail"),
                     sharp_growth(F.col("row_count"), F.col("old_rows"), row_margin).alias("rows_fail"))
            .withColumn("fails", F.col("size_fail") | F.col("rows_fail")))


def unknown_metadata_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a release's metadata files that aren't allowed there: ``path, unknown_keys``."""
    root = folder.rstrip("/")
    text = spark.read.text([f"{root}/{S.BUILD_META_FILE}", f"{root}/{S.MANIFEST_FILE}"], wholetext=True)

    def others(keys: Column, allowed: list[str]) -> Column:
        return F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*map(F.lit, allowed)))

    keys = F.json_object_keys("value")
    entries = F.from_json(F.get_json_object("value", "$.files"), "array<map<string,string>>")
    of_manifest = F.array_union(others(keys, MANIFEST_KEYS),
                                others(F.flatten(F.transform(entries, F.map_keys)), MANIFEST_FILE_KEYS))
    path = F.col("_metadata.file_name")
    return text.select(path.alias("path"), F.array_sort(F.when(path == S.MANIFEST_FILE, of_manifest).otherwise(
        others(keys, BUILD_META_KEYS))).alias("unknown_keys"))


def audit_files(spark: SparkSession, folder: str, manifest: DataFrame, previous_files: DataFrame,
                refuse_empty: bool = False) -> DataFrame:
    """Each file of a written release with what would make it be refused.

    Rows and bytes are refused above their caps and after sharp growth (datasets only) against
    ``previous_files``, those of the release before; with ``refuse_empty``, datasets without rows are too.
    """
    size = fsys.size_of(spark, f"{folder.rstrip('/')}/{S.MANIFEST_FILE}")
    itself = spark.createDataFrame([(S.MANIFEST_FILE, size, "application/json", None)],
                                   "path string, size_bytes long, content_type string, row_count long")
    files = manifest.select(*itself.columns).unionByName(itself)
    old = previous_files.select("path", F.col("size_bytes").alias("old_size"), F.col("row_count").alias("old_rows")).distinct()
    rows, size = F.col("row_count"), F.col("size_bytes")
    is_csv = F.col("content_type") == "text/csv"
    over_rows = F.coalesce(rows > F.col("max_rows"), F.lit(False)) | sharp_growth(rows, F.col("old_rows"), ROW_MARGIN)
    if refuse_empty:
        over_rows = over_rows | (rows == 0)
    over_size = F.coalesce(size > F.col("max_bytes"), F.lit(False)) | sharp_growth(size, F.col("old_size"), SIZE_MARGIN) & is_csv
    caps = _caps(spark).unionByName(spark.createDataFrame(
        [(S.MANIFEST_FILE, None, S.MANIFEST_MAX_BYTES)], "path string, max_rows long, max_bytes long"))
    return (files.join(caps, "path", "left").join(old, "path", "left")
            .join(unknown_metadata_keys(spark, folder), "path", "left")
            .select("path", "content_type", "row_count", (is_csv & over_rows).alias("rows_refused"), "size_bytes",
                    over_size.alias("size_refused"),
                    F.coalesce("unknown_keys", F.array().cast("array<string>")).alias("unknown_keys"))
            .orderBy("path"))


def noop_check(releases: DataFrame, release_files: DataFrame) -> DataFrame:
    """Per build: its CSV file set equals the previous build's (path, hash, size, rows)."""
    seq = build_sequence(releases)
    sig = ["path", "sha256", "size_bytes", "row_count"]
    csv = release_files.where(F.col("content_type") == "text/csv").select("build_id", *sig).distinct()
    counts = csv.groupBy("build_id").agg(F.count(F.lit(1)).alias("n"))
    prev = csv.select(F.col("build_id").alias("previous_build_id"), *sig)
    pairs = seq.where(F.col("previous_build_id").isNotNull()).select("build_id", "previous_build_id")
    cond = [F.col("c.build_id") == F.col("p.build_id")] + [
        F.col(f"c.{c}").eqNullSafe(F.col(f"x.{c}")) for c in sig] + [
        F.col("x.previous_build_id") == F.col("p.previous_build_id")]
    matches = (pairs.alias("p").join(csv.alias("c"), F.col("c.build_id") == F.col("p.build_id"))
               .join(prev.alias("x"), cond)
               .groupBy(F.col("p.build_id").alias("build_id")).agg(F.count(F.lit(1)).alias("m")))
    out = (seq.join(counts, "build_id", "left")
           .join(counts.select(F.col("build_id").alias("previous_build_id"), F.col("n").alias("pn")),
                 "previous_build_id", "left")
           .join(matches, "build_id", "left"))
    n, pn, m = (F.coalesce(F.col(c), F.lit(0)) for c in ("n", "pn", "m"))
    is_noop = F.col("previous_build_id").isNotNull() & (n == pn) & (m == n)
    return out.select("build_id", is_noop.alias("is_noop"))


def read_build_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Typed read of a release's ``build_meta.json`` (one row)."""
    text = spark.read.text(f"{folder.rstrip('/')}/{S.BUILD_META_FILE}", wholetext=True)
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in (
        "generated_at", "snapshot_date", "source_run_date") else f for f in S.RELEASE_SCHEMA.fields])
    rec = text.select(F.from_json("value", schema).alias("r")).select("r.*")
    return rec.select(
        "build_id", parse_utc_timestamp(F.col("generated_at")).alias("generated_at"),
        F.to_date("snapshot_date").alias("snapshot_date"),
        F.to_date("source_run_date").alias("source_run_date"), "dbt_test_passed",
        "datasets_dir", "dataset_version", "exporter_version")


def site_freshness(releases: DataFrame, now: dt.datetime, fresh_hours: int = FRESH_HOURS) -> DataFrame:
    """Hours since generation (hour boundaries crossed), days since snapshot, freshness."""
    now_ts = lit_timestamp(now)
    hours = F.timestamp_diff("HOUR", F.date_trunc("hour", F.col("generated_at")),
                             F.date_trunc("hour", now_ts))
    days = F.datediff(F.to_date(now_ts), F.col("snapshot_date"))
    fresh = F.coalesce(F.col("dbt_test_passed") & (hours <= fresh_hours), F.lit(False))
    return releases.distinct().select(
        "build_id", "snapshot_date", "source_run_date", "generated_at", "dbt_test_passed",
        "dataset_version", hours.cast("long").alias("hours_since_generated"),
        days.cast("long").alias("days_since_snapshot"), fresh.alias("is_fresh"), "datasets_dir")


def current_build(releases: DataFrame) -> DataFrame:
    """The newest build record (ties by greater build id)."""
    return (releases.distinct().orderBy(F.col("generated_at").desc(), F.col("build_id").desc())
            .limit(1).select("build_id", "generated_at", "snapshot_date", "source_run_date",
                             "dbt_test_passed", "datasets_dir", "dataset_version"))


def public_safety_scan(spark: SparkSession, folder: str, datasets: list[S.Contract],
                       allowed: list[str] = PUBLIC_COLUMNS,
                       patterns: list[str] = FORBIDDEN_PATTERNS) -> DataFrame:
    """Findings in published CSVs: columns outside the allow-list, forbidden substrings.

    For each pattern, hits = cells plus header names containing it, ignoring case.  One
    aggregation pass per dataset counts every (pattern, column) pair.
    """
    frames = []
    for contract in datasets:
        path = f"{folder.rstrip('/')}/{contract.file_name}"
        raw = spark.read.options(**CSV_READ_OPTIONS).option("header", "false").csv(path)
        # The header line only (one row): the published column names.
        header = raw.limit(1).collect()[0]
        names = [header[i] for i in range(len(raw.columns))]
        data = spark.read.options(**CSV_READ_OPTIONS).csv(path)
        col_findings = [(contract.name, "column", n, 1) for n in names if n not in allowed]
        aggs = []
        for p in patterns:
            cells = [F.count_if(F.lower(F.col(f"`{c}`")).contains(p.lower())) for c in data.columns]
            aggs.append((sum(cells[1:], cells[0]) if cells else F.lit(0)).cast("long").alias(p))
        counts = data.agg(*aggs)
        header_hits = {p: sum(1 for n in names if p.lower() in (n or "").lower()) for p in patterns}
        entries = F.array(*[F.struct(F.lit(p).alias("detail"),
                                     (F.col(f"`{p}`") + F.lit(header_hits[p])).alias("hits"))
                            for p in patterns])
        pat = (counts.select(F.inline(entries)).where(F.col("hits") > 0)
               .select(F.lit(contract.name).alias("dataset"), F.lit("pattern").alias("kind"),
                       "detail", F.col("hits").cast("long")))
        cols = spark.createDataFrame(col_findings, "dataset string, kind string, detail string, hits bigint")
        frames.append(cols.unionByName(pat))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
