"""Catalog validation, the monthly fetch plan and landing of fetched payloads.

The fetch itself (HTTP) happens outside Spark; its outcomes arrive as a table of attempts.  The
jobs here validate catalog URLs in bulk, plan which repositories the month still needs, turn
successful payloads into snapshot files and count the outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID, INVALID, MALFORMED = "valid", "invalid", "malformed"
GITHUB_HOSTS = ["github.com", "www.github.com"]
# Text that marks two URLs run together inside a repository segment.
RUN_TOGETHER_MARKERS = ["http://", "https://", "github.com"]

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def _authority(url: Column) -> Column:
    """The authority after ``scheme://`` (host with port or user info); NULL without scheme."""
    return F.when(url.rlike(_SCHEME), F.regexp_extract(url, _SCHEME + r"([^/?#]*)", 1))


def _path_segments(url: Column) -> Column:
    """Non-empty '/'-separated parts of the path; query and fragment ignored."""
    path = F.regexp_extract(url, _SCHEME + r"[^/?#]*([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda s: s != "")


def with_repository(urls: DataFrame) -> DataFrame:
    """Add ``owner``, ``repo`` and ``status`` to rows with a stripped ``url``: valid, invalid or malformed."""
    url = F.col("url")
    segs = F.col("_segs")
    invalid = (~F.coalesce(_authority(url).isin(GITHUB_HOSTS), F.lit(False))
               | (F.size(segs) < 2) | url.rlike(r"\s"))
    second = F.element_at(segs, 2)
    run_together = F.lit(False)
    for marker in RUN_TOGETHER_MARKERS:
        run_together = run_together | F.coalesce(second.contains(marker), F.lit(False))
    malformed = (F.size(segs) > 2) | run_together
    status = F.when(invalid, INVALID).when(malformed, MALFORMED).otherwise(VALID)
    return (urls.withColumn("_segs", _path_segments(url))
            .withColumn("status", status)
            .withColumns({"owner": F.when(F.col("status") == VALID, F.element_at(segs, 1)),
                          "repo": F.when(F.col("status") == VALID, second)}).drop("_segs"))


def parse_repo_urls(scanned: DataFrame) -> DataFrame:
    """Classify stripped catalog URLs as valid, invalid or malformed; split valid ones."""
    return with_repository(scanned).select("line_no", "url", "owner", "repo", "status")


def clean_catalog(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Say which catalog entries to keep: ``line_no, url, verdict, clean_url``.

    An entry is ``invalid`` if its URL names no repository, ``gone`` if the latest request for its repository found
    none, and a ``repeat`` if an earlier line names the same repository, however it's spelled.  The URLs of the
    others (``keep``) are written in one form, which is that of search hits.
    """
    pair = ["owner", "repo"]
    latest = F.max_by(F.struct("http_status"), F.struct("requested_at", "attempt_id"))["http_status"]
    gone = outcomes.groupBy(*pair).agg(latest.alias("_status")).where(F.col("_status") == 404).select(*pair, F.lit(True).alias("_gone"))
    first = parsed.where(F.col("status") == VALID).groupBy(*pair).agg(F.min("line_no").alias("_first"))
    rows = parsed.join(first.join(gone, pair, "left"), pair, "left")
    verdict = (F.when(F.col("status") != VALID, "invalid").when(F.col("_gone"), "gone")
               .when(F.col("line_no") > F.col("_first"), "repeat").otherwise("keep"))
    url = F.concat(F.lit(f"https://{GITHUB_HOSTS[0]}/"), F.col("owner"), F.lit("/"), F.col("repo"))
    return (rows.withColumn("verdict", verdict)
            .select("line_no", "url", "verdict", F.when(F.col("verdict") == "keep", url).alias("clean_url")))


def landing_prefix(run_month: dt.date) -> str:
    return f"extract_date={run_month.isoformat()}/"


def landed_pairs(files: DataFrame, run_month: dt.date) -> DataFrame:
    """Distinct ``(owner, repo)`` with a file already landed under the run month.

    The ``startsWith`` filter on the path reaches the Parquet scan as a pushed filter.
    """
    prefix = landing_prefix(run_month)
    pattern = "^" + prefix.replace(".", r"\.") + r"owner=([^/]*)/repo=([^/]*)/"
    return (files.where(F.col("path").startswith(prefix))
            .select(F.regexp_extract("path", pattern, 1).alias("owner"),
                    F.regexp_extract("path", pattern, 2).alias("repo"))
            .where(F.col("owner") != "").distinct())


def fetch_plan(parsed: DataFrame | None, files: DataFrame, run_month: dt.date, force: bool = False,
               only: str | None = None) -> DataFrame:
    """One row per distinct requested ``(owner, repo)``: action 'fetch' or 'skip'.

    ``only='owner/repo'`` replaces the catalog (split at the first '/', not validated);
    ``force`` fetches everything.
    """
    spark = files.sparkSession
    if only is not None:
        owner, _, repo = only.strip().partition("/")
        pairs = spark.createDataFrame([(owner, repo)], "owner string, repo string")
    else:
        pairs = parsed.where(F.col("status") == VALID).select("owner", "repo").distinct()
    if force:
        return pairs.withColumn("action", F.lit("fetch"))
    landed = landed_pairs(files, run_month).withColumn("_landed", F.lit(True))
    return (pairs.join(landed, ["owner", "repo"], "left")
            .select("owner", "repo",
                    F.when(F.col("_landed"), F.lit("skip")).otherwise(F.lit("fetch")).alias("action")))


def lost_snapshots(parsed: DataFrame, run_month: dt.date) -> DataFrame:
    """Repository months for which files have landed and none is usable, from ``staging.parse_envelopes``.

    ``reason`` is that of the file with the greatest path.  ``refetch``: the month is still the run month, so a forced
    fetch can mend it; the plan skips it otherwise, because something has landed.
    """
    names = ["extract_date", "owner", "repo"]
    pattern = "^extract_date=([^/]*)/owner=([^/]*)/repo=([^/]*)/[^/]*$"
    return (parsed.where(F.col("path").rlike(pattern))
            .groupBy(*[F.regexp_extract("path", pattern, i).alias(n) for i, n in enumerate(names, 1)])
            .agg(F.count_distinct("path").alias("file_count"), F.max_by("reject_reason", "path").alias("reason"),
                 F.bool_or(F.col("reject_reason").isNull()).alias("_usable"))
            .where(~F.col("_usable"))
            .select(*names, "file_count", "reason", (F.col("extract_date") == run_month.isoformat()).alias("refetch")))


def saved_attempts(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each planned 'fetch' pair with a 200 outcome: the successful attempt with the
    smallest id (``attempt_id``, ``requested_at``, ``payload``)."""
    ok = (outcomes.where(F.col("http_status") == 200)
          .groupBy("owner", "repo")
          .agg(F.min_by(F.struct("attempt_id", "requested_at", "payload"), F.col("attempt_id")).alias("a"))
          .select("owner", "repo", "a.*"))
    return plan.where(F.col("action") == "fetch").join(ok, ["owner", "repo"], "inner")


def ingest_report(parsed: DataFrame, plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: total valid catalog rows, saved pairs, skipped (total - saved) and failed rows."""
    saved = saved_attempts(plan, outcomes).select("owner", "repo").withColumn("_saved", F.lit(True))
    valid = parsed.where(F.col("status") == VALID).select("owner", "repo")
    rows = (valid.join(plan, ["owner", "repo"], "left").join(saved, ["owner", "repo"], "left"))
    fetched = F.col("action") == "fetch"
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(fetched & F.col("_saved").isNull()).alias("failed"))
    n_saved = saved.agg(F.count(F.lit(1))).scalar()
    return (agg.select("*", n_saved.alias("saved"))
            .select(F.col("total").cast("long"), F.col("saved").cast("long"),
                    (F.col("total") - F.col("saved")).cast("long").alias("skipped"),
                    F.col("failed").cast("long")))


def land_payloads(saved: DataFrame, run_month: dt.date) -> DataFrame:
    """Wrap each saved payload in the snapshot envelope and name its landing file.

    The payload text is embedded unchanged after ``"data": `` (never re-serialized), so
    partial payloads land as received.
    """
    run = run_month.isoformat()
    fetched = F.date_trunc("second", F.col("requested_at")).cast("timestamp_ntz")
    stamp = F.date_format(fetched, "yyyyMMdd'T'HHmmss'Z'")
    iso = F.date_format(fetched, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    full = F.concat_ws("/", "owner", "repo")
    meta = F.to_json(F.struct(F.lit("repository").alias("entity"), F.col("owner"), F.col("repo"),
                              full.alias("full_name"), F.lit(run).alias("run_date"),
                              iso.alias("fetched_at")))
    path = F.concat(F.lit(f"extract_date={run}/owner="), F.col("owner"), F.lit("/repo="),
                    F.col("repo"), F.lit("/"), F.col("owner"), F.lit("__"), F.col("repo"),
                    F.lit("__"), stamp, F.lit(".json"))
    body = F.concat(F.lit('{"_meta": '), meta, F.lit(', "data": '), F.col("payload"), F.lit("}"))
    return saved.select(F.lit(run).alias("extract_date"), "owner", "repo", full.alias("full_name"),
                        fetched.alias("fetched_at"), path.alias("path"), body.alias("body"))
