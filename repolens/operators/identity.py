"""Repositories under changing names and with changing attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.columns import language_bucket
from repolens.operators.history import newest_first, newest_per_key

ATTRIBUTES = ["primary_language", "license_key", "is_archived", "visibility", "default_branch"]


def merge_names(staged: DataFrame) -> DataFrame:
    """One history of repositories whose files landed under several names: a repository is an API id.

    ``staged`` holds staged rows with an id, and ``former`` tells those landed under former names.  Of each month the
    newest row stays.  Every month gets the name of the repository's newest row (``repo_full_name``), and ``is_current``
    marks that row.
    """
    order = [*newest_first(), F.col("former").asc()]
    months = newest_per_key(staged, ["id", "meta_snapshot_month"], order)
    name = F.when(F.col("full_name") == "", F.col("meta_full_name")).otherwise(F.col("full_name"))
    # At most one row a month by now.
    newest = Window.partitionBy("id").orderBy(F.col("meta_snapshot_month").desc())
    return months.select("*", F.first(name).over(newest).alias("repo_full_name"),
                         (F.row_number().over(newest) == 1).alias("is_current"))


def renamed_history(merged: DataFrame) -> DataFrame:
    """The monthly counts of merged repositories, with the name that each row was fetched under."""
    return merged.select(F.col("meta_snapshot_month").alias("snapshot_month"), F.col("id").alias("repo_id"), "repo_full_name",
                         F.col("meta_full_name").alias("fetched_name"), "stargazers_count", "forks_count", "watchers_count",
                         "open_issues_count")


def attribute_periods(history: DataFrame) -> DataFrame:
    """From when to when each repository had the same language, licence, archive flag, visibility and branch.

    Months without a snapshot don't end a period, and values that return start a new one.  ``valid_to`` is the first
    month of the next period, null for the last.
    """
    rows = newest_per_key(history, ["meta_full_name", "meta_snapshot_month"], newest_first()).select(
        F.col("meta_full_name").alias("repo_full_name"), "meta_snapshot_month",
        F.struct(language_bucket(F.col("language")).alias("primary_language"), "license_key", F.col("archived").alias("is_archived"),
                 "visibility", "default_branch").alias("now"))
    by_month = Window.partitionBy("repo_full_name").orderBy("meta_snapshot_month")
    starts = F.when(F.col("now").eqNullSafe(F.lag("now").over(by_month)), 0).otherwise(1)
    periods = (rows.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(by_month))
               .groupBy("repo_full_name", "_period", "now")
               .agg(F.min("meta_snapshot_month").alias("valid_from"), F.count(F.lit(1)).alias("snapshot_count")))
    later = Window.partitionBy("repo_full_name").orderBy("valid_from")
    return periods.select("repo_full_name", "valid_from", F.lead("valid_from").over(later).alias("valid_to"),
                          *[F.col(f"now.{c}").alias(c) for c in ATTRIBUTES], "snapshot_count")
