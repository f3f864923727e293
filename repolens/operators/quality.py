"""Declared data checks and their evaluation.

Checks are declared as data per model: required (not-null) columns, unique keys, accepted
values, row expressions and cross-column invariants.  All row-level checks of one model run
in a single aggregation pass (``count_if`` per check), unpivoted into one row per check; each
unique-key check is one grouped count.  A check passes when its violation count is 0; NULL
passes accepted-value and expression checks.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required columns per model.
NOT_NULL: dict[str, list[str]] = {
    "history": ["meta_snapshot_month", "meta_entity", "meta_owner", "meta_repo", "meta_full_name",
                "meta_fetched_at", "id", "visibility"],
    "current_state": ["meta_full_name", "meta_owner", "meta_repo", "meta_fetched_at",
                      "meta_snapshot_month", "id", "visibility"],
    "repo_latest": ["meta_full_name", "meta_fetched_at", "id"],
    "repo_health": ["meta_full_name", "repo_maturity_score", "freshness_bucket"],
    "language_summary": ["language", "repo_count", "total_stars", "snapshot_at"],
    "topic_summary": ["topic", "repo_count", "total_stars", "snapshot_at"],
    "popularity_ranking": ["popularity_rank", "meta_full_name", "meta_fetched_at",
                           "repo_popularity_score"],
    "owner_summary": ["owner_group", "repo_count", "total_stars", "snapshot_at"],
    "site_kpis": ["snapshot_date", "generated_at", "repo_count", "owner_count", "language_count",
                  "topic_count", "total_stars", "total_forks", "active_repo_count",
                  "archived_repo_count"],
    "repo_top": ["snapshot_date", "generated_at", "popularity_rank", "repo_full_name",
                 "owner_login", "repo_name", "repo_url", "primary_language", "stargazers_count",
                 "forks_count", "watchers_count", "repo_popularity_score", "is_archived", "is_fork"],
    "repo_trend_monthly": ["snapshot_month", "repo_full_name", "owner_login", "repo_name",
                           "primary_language", "stargazers_count", "forks_count",
                           "watchers_count", "open_issues_count", "repo_popularity_score"],
    "publish_owner_summary": ["snapshot_date", "owner_group", "repo_count", "total_stars",
                              "avg_stars", "total_forks", "total_watchers", "total_open_issues",
                              "archived_repo_count", "active_repo_count", "language_count"],
    "publish_language_summary": ["snapshot_date", "language", "repo_count", "total_stars",
                                 "avg_stars", "median_stars", "total_forks", "avg_forks",
                                 "total_watchers", "total_open_issues", "archived_repo_count",
                                 "stale_repo_count"],
    "publish_topic_summary": ["snapshot_date", "topic", "repo_count", "repo_uniq_count",
                              "total_stars", "avg_stars", "median_stars", "total_forks",
                              "total_watchers", "archived_repo_count"],
}

# Unique keys per model (single-column keys ignore NULLs).
UNIQUE: list[tuple[str, list[str]]] = [
    ("current_state", ["meta_full_name"]), ("repo_latest", ["meta_full_name"]),
    ("repo_health", ["meta_full_name"]), ("popularity_ranking", ["meta_full_name"]),
    ("language_summary", ["language"]), ("topic_summary", ["topic"]),
    ("owner_summary", ["owner_group"]), ("site_kpis", ["snapshot_date"]),
    ("repo_top", ["snapshot_date", "repo_full_name"]),
    ("repo_top", ["snapshot_date", "popularity_rank"]),
    ("repo_trend_monthly", ["snapshot_month", "repo_full_name"]),
    ("publish_owner_summary", ["snapshot_date", "owner_group"]),
    ("publish_language_summary", ["snapshot_date", "language"]),
    ("publish_topic_summary", ["snapshot_date", "topic"]),
]

VISIBILITY = ["public", "private", "internal"]
BOOLEAN = ["false", "true"]
FRESHNESS = ["active", "warm", "stale", "cold", "unknown"]
# Accepted values per (model, column).
ACCEPTED: list[tuple[str, str, list[str]]] = [
    ("history", "meta_entity", ["repository"]), ("history", "visibility", VISIBILITY),
    ("history", "private", BOOLEAN), ("history", "fork", BOOLEAN),
    ("current_state", "visibility", VISIBILITY), ("current_state", "private", BOOLEAN),
    ("current_state", "fork", BOOLEAN), ("repo_latest", "visibility", VISIBILITY),
    ("repo_health", "freshness_bucket", FRESHNESS), ("repo_top", "is_archived", BOOLEAN),
    ("repo_top", "is_fork", BOOLEAN),
]

# Row expressions per model: (column, rule).  Rules: 'non_negative', 'not_future' (on or
# before the run date), 'month_start', 'rank' (at least 1), 'null_or_non_negative'.
_NN = "non_negative"
EXPRESSIONS: dict[str, list[tuple[str, str]]] = {
    "site_kpis": [("snapshot_date", "not_future")] + [(c, _NN) for c in [
        "repo_count", "owner_count", "language_count", "topic_count", "total_stars",
        "total_forks", "active_repo_count", "archived_repo_count"]],
    "repo_top": [("snapshot_date", "not_future"), ("popularity_rank", "rank"),
                 ("stargazers_count", _NN), ("forks_count", _NN), ("watchers_count", _NN),
                 ("days_since_push", "null_or_non_negative"), ("repo_popularity_score", _NN)],
    "repo_trend_monthly": [("snapshot_month", "not_future"), ("snapshot_month", "month_start")]
    + [(c, _NN) for c in ["stargazers_count", "forks_count", "watchers_count",
                          "open_issues_count", "repo_popularity_score"]],
    "publish_owner_summary": [("snapshot_date", "not_future")] + [(c, _NN) for c in [
        "repo_count", "total_stars", "avg_stars", "total_forks", "total_watchers",
        "total_open_issues", "archived_repo_count", "active_repo_count", "language_count"]],
    "publish_language_summary": [("snapshot_date", "not_future")] + [(c, _NN) for c in [
        "repo_count", "total_stars", "avg_stars", "median_stars", "total_forks", "avg_forks",
        "total_watchers", "total_open_issues", "archived_repo_count", "stale_repo_count"]],
    "publish_topic_summary": [("snapshot_date", "not_future")] + [(c, _NN) for c in [
        "repo_count", "repo_uniq_count", "total_stars", "avg_stars", "median_stars",
        "total_forks", "total_watchers", "archived_repo_count"]],
}


def _expression_fails(column: str, rule: str, as_of: dt.date) -> tuple[str, Column]:
    """Text of the rule and the predicate of a *failing* row (NULL passes)."""
    c = F.col(column)
    if rule == "non_negative":
        return f"{column} >= 0", c < 0
    if rule == "null_or_non_negative":
        return f"{column} is null or {column} >= 0", c.isNotNull() & (c < 0)
    if rule == "rank":
        return f"{column} >= 1", c < 1
    if rule == "not_future":
        return f"{column} <= {as_of.isoformat()}", c > F.lit(as_of).cast("date")
    if rule == "month_start":
        return f"{column} is the first of its month", c != F.trunc(c, "month")
    raise ValueError(rule)


def _row_checks(model: str, as_of: dt.date) -> list[tuple[str, str, str, Column]]:
    """(check_type, column, description, failing-row predicate) of one model."""
    out = []
    for col in NOT_NULL.get(model, []):
        out.append(("not_null", col, f"{col} is not null", F.col(col).isNull()))
    for m, col, values in ACCEPTED:
        if m == model:
            v = F.col(col).cast("string")
            out.append(("accepted_values", col, f"{col} in ({', '.join(values)})",
                        v.isNotNull() & ~v.isin(values)))
    for col, rule in EXPRESSIONS.get(model, []):
        text, fails = _expression_fails(col, rule, as_of)
        out.append(("expression", col, text, F.coalesce(fails, F.lit(False))))
    return out


def row_check_counts(model: str, df: DataFrame, as_of: dt.date,
                     types: tuple = ("not_null", "accepted_values", "expression")) -> DataFrame:
    """One pass over ``df``: violations of every row-level check of ``model``.

    Columns: model, check_type, column_name, check, violations.
    """
    checks = [c for c in _row_checks(model, as_of) if c[0] in types]
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "model string, check_type string, column_name string, `check` string, violations bigint")
    counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, _, pred) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(t).alias("check_type"), F.lit(col).alias("column_name"),
                                 F.lit(text).alias("check"),
                                 F.col(f"c{i}").cast("long").alias("violations"))
                        for i, (t, col, text, _) in enumerate(checks)])
    return counts.select(F.lit(model).alias("model"), F.inline(entries))


def unique_violations(model: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values that occur more than once (one row: model, key_columns, violations)."""
    rows = df
    if len(keys) == 1:
        rows = rows.where(F.col(keys[0]).isNotNull())
    dup = rows.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(model).alias("model"), F.lit(",".join(keys)).alias("key_columns"),
        F.col("violations").cast("long"))


def mart_invariants(owner_summary: DataFrame, language_summary: DataFrame,
                    repo_health: DataFrame, ranking: DataFrame) -> DataFrame:
    """Counts of rows breaking the four cross-column mart assertions."""
    parts = [
        owner_summary.agg(F.count_if(F.col("active_repo_count") > F.col("repo_count")).alias("v"))
        .select(F.lit("owner_active_le_total").alias("assertion"), "v"),
        language_summary.agg(F.count_if(F.col("archived_repo_count") > F.col("repo_count")).alias("v"))
        .select(F.lit("language_archived_le_total").alias("assertion"), "v"),
        repo_health.agg(F.count_if(F.col("repo_maturity_score") < 0).alias("v"))
        .select(F.lit("health_maturity_ge_0").alias("assertion"), "v"),
        ranking.agg(F.count_if(F.col("popularity_rank").isNull() | (F.col("popularity_rank") < 1)).alias("v"))
        .select(F.lit("ranking_rank_ge_1").alias("assertion"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("assertion", F.col("v").cast("long").alias("violations"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
