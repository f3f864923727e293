"""Marts over the current state and the history.

Every mart is a pure function of DataFrames.  The summaries are single ``groupBy`` aggregations
(partial aggregation before the shuffle, so a language, owner or topic holding a large share of
repositories is combined map-side).  The upper median is ``percentile_disc(0.5)`` over the
values in *descending* order, which picks the value at zero-based position ``floor(n/2)`` of
the ascending order; its buffer is a value-count map, so memory grows with distinct values,
not rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens import schemas as S
from repolens.functions.columns import (days_since, freshness_bucket, is_active, is_stale,
                                        language_bucket, maturity_score, owner_group,
                                        popularity_score)
from repolens.operators.history import newest_first, newest_per_key
from repolens.operators.ordering import number_rows, number_within

# Column order of the current-state mart as its consumers read it.
REPO_LATEST_COLUMNS = [
    "meta_full_name", "meta_snapshot_month", "meta_fetched_at", "meta_entity", "meta_owner",
    "meta_repo", "meta_run_date", "id", "node_id", "name", "full_name", "private", "fork",
    "archived", "disabled", "visibility", "html_url", "homepage", "description",
    "default_branch", "created_at", "updated_at", "pushed_at", "language", "topics",
    "license_key", "license_name", "license_spdx_id", "license_url", "size", "stargazers_count",
    "watchers_count", "forks_count", "open_issues_count", "network_count", "subscribers_count",
    "has_issues", "has_projects", "has_downloads", "has_wiki", "has_pages", "has_discussions",
    "allow_forking", "is_template", "owner_login", "owner_id", "owner_type", "owner_html_url",
    "owner_site_admin", "organization_login", "organization_id", "organization_type",
    "organization_html_url", "organization_site_admin",
]


def _score() -> Column:
    return popularity_score(F.col("stargazers_count"), F.col("forks_count"), F.col("watchers_count"))


def upper_median(c: str) -> Column:
    """Value at zero-based position floor(n/2) of the ascending order, as a double."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c} DESC)").cast("double")


def repo_latest(current: DataFrame) -> DataFrame:
    """Current state with columns in consumer order; an empty language stays empty."""
    return current.select(*REPO_LATEST_COLUMNS)


def repo_health(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Ages in days, maturity score, popularity score and freshness bucket per repository."""
    push_days = days_since(F.col("pushed_at"), as_of)
    return current.select(
        "meta_full_name", "meta_owner", "meta_repo", "owner_login", "organization_login",
        "meta_snapshot_month", "meta_fetched_at", "language", "license_name", "archived",
        "disabled", "fork", "stargazers_count", "forks_count", "watchers_count",
        "subscribers_count", "network_count", "open_issues_count", "created_at", "updated_at",
        "pushed_at",
        days_since(F.col("created_at"), as_of).alias("repo_age_days"),
        days_since(F.col("updated_at"), as_of).alias("days_since_update"),
        push_days.alias("days_since_push"),
        maturity_score().alias("repo_maturity_score"),
        _score().alias("repo_popularity_score"),
        freshness_bucket(push_days).alias("freshness_bucket"))


def rank_order() -> list:
    """Rounded score desc, stars desc, name asc (binary order)."""
    return [F.col("repo_popularity_score").desc(), F.col("stargazers_count").desc(),
            F.col("meta_full_name").asc()]


def ranking_inputs(current: DataFrame, as_of: dt.date, extra: list[str] | None = None) -> DataFrame:
    return current.select(
        "meta_full_name", "meta_owner", "meta_repo", "meta_fetched_at",
        language_bucket(F.col("language")).alias("language"), "archived", "fork",
        "stargazers_count", "forks_count", "watchers_count",
        days_since(F.col("pushed_at"), as_of).alias("days_since_push"),
        _score().alias("repo_popularity_score"), *(extra or []))


def popularity_ranking(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Global rank 1..n by rounded score desc, stars desc, name asc (distributed numbering)."""
    return ranked_projection(number_rows(ranking_inputs(current, as_of), rank_order(), "popularity_rank"))


def ranked_projection(ranked: DataFrame) -> DataFrame:
    """The ranking mart's columns from numbered ranking inputs."""
    return ranked.select(
        F.col("popularity_rank").cast("int").alias("popularity_rank"), "meta_full_name",
        "meta_owner", "meta_repo", "meta_fetched_at", "language", "archived", "fork",
        "stargazers_count", "forks_count", "watchers_count", "days_since_push",
        "repo_popularity_score")


def repo_top_rows(ranked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Published ranking columns from ranked inputs that carry ``html_url`` and ``description``."""
    return ranked.select(
        F.to_date("meta_fetched_at").alias("snapshot_date"),
        F.col("meta_fetched_at").alias("generated_at"),
        F.col("popularity_rank").cast("long").alias("popularity_rank"),
        F.col("meta_full_name").alias("repo_full_name"),
        F.col("meta_owner").alias("owner_login"), F.col("meta_repo").alias("repo_name"),
        F.col("html_url").alias("repo_url"), "description",
        F.col("language").alias("primary_language"), "stargazers_count", "forks_count",
        "watchers_count", F.col("days_since_push").cast("long").alias("days_since_push"),
        "repo_popularity_score", F.col("archived").alias("is_archived"),
        F.col("fork").alias("is_fork"), *(extra or []))


def repo_top(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Every current repository with its rank, URL, description, counts, score and flags.

    URL and description ride along with the ranking inputs, so no join back to the current
    state is needed (both sides would be the same rows).
    """
    inputs = ranking_inputs(current, as_of, extra=["html_url", "description"])
    return repo_top_rows(number_rows(inputs, rank_order(), "popularity_rank"))


def ranking_before_and_after(staged: DataFrame, until: Column, as_of: dt.date) -> DataFrame:
    """The published ranking from the files landed at or before ``until`` and that from all files.

    ``after`` tells them apart.  Both states come from one pass over the staged rows, and their ranks from one
    distributed numbering.
    """
    both = F.when(F.col("landed_at") <= until, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    rows = staged.select("*", F.explode(both).alias("after"))
    history = newest_per_key(rows, [*S.HISTORY_KEY, "after"], newest_first())
    current = newest_per_key(history, ["meta_full_name", "after"], newest_first())
    inputs = ranking_inputs(current, as_of, extra=["html_url", "description", "after"])
    ranked = number_within(inputs, ["after"], rank_order(), "popularity_rank")
    return repo_top_rows(ranked, extra=["after"])


def ranking_changes(rankings: DataFrame) -> DataFrame:
    """Repositories that are new in the later ranking or differ in it, with the names of the differing columns.

    Dates of snapshots aren't compared, and null equals null.  Reads ``ranking_before_and_after``, stored.
    """
    compared = sorted(set(rankings.columns) - {"after", "repo_full_name", "snapshot_date", "generated_at"})
    old = rankings.where(~F.col("after")).select("repo_full_name", F.struct(*compared).alias("old"))
    both = rankings.where("after").select("repo_full_name", F.struct(*compared).alias("new")).join(old, "repo_full_name", "left")
    added = F.col("old").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared]))
    return (both.select(
        "repo_full_name", F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("old.popularity_rank").alias("old_rank"), F.col("new.popularity_rank").alias("new_rank"),
        (F.col("new.stargazers_count") - F.col("old.stargazers_count")).alias("star_change"))
        .where((F.col("change") == "added") | (F.size("changed_columns") > 0)))


def top_ranked(current: DataFrame, as_of: dt.date, k: int, extra: list[str] | None = None) -> DataFrame:
    """The ``k`` best-ranked repositories: a top-k (per-partition heaps), not a full sort."""
    inputs = ranking_inputs(current, as_of, extra=extra)
    top = inputs.orderBy(*rank_order()).limit(k)
    # A window over the k kept rows only.
    return top.withColumn("popularity_rank", F.row_number().over(Window.orderBy(*rank_order())).cast("long"))


def topic_mentions(current: DataFrame) -> DataFrame:
    """One row per topic occurrence; ``first_mention`` marks a repository's first of each topic."""
    topics = F.when(F.size("topics") == 0, F.array(F.lit("no_topic"))).otherwise(F.col("topics"))
    rows = current.withColumn("_topics", topics).select("*", F.posexplode("_topics").alias("_pos", "topic"))
    return rows.select("meta_full_name", "topic", "meta_fetched_at", "archived", "stargazers_count", "forks_count",
                       "watchers_count", (F.array_position("_topics", F.col("topic")) == F.col("_pos") + 1).alias("first_mention"))


def explode_topics(current: DataFrame) -> DataFrame:
    """One row per topic occurrence; 'no_topic' for repositories without topics."""
    return topic_mentions(current).drop("first_mention")


def language_summary(current: DataFrame, as_of: dt.date) -> DataFrame:
    return (current.groupBy(language_bucket(F.col("language")).alias("language"))
            .agg(F.count(F.lit(1)).alias("repo_count"),
                 F.sum("stargazers_count").alias("total_stars"),
                 F.avg("stargazers_count").alias("avg_stars"),
                 upper_median("stargazers_count").alias("median_stars"),
                 F.sum("forks_count").alias("total_forks"),
                 F.avg("forks_count").alias("avg_forks"),
                 F.sum("watchers_count").alias("total_watchers"),
                 F.sum("open_issues_count").alias("total_open_issues"),
                 F.count_if(F.col("archived")).alias("archived_repo_count"),
                 F.count_if(is_stale(F.col("pushed_at"), as_of)).alias("stale_repo_count"),
                 F.max("meta_fetched_at").alias("snapshot_at")))


def owner_summary(current: DataFrame, as_of: dt.date) -> DataFrame:
    group = owner_group(F.col("organization_login"), F.col("owner_login")).alias("owner_group")
    return (current.groupBy(group)
            .agg(F.count(F.lit(1)).alias("repo_count"),
                 F.sum("stargazers_count").alias("total_stars"),
                 F.avg("stargazers_count").alias("avg_stars"),
                 F.sum("forks_count").alias("total_forks"),
                 F.sum("watchers_count").alias("total_watchers"),
                 F.sum("open_issues_count").alias("total_open_issues"),
                 F.count_if(F.col("archived")).alias("archived_repo_count"),
                 F.count_if(is_active(F.col("pushed_at"), as_of)).alias("active_repo_count"),
                 F.count_distinct(language_bucket(F.col("language"))).alias("language_count"),
                 F.max("meta_fetched_at").alias("snapshot_at")))


def topic_summary(current: DataFrame) -> DataFrame:
    return (topic_mentions(current).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("repo_count"),
                 F.count_if("first_mention").alias("repo_uniq_count"),
                 F.sum("stargazers_count").alias("total_stars"),
                 F.avg("stargazers_count").alias("avg_stars"),
                 upper_median("stargazers_count").alias("median_stars"),
                 F.sum("forks_count").alias("total_forks"),
                 F.sum("watchers_count").alias("total_watchers"),
                 F.count_if(F.col("archived")).alias("archived_repo_count"),
                 F.max("meta_fetched_at").alias("snapshot_at")))


def site_kpis(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Exactly one row of headline figures over the current state.

    Each distinct count is its own two-phase aggregation over one column, attached as a
    scalar subquery (no ``Expand`` of the whole current state, no join).
    """
    zero = F.lit(0).cast("long")
    base = current.agg(
        F.max("meta_fetched_at").alias("generated_at"),
        F.count(F.lit(1)).alias("repo_count"),
        F.coalesce(F.sum("stargazers_count"), zero).alias("total_stars"),
        F.coalesce(F.sum("forks_count"), zero).alias("total_forks"),
        F.count_if(is_active(F.col("pushed_at"), as_of)).alias("active_repo_count"),
        F.count_if(F.col("archived")).alias("archived_repo_count"))
    owners = current.agg(F.count_distinct(
        owner_group(F.col("organization_login"), F.col("owner_login")))).scalar()
    languages = current.agg(F.count_distinct(language_bucket(F.col("language")))).scalar()
    topics = explode_topics(current).agg(F.count_distinct("topic")).scalar()
    row = base.select("*", owners.alias("owner_count"), languages.alias("language_count"),
                      topics.alias("topic_count"))
    return row.select(
        F.to_date("generated_at").alias("snapshot_date"), "generated_at",
        F.col("repo_count").cast("long"), F.col("owner_count").cast("long"),
        F.col("language_count").cast("long"), F.col("topic_count").cast("long"),
        F.col("total_stars").cast("long"), F.col("total_forks").cast("long"),
        F.col("active_repo_count").cast("long"), F.col("archived_repo_count").cast("long"))


def repo_trend_monthly(history: DataFrame) -> DataFrame:
    """Newest snapshot per repository name and month, with counts and popularity score."""
    rows = newest_per_key(history, ["meta_full_name", "meta_snapshot_month"], newest_first())
    return rows.select(
        F.col("meta_snapshot_month").alias("snapshot_month"),
        F.col("meta_full_name").alias("repo_full_name"), F.col("meta_owner").alias("owner_login"),
        F.col("meta_repo").alias("repo_name"),
        language_bucket(F.col("language")).alias("primary_language"), "stargazers_count",
        "forks_count", "watchers_count", "open_issues_count",
        _score().alias("repo_popularity_score"))


def publish_summary(summary: DataFrame, key: str) -> DataFrame:
    """A summary mart in publish form: ``snapshot_date`` (date of ``snapshot_at``) first.

    Rows are sorted by date desc, stars desc, count desc, key asc.
    """
    cols = [c for c in summary.columns if c not in (key, "snapshot_at")]
    return (summary.select(F.to_date("snapshot_at").alias("snapshot_date"), key, *cols)
            .orderBy(F.col("snapshot_date").desc(), F.col("total_stars").desc(),
                     F.col("repo_count").desc(), F.col(key).asc()))


def monthly_totals(trend: DataFrame, with_issues: bool = True) -> DataFrame:
    """Per snapshot month present in the trend, sums of the counts; month ascending."""
    aggs = [F.sum("stargazers_count").alias("total_stars"),
            F.sum("forks_count").alias("total_forks"),
            F.sum("watchers_count").alias("total_watchers")]
    if with_issues:
        aggs.append(F.sum("open_issues_count").alias("total_open_issues"))
    return trend.groupBy("snapshot_month").agg(*aggs).orderBy("snapshot_month")


def star_growth_leaders(trend: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot month, the ``k`` repositories whose stars grew most since their previous
    snapshot month (ties by name); repositories seen for the first time have no growth.

    ``lag`` runs per repository (a handful of months each); the per-month top-k is a
    ``row_number() <= k`` filter, planned with a partial limit before the shuffle.
    """
    per_repo = Window.partitionBy("repo_full_name").orderBy("snapshot_month")
    growth = trend.select(
        "snapshot_month", "repo_full_name", "stargazers_count",
        F.lag("snapshot_month").over(per_repo).alias("previous_month"),
        (F.col("stargazers_count") - F.lag("stargazers_count").over(per_repo)).alias("star_growth"))
    per_month = Window.partitionBy("snapshot_month").orderBy(F.col("star_growth").desc(),
                                                             F.col("repo_full_name").asc())
    ranked = growth.where(F.col("star_growth").isNotNull()).withColumn(
        "growth_rank", F.row_number().over(per_month))
    return ranked.where(F.col("growth_rank") <= k).select(
        "snapshot_month", F.col("growth_rank").cast("int"), "repo_full_name", "previous_month",
        "stargazers_count", "star_growth")
