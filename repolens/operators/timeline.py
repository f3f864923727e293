"""The state of all repositories at the end of every month.

At the end of a month, each repository stands as its newest snapshot up to then shows it, so one whose
fetch was missed keeps its last known row.  Rows aren't copied for every month.  A history row counts from its month
to the next row of its repository: its values are added in the first month and taken off in the
second, and running sums over the months give the totals.  Distinct counts come from the same sums per
value: a language is there in the months in which its repository count is above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.columns import FRESHNESS_ACTIVE_DAYS, language_bucket, owner_group
from repolens.operators.history import newest_first, newest_per_key
from repolens.operators.ordering import number_within

KINDS = ["language", "owner", "topic"]


def state_periods(history: DataFrame) -> DataFrame:
    """The history rows of states, each with its first month ``valid_from`` and the month ``valid_to`` in which
    the next row of its repository takes over (null for the last)."""
    rows = newest_per_key(history, ["meta_full_name", "meta_snapshot_month"], newest_first())
    later = Window.partitionBy("meta_full_name").orderBy("meta_snapshot_month")
    return rows.select("*", F.col("meta_snapshot_month").alias("valid_from"),
                       F.lead("meta_snapshot_month").over(later).alias("valid_to"))


def months_of(periods: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last snapshot: ``snapshot_month``."""
    ends = periods.agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
    return ends.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"))


def _change(month: Column, **values: Column | int) -> Column:
    return F.struct(month.alias("month"), *[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(k)
                                            for k, v in values.items()])


def value_months(periods: DataFrame) -> DataFrame:
    """Repositories and stars of each language, owner and topic, one row for each change.

    Columns ``kind, value, month, until, repo_count, total_stars``: the totals hold from ``month`` until the month
    ``until`` (null for good).  A topic that a repository lists twice counts twice.
    """
    topics = F.when(F.size("topics") == 0, F.array(F.lit("no_topic"))).otherwise(F.col("topics"))

    def of_kind(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    values = F.concat(F.array(of_kind("language", language_bucket(F.col("language"))),
                              of_kind("owner", owner_group(F.col("organization_login"), F.col("owner_login")))),
                      F.transform(topics, lambda t: of_kind("topic", t)))
    stars = F.col("stargazers_count")
    changes = (periods.select("valid_from", "valid_to", "stargazers_count", F.inline(values))
               .select("kind", "value", F.inline(F.array(
                   _change(F.col("valid_from"), repos=1, stars=stars), _change(F.col("valid_to"), repos=-1, stars=-stars))))
               .where(F.col("month").isNotNull())
               .groupBy("kind", "value", "month").agg(F.sum("repos").alias("repos"), F.sum("stars").alias("stars")))
    # At most one row for each month, however many repositories have the value.
    in_order = Window.partitionBy("kind", "value").orderBy("month")
    return changes.select("kind", "value", "month", F.lead("month").over(in_order).alias("until"),
                          F.sum("repos").over(in_order).alias("repo_count"),
                          F.sum("stars").over(in_order).alias("total_stars"))


def month_end_kpis(periods: DataFrame, values: DataFrame) -> DataFrame:
    """The headline figures at the end of each month, from ``state_periods`` and ``value_months``.

    A repository is active if its last push was at most 30 days before the month's last day.  ``carried_repo_count``:
    repositories without a snapshot in that month.
    """
    # The first month whose last day is more than 30 days after the push.
    inactive = F.trunc(F.date_add(F.to_date("pushed_at"), FRESHNESS_ACTIVE_DAYS + 1), "month")
    active = F.coalesce(inactive > F.col("valid_from"), F.lit(False)).cast("int")
    stars, forks, archived = F.col("stargazers_count"), F.col("forks_count"), F.col("archived").cast("int")
    sums = ["repo_count", "total_stars", "total_forks", "archived_repo_count", "active_repo_count"]
    changes = periods.select(F.inline(F.array(
        _change(F.col("valid_from"), seen=1, repo_count=1, total_stars=stars, total_forks=forks,
                archived_repo_count=archived, active_repo_count=active),
        _change(F.col("valid_to"), seen=0, repo_count=-1, total_stars=-stars, total_forks=-forks,
                archived_repo_count=-archived, active_repo_count=0),
        _change(F.least("valid_to", inactive), seen=0, repo_count=0, total_stars=0, total_forks=0,
                archived_repo_count=0, active_repo_count=-active)))).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("seen", *sums)])
    counts = {f"{kind}_count": F.col("kind") == kind for kind in KINDS}
    distinct = (values.where(F.col("repo_count") > 0)
                .select("kind", F.inline(F.array(_change(F.col("month"), there=1), _change(F.col("until"), there=-1))))
                .groupBy("month").agg(*[F.sum(F.when(of, F.col("there"))).alias(c) for c, of in counts.items()]))
    # One row a month from here on.
    so_far = Window.orderBy("snapshot_month")
    by_month = (months_of(periods).join(changes.withColumnRenamed("month", "snapshot_month"), "snapshot_month", "left")
                .join(distinct.withColumnRenamed("month", "snapshot_month"), "snapshot_month", "left").fillna(0))
    total = by_month.select("snapshot_month", "seen", *[F.sum(c).over(so_far).alias(c) for c in (*sums, *counts)])
    return total.select("snapshot_month", "repo_count", "owner_count", "language_count", "topic_count", "total_stars",
                        "total_forks", "active_repo_count", "archived_repo_count",
                        (F.col("repo_count") - F.col("seen")).alias("carried_repo_count"))


def dominance_trend(values: DataFrame, kpis: DataFrame) -> DataFrame:
    """The languages, owners and topics of each month with their share of all stars and their rank by stars.

    ``values`` comes from ``value_months`` and ``kpis`` from ``month_end_kpis``.  Ranks are numbered across tasks, as a
    month can have more owners than one task can sort.
    """
    months = kpis.select("snapshot_month", F.col("total_stars").alias("all_stars"))
    last = months.agg(F.max("snapshot_month")).scalar()
    until = F.coalesce(F.add_months("until", -1), last)
    held = (values.where(F.col("repo_count") > 0)
            .select("kind", "value", "repo_count", "total_stars",
                    F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month")))
    share = F.when(F.col("all_stars") > 0, F.col("total_stars") / F.col("all_stars")).otherwise(F.lit(0.0))
    rows = held.join(months, "snapshot_month").withColumn("star_share", share)
    order = [F.col("total_stars").desc(), F.col("repo_count").desc(), F.col("value").asc()]
    return number_within(rows, ["snapshot_month", "kind"], order, "star_rank").select(
        "snapshot_month", "kind", "value", "repo_count", "total_stars", "star_share",
        F.col("star_rank").cast("int").alias("star_rank"))
