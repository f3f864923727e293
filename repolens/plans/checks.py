"""Individual data-check jobs: required columns, unique keys, accepted values, expressions
and mart invariants, each computed only over the models it needs."""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import marts as M
from repolens.operators import quality as Q
from repolens.operators.ordering import number_rows
from repolens.plans.warehouse import (HEALTH_COLUMNS, KPI_COLUMNS, LANGUAGE_COLUMNS, OWNER_COLUMNS, RANK_COLUMNS,
                                      TOPIC_COLUMNS, TREND_COLUMNS, Warehouse)


# History columns that each checked table is built from.
COLUMNS = {"repo_latest": [], "repo_health": HEALTH_COLUMNS, "popularity_ranking": RANK_COLUMNS, "repo_top": RANK_COLUMNS,
           "language_summary": LANGUAGE_COLUMNS, "owner_summary": OWNER_COLUMNS, "topic_summary": TOPIC_COLUMNS,
           "publish_language_summary": LANGUAGE_COLUMNS, "publish_owner_summary": OWNER_COLUMNS,
           "publish_topic_summary": TOPIC_COLUMNS, "site_kpis": KPI_COLUMNS, "repo_trend_monthly": TREND_COLUMNS}


def _models(spark: SparkSession, tables_dir: str, checked: dict[str, set[str]]) -> tuple[dict[str, DataFrame], dt.date]:
    """The tables to check, by name, and the day that counts are taken as of.

    ``checked`` names the columns checked in each table.  Only the history columns behind them are parsed, and
    repositories are ranked once.
    """
    needed = {c for name, columns in checked.items() for c in COLUMNS.get(name, []) + [
        c for c in columns if name not in COLUMNS or name == "repo_latest"]}
    wh = Warehouse(spark, tables_dir, columns=sorted(needed))
    as_of = wh.settings.as_of
    if checked.keys() & {"history", "repo_trend_monthly"}:
        wh.share_history()

    @cache
    def ranking() -> DataFrame:
        inputs = M.ranking_inputs(wh.current(), as_of, extra=["html_url", "description"])
        return number_rows(inputs, M.rank_order(), "popularity_rank")

    @cache
    def summary(kind: str) -> DataFrame:
        # Left unwritten, so that only the aggregates that a check reads are computed.
        return (M.topic_summary(wh.current()) if kind == "topic"
                else getattr(M, f"{kind}_summary")(wh.current(), as_of))

    def present(name: str, rows: DataFrame) -> DataFrame:
        return rows.select([c for c in rows.columns if c in checked[name]])

    builders = {
        "history": lambda: present("history", wh.history()),
        "current_state": lambda: present("current_state", wh.current()),
        "repo_latest": lambda: present("repo_latest", wh.current()),
        "repo_health": lambda: M.repo_health(wh.current(), as_of),
        "popularity_ranking": lambda: M.ranked_projection(ranking()),
        "language_summary": lambda: summary("language"),
        "owner_summary": lambda: summary("owner"),
        "topic_summary": lambda: summary("topic"),
        "site_kpis": lambda: M.site_kpis(wh.current(), as_of),
        "repo_top": lambda: M.repo_top_rows(ranking()),
        "repo_trend_monthly": lambda: wh.trend(),
        "publish_language_summary": lambda: M.publish_summary(summary("language"), "language"),
        "publish_owner_summary": lambda: M.publish_summary(summary("owner"), "owner_group"),
        "publish_topic_summary": lambda: M.publish_summary(summary("topic"), "topic"),
    }
    return {n: builders[n]() for n in checked}, as_of


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the required columns of the history and the current state."""
    t, as_of = _models(spark, tables_dir, {m: set(Q.NOT_NULL[m]) for m in ["history", "current_state"]})
    return Q.union_all([Q.row_check_counts(m, t[m], as_of, ("not_null",))
                        .select("model", "column_name", "violations") for m in t])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated keys of the current state, marts and publish tables (14 checks)."""
    keys_of: dict[str, set[str]] = {}
    for model, keys in Q.UNIQUE:
        keys_of.setdefault(model, set()).update(keys)
    t, _ = _models(spark, tables_dir, keys_of)
    return Q.union_all([Q.unique_violations(m, t[m], keys) for m, keys in Q.UNIQUE])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted sets (NULL passes)."""
    columns: dict[str, set[str]] = {}
    for model, column, _ in Q.ACCEPTED:
        columns.setdefault(model, set()).add(column)
    t, as_of = _models(spark, tables_dir, columns)
    return Q.union_all([Q.row_check_counts(m, t[m], as_of, ("accepted_values",))
                        .select("model", "column_name", "violations") for m in t])


def check_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 53 row expressions over the publish tables (NULL passes)."""
    t, as_of = _models(spark, tables_dir, {m: {c for c, _ in rules} for m, rules in Q.EXPRESSIONS.items()})
    return Q.union_all([Q.row_check_counts(m, t[m], as_of, ("expression",))
                        .select("model", "column_name", "check", "violations") for m in t])


def check_mart_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the four cross-column mart assertions."""
    models = ["owner_summary", "language_summary", "repo_health", "popularity_ranking"]
    t, _ = _models(spark, tables_dir, {m: set() for m in models})
    return Q.mart_invariants(*[t[m] for m in models])
