"""Rebuild of current state, marts and publish tables, and the data-quality gate.

``refresh_marts`` writes every table of a run once: the current state, six marts (repo_latest,
repo_health, popularity_ranking, language/owner/topic summaries) and six publish tables
(site_kpis, repo_top, repo_trend_monthly, publish_language/owner/topic_summary).  The global
ranking is computed once with the URL and description riding along, so ``popularity_ranking``
and ``repo_top`` are two projections of one ranked table instead of a rank plus a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import history as H
from repolens.operators import marts as M
from repolens.operators import quality as Q
from repolens.operators.ordering import number_rows
from repolens.plans.warehouse import Warehouse, publish_order
from repolens.sources.tables import materialize

MART_TABLES = ["repo_latest", "repo_health", "popularity_ranking", "language_summary",
               "owner_summary", "topic_summary"]
PUBLISH_TABLES = ["site_kpis", "repo_top", "repo_trend_monthly", "publish_language_summary",
                  "publish_owner_summary", "publish_topic_summary"]


def refresh_marts(wh: Warehouse, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write current state, marts and publish tables under ``out_dir``; return them read back."""
    out = (out_dir or f"{wh.work_dir}/tables").rstrip("/")
    as_of = wh.settings.as_of
    wh.share_history()
    cur = wh.current()
    t: dict[str, DataFrame] = {"history": H.public_history(wh.history()),
                               "current_state": H.public_history(cur)}

    def put(name: str, df: DataFrame) -> DataFrame:
        t[name] = materialize(df, f"{out}/{name}")
        return t[name]

    put("repo_latest", M.repo_latest(cur))
    put("repo_health", M.repo_health(cur, as_of))
    ranked = put("ranked", number_rows(
        M.ranking_inputs(cur, as_of, extra=["html_url", "description"]), M.rank_order(),
        "popularity_rank"))
    put("popularity_ranking", M.ranked_projection(ranked))
    lang = put("language_summary", M.language_summary(cur, as_of))
    owners = put("owner_summary", M.owner_summary(cur, as_of))
    topics = put("topic_summary", M.topic_summary(cur))
    for name, rows in {
        "site_kpis": M.site_kpis(cur, as_of),
        "repo_top": M.repo_top_rows(ranked),
        "repo_trend_monthly": wh.trend(),
        "publish_language_summary": M.publish_summary(lang, "language"),
        "publish_owner_summary": M.publish_summary(owners, "owner_group"),
        "publish_topic_summary": M.publish_summary(topics, "topic"),
    }.items():
        put(name, rows.orderBy(*publish_order(name)))
    return t


def quality_report(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Every declared check: model, check_type, target, check text, violations, passed."""
    frames = []
    for model in Q.NOT_NULL.keys() | Q.EXPRESSIONS.keys() | {m for m, _, _ in Q.ACCEPTED}:
        frames.append(Q.row_check_counts(model, tables[model], as_of).select(
            "model", "check_type", F.col("column_name").alias("target"), "check", "violations"))
    for model, keys in Q.UNIQUE:
        frames.append(Q.unique_violations(model, tables[model], keys).select(
            "model", F.lit("unique").alias("check_type"), F.col("key_columns").alias("target"),
            F.concat(F.lit("unique ("), F.col("key_columns"), F.lit(")")).alias("check"),
            "violations"))
    inv = Q.mart_invariants(tables["owner_summary"], tables["language_summary"],
                            tables["repo_health"], tables["popularity_ranking"])
    frames.append(inv.select(F.lit("marts").alias("model"), F.lit("invariant").alias("check_type"),
                             F.col("assertion").alias("target"), F.col("assertion").alias("check"),
                             "violations"))
    report = Q.union_all(frames)
    return report.withColumn("passed", F.col("violations") == 0)


def marts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all tables of a run; one row per table written with its row count."""
    tables = refresh_marts(Warehouse(spark, tables_dir))
    names = ["current_state"] + MART_TABLES + PUBLISH_TABLES
    counts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table"), F.col("row_count").cast("long")) for n in names]
    return Q.union_all(counts)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks over history, marts and publish tables; any failure blocks export."""
    wh = Warehouse(spark, tables_dir)
    return quality_report(refresh_marts(wh), wh.settings.as_of)


def gate_passed(report: DataFrame) -> bool:
    """True when every check of ``report`` has zero violations."""
    return report.where(~F.col("passed")).limit(1).count() == 0
