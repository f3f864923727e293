"""Physical plans: everything stays on the JVM, and repositories are never ranked in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repolens.operators.ordering import number_rows
from repolens.plans import checks, ingest, publish, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas", "AggregateInPandas", "WindowInPandas")
JOBS = [warehouse.stage_snapshots, warehouse.current_state, warehouse.language_summary,
        warehouse.owner_summary, warehouse.topic_summary, warehouse.site_kpis, warehouse.repo_top,
        warehouse.repo_trend_monthly, warehouse.popularity_ranking, warehouse.overview_top_repos,
        ingest.parse_repo_urls, ingest.search_hits, ingest.distinct_hits, ingest.fetch_plan,
        checks.check_unique, publish.budget_check, publish.growth_check]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, tiny, job, monkeypatch):
    # Tables that a job would write or checkpoint, and read back, stay part of the plan.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self, eager=True: self)
    for module in (warehouse, publish):
        monkeypatch.setattr(module, "materialize", lambda df, path, partition_by=None: df)
    plan = _plan(job(spark, tiny))
    assert "Scan parquet" in plan and not any(node in plan for node in PYTHON_NODES)


def test_numbering_never_brings_all_rows_to_one_task(spark):
    rows = spark.range(1000).withColumn("name", F.hash("id"))
    lines = _plan(number_rows(rows, [F.col("name"), F.col("id")], "place")).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step is the running sum over per-partition row counts.
    assert singles
    for i in singles:
        assert any("sum(_n" in lines[j] for j in range(max(0, i - 3), i)), lines[i]
