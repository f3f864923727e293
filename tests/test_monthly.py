"""The monthly end-to-end run, twice over one history table."""

from __future__ import annotations

from repolens.operators.history import HistoryTable
from repolens.plans.monthly import run_month
from repolens.session import new_work_dir


def test_two_monthly_runs_share_history(spark, tiny):
    history = new_work_dir(spark, "t-month") + "/history"
    first = {(r.step, r.metric): r.value for r in run_month(spark, tiny, history_path=history).collect()}
    assert {metric: value for (step, metric), value in first.items() if step == "release"} == {
        "failed_checks": 0, "checks_passed": 1, "contracts_ok": 1, "within_budget": 1, "complete": 1, "growth_ok": 1,
        "is_noop": 0, "promoted": 1}
    table = HistoryTable(spark, history)
    stored = table.stored().count()
    second = {(r.step, r.metric): r.value for r in run_month(spark, tiny, history_path=history,
                                                              discover=False).collect()}
    assert second[("history", "rows")] == first[("history", "rows")]
    assert table.stored().count() == stored
