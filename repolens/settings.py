"""Parameters of one monthly run.

The defaults describe the January 2027 run of the warehouse: the fetch run of month 2027-01,
day counts as of 2027-01-15, discovery as of 2027-01-02, and freshness judged at
2026-11-28 12:00 UTC.  Pass another ``RunSettings`` to run any other month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Score weights of the popularity score: stars, forks, watchers.
POPULARITY_WEIGHTS = (0.6, 0.3, 0.1)
# Freshness buckets by days since the last push (upper bounds, inclusive).
FRESHNESS_ACTIVE_DAYS = 30
FRESHNESS_WARM_DAYS = 90
FRESHNESS_STALE_DAYS = 180
# A release counts as fresh for this many hours after it was generated.
FRESH_HOURS = 48


@dataclass(frozen=True)
class RunSettings:
    as_of: dt.date = dt.date(2027, 1, 15)
    run_month: dt.date = dt.date(2027, 1, 1)
    discovery_as_of: dt.date = dt.date(2027, 1, 2)
    discovery_phrase: str = "data warehouse"
    discovery_limit: int = 10
    discovery_window_days: int = 365
    freshness_now: dt.datetime = dt.datetime(2026, 11, 28, 12, 0, 0)
    incremental_cutoff: dt.datetime = dt.datetime(2026, 7, 1, 0, 0, 0)
    dataset_version: int = 1
    exporter_version: str = "0.1.0"
    top_k: dict = field(default_factory=lambda: {
        "overview_top_repos": 15, "repo_leaderboard": 50, "top_repos_by_stars": 15,
        "top_languages": 25, "top_owners": 30, "top_topics": 30, "recent_repo_trends": 100,
    })


DEFAULT = RunSettings()
