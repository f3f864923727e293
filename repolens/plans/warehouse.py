"""Snapshot, history and mart jobs over the landed snapshot files.

A ``Warehouse`` builds the tables of one run lazily: staged snapshot rows, the monthly history
(newest fetch per repository and month) and the current state (newest row per repository).
The current state feeds several aggregations, so it is written once to the run's work folder
and read back instead of being recomputed from the raw JSON for every consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens import schemas as S
from repolens.operators import history as H
from repolens.operators import identity
from repolens.operators import marts as M
from repolens.operators import staging
from repolens.operators import timeline
from repolens.operators.release import sort_columns
from repolens.session import new_work_dir, use_utc
from repolens.settings import DEFAULT, RunSettings
from repolens.sources.snapshots import raw_snapshot_scan as _raw_scan
from repolens.sources.snapshots import snapshot_files
from repolens.sources.tables import materialize, read_table


# History columns each family of jobs reads, so staging parses only those JSON fields.
TREND_COLUMNS = ["language", "stargazers_count", "forks_count", "watchers_count",
                 "open_issues_count"]
LANGUAGE_COLUMNS = TREND_COLUMNS + ["archived", "pushed_at"]
OWNER_COLUMNS = LANGUAGE_COLUMNS + ["organization_login", "owner_login"]
TOPIC_COLUMNS = ["topics", "archived", "stargazers_count", "forks_count", "watchers_count"]
KPI_COLUMNS = ["organization_login", "owner_login", "language", "topics", "stargazers_count",
               "watchers_count", "forks_count", "pushed_at", "archived"]
RANK_COLUMNS = ["language", "archived", "fork", "stargazers_count", "forks_count",
                "watchers_count", "pushed_at", "html_url", "description"]
PERIOD_COLUMNS = ["language", "license_key", "archived", "visibility", "default_branch"]
HEALTH_COLUMNS = ["owner_login", "organization_login", "language", "license_name", "archived",
                  "disabled", "fork", "stargazers_count", "forks_count", "watchers_count",
                  "subscribers_count", "network_count", "open_issues_count", "created_at",
                  "updated_at", "pushed_at", "homepage", "has_issues", "has_discussions",
                  "has_wiki", "has_pages", "allow_forking"]


class Warehouse:
    """The derived tables of one run over the input tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT,
                 work_dir: str | None = None, history: DataFrame | None = None,
                 columns: list[str] | None = None):
        """``history`` replaces the in-run history (for example a stored history table read
        with its ``source_path``); ``columns`` limits staged rows to the history columns a
        job reads (all 54 by default)."""
        use_utc(spark)
        self.spark = spark
        self.columns = columns
        self._history = history
        self.tables_dir = tables_dir
        self.settings = settings
        self._work_dir = work_dir
        self._current: DataFrame | None = None

    @classmethod
    def from_history_table(cls, spark: SparkSession, tables_dir: str, history_path: str,
                           settings: RunSettings = DEFAULT) -> "Warehouse":
        """Marts over a stored history table instead of the raw files (no JSON parsing)."""
        history = H.HistoryTable(spark, history_path).read(lineage=True)
        return cls(spark, tables_dir, settings, history=history)

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_work_dir(self.spark, "warehouse")
        return self._work_dir

    def files(self) -> DataFrame:
        return snapshot_files(self.spark, self.tables_dir)

    def staged(self) -> DataFrame:
        """Valid snapshot rows with their source path and landing time."""
        return staging.stage(self.files(), keep_lineage=True, columns=self.columns)

    def share_history(self) -> DataFrame:
        """Write the history once for jobs that read it several times (trend and current
        state), so the raw JSON is parsed once per run."""
        if self._history is None:
            self._history = materialize(self.history(), f"{self.work_dir}/history")
        return self._history

    def history(self) -> DataFrame:
        """Newest fetch per repository and month over all files (keeps ``source_path``)."""
        if self._history is not None:
            return self._history
        return H.history_rows(self.staged().drop("landed_at"))

    def current(self, shared: bool = True) -> DataFrame:
        """Newest history row per repository name.

        ``shared`` (for jobs that scan it several times) writes it once per run and reads it
        back; a job that reads it once takes the plan as is.
        """
        if not shared:
            return self._current if self._current is not None else H.current_rows(self.history())
        if self._current is None:
            rows = H.current_rows(self.history())
            self._current = materialize(rows, f"{self.work_dir}/current_state")
        return self._current

    def trend(self) -> DataFrame:
        return M.repo_trend_monthly(self.history())


def _wh(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> Warehouse:
    return Warehouse(spark, tables_dir, columns=columns)


# -- raw files and staging ----------------------------------------------------------------------

def raw_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed snapshot file as one whole-file string."""
    return _raw_scan(_wh(spark, tables_dir).files())


def normalize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshot envelopes flattened into 135 typed columns."""
    return staging.normalize(_wh(spark, tables_dir).files())


def stage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 54-column rows of the valid snapshot files."""
    return staging.stage(_wh(spark, tables_dir).files())


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files that staging drops, with the reason."""
    return staging.rejects(_wh(spark, tables_dir).files())


# -- history loads ------------------------------------------------------------------------------

def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every snapshot file into a fresh history table and read it back (newest wins)."""
    wh = _wh(spark, tables_dir)
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    table.append_new(wh.staged())
    return table.read()


def _before_cutoff(wh: Warehouse) -> DataFrame:
    cutoff = F.lit(wh.settings.incremental_cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return wh.staged().where(F.col("landed_at") < cutoff)


def history_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two high-water-mark loads: files landed before the cutoff, then all files."""
    wh = _wh(spark, tables_dir)
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    table.append_newer_than_mark(_before_cutoff(wh))
    table.append_newer_than_mark(wh.staged())
    return table.read()


def history_upsert_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two keyed merge loads (before the cutoff, then all files); late files survive."""
    wh = _wh(spark, tables_dir)
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    table.merge(_before_cutoff(wh))
    table.merge(wh.staged())
    return table.read()


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every staged row to a history, compact it, and report the rows removed per month."""
    wh = _wh(spark, tables_dir)
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    table.append_rows(wh.staged())
    before = table.version()
    table.compact()
    return H.compaction_report(table, before, table.version()).orderBy("snapshot_month")


def history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the files of each landing month into the history as a version of its own."""
    wh = _wh(spark, tables_dir)
    month = F.trunc("landed_at", "month")
    # Parsed once; each month then reads its own partition.
    staged = materialize(wh.staged().withColumn("landed_month", month), f"{wh.work_dir}/staged", ["landed_month"])
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    rows, total = [], 0
    for (landed,) in wh.files().select(month.alias("month")).distinct().orderBy("month").collect():
        table.merge(staged.where(F.col("landed_month") == F.lit(landed)).drop("landed_month"))
        version = table.version()
        added, replaced = table.changes(version)
        total += added
        rows.append((version, landed, added, replaced, total))
    return spark.createDataFrame(
        rows, "version int, landed_month date, rows_added long, rows_replaced long, row_count long")


def evolve_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of files landed before the cutoff, then a batch that adds ``open_issues``.

    The batch is appended under the high-water-mark rule; earlier rows read the new column as
    0, and no column is removed or retyped.
    """
    wh = _wh(spark, tables_dir)
    table = H.HistoryTable(spark, f"{wh.work_dir}/history")
    table.append_newer_than_mark(_before_cutoff(wh))
    batch = staging.stage(wh.files(), keep_lineage=True, added={"open_issues": S.LONG})
    table.append_newer_than_mark(batch)
    return table.read().select(*S.HISTORY_COLUMNS, *table.extra_columns())


# -- current state and marts --------------------------------------------------------------------

def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot of each repository across all months (54 columns)."""
    return H.public_history(_wh(spark, tables_dir).current(shared=False))


def star_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the 10 repositories whose stars grew most since their previous month."""
    trend = _wh(spark, tables_dir, TREND_COLUMNS).trend()
    return M.star_growth_leaders(trend, 10).orderBy("snapshot_month", "growth_rank")


def repo_owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose owner or name spelling changed between snapshots (renames, case)."""
    snapshots = _wh(spark, tables_dir, ["id"]).staged().dropDuplicates([S.SOURCE_PATH])
    return H.name_changes(snapshots).orderBy("id", "first_fetched_at")


def repo_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state mart in consumer column order, written as a table."""
    wh = _wh(spark, tables_dir)
    return materialize(M.repo_latest(wh.current(shared=False)), f"{wh.work_dir}/repo_latest")


def repo_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ages, maturity, popularity and freshness of every current repository."""
    wh = _wh(spark, tables_dir, HEALTH_COLUMNS)
    health = M.repo_health(wh.current(shared=False), wh.settings.as_of)
    return materialize(health, f"{wh.work_dir}/repo_health")


def popularity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global popularity rank of every current repository."""
    wh = _wh(spark, tables_dir, RANK_COLUMNS)
    return M.popularity_ranking(wh.current(shared=False), wh.settings.as_of)


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic occurrence of each current repository."""
    return M.explode_topics(_wh(spark, tables_dir, TOPIC_COLUMNS).current(shared=False))


def language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language counts, totals, means, upper median, archived and stale counts."""
    wh = _wh(spark, tables_dir, LANGUAGE_COLUMNS)
    return materialize(M.language_summary(wh.current(shared=False), wh.settings.as_of),
                       f"{wh.work_dir}/language_summary")


def owner_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-owner-group counts, totals, archived and active counts and distinct languages."""
    wh = _wh(spark, tables_dir, OWNER_COLUMNS)
    return materialize(M.owner_summary(wh.current(shared=False), wh.settings.as_of),
                       f"{wh.work_dir}/owner_summary")


def topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-topic occurrence and distinct counts, star totals, mean and upper median."""
    wh = _wh(spark, tables_dir, TOPIC_COLUMNS)
    return materialize(M.topic_summary(wh.current(shared=False)),
                       f"{wh.work_dir}/topic_summary")


def publish_order(table: str) -> list:
    """The sort order in which a publish table is written and exported."""
    return sort_columns(next(c for c in S.CONTRACTS.values() if c.table == table))


def _published(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write a publish table in its order and return it read back in that order."""
    order = publish_order(name)
    return materialize(rows.orderBy(*order), f"{wh.work_dir}/{name}").orderBy(*order)


def site_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline KPIs over the current state."""
    wh = _wh(spark, tables_dir, KPI_COLUMNS)
    return _published(wh, "site_kpis", M.site_kpis(wh.current(), wh.settings.as_of))


def repo_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ranking of every current repository, sorted for export."""
    wh = _wh(spark, tables_dir, RANK_COLUMNS)
    return _published(wh, "repo_top", M.repo_top(wh.current(shared=False), wh.settings.as_of))


def repo_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot of each repository in each month, with score; sorted for export."""
    wh = _wh(spark, tables_dir, TREND_COLUMNS)
    return _published(wh, "repo_trend_monthly", wh.trend())


def publish_language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, LANGUAGE_COLUMNS)
    rows = M.language_summary(wh.current(shared=False), wh.settings.as_of)
    return _published(wh, "publish_language_summary", M.publish_summary(rows, "language"))


def publish_owner_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, OWNER_COLUMNS)
    rows = M.owner_summary(wh.current(shared=False), wh.settings.as_of)
    return _published(wh, "publish_owner_summary", M.publish_summary(rows, "owner_group"))


def publish_topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir, TOPIC_COLUMNS)
    rows = M.topic_summary(wh.current(shared=False))
    return _published(wh, "publish_topic_summary", M.publish_summary(rows, "topic"))


# -- past states --------------------------------------------------------------------------------

def _month_ends(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The changes of languages, owners and topics, and the figures of each month, written as tables."""
    periods = materialize(timeline.state_periods(wh.history()), f"{wh.work_dir}/state_periods")
    values = materialize(timeline.value_months(periods), f"{wh.work_dir}/value_months")
    return values, materialize(timeline.month_end_kpis(periods, values), f"{wh.work_dir}/month_end_kpis")


def repo_attribute_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each repository had its language, licence, archive flag, visibility and branch."""
    wh = _wh(spark, tables_dir, PERIOD_COLUMNS)
    return materialize(identity.attribute_periods(wh.history()), f"{wh.work_dir}/repo_attribute_periods")


def merge_renamed_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join each repository's snapshots under former and present names into one monthly history.

    Writes the history, the current state of merged repositories, its headline figures, and the rows without an id, which
    can't be merged, under ``out_dir`` (a fresh work folder by default).
    """
    wh = _wh(spark, tables_dir)
    out = out_dir or wh.work_dir
    columns = [*KPI_COLUMNS, "open_issues_count", "id", "full_name"]

    def rows(files: DataFrame, former: bool) -> DataFrame:
        return staging.stage(files, keep_lineage=True, columns=columns).withColumn("former", F.lit(former))

    staged = materialize(rows(wh.files(), False).unionByName(rows(read_table(spark, tables_dir, "former_name_files"), True)),
                         f"{out}/staged_names")
    materialize(staged.where("id = 0"), f"{out}/rows_without_id")
    merged = materialize(identity.merge_names(staged.where("id != 0")), f"{out}/merged_history")
    current = materialize(merged.where("is_current"), f"{out}/merged_current_state")
    materialize(M.site_kpis(current, wh.settings.as_of), f"{out}/merged_site_kpis")
    return materialize(identity.renamed_history(merged), f"{out}/renamed_history")


def month_end_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures at the end of every past month; missed repositories keep their last known row."""
    return _month_ends(_wh(spark, tables_dir, KPI_COLUMNS))[1].orderBy("snapshot_month")


def dominance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which languages, owners and topics held the most stars at the end of every past month."""
    return timeline.dominance_trend(*_month_ends(_wh(spark, tables_dir, KPI_COLUMNS)))


# -- dashboard queries --------------------------------------------------------------------------

def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot month: sums of stars, forks, watchers and open issues."""
    return M.monthly_totals(_wh(spark, tables_dir, TREND_COLUMNS).trend(), with_issues=True)


def overview_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot month: sums of stars, forks and watchers."""
    return M.monthly_totals(_wh(spark, tables_dir, TREND_COLUMNS).trend(), with_issues=False)


TOP_REPO_COLUMNS = ["popularity_rank", "repo_full_name", "primary_language", "stargazers_count",
                    "forks_count", "watchers_count", "repo_popularity_score"]


def _top_repos(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    wh = _wh(spark, tables_dir, RANK_COLUMNS)
    top = M.top_ranked(wh.current(shared=False), wh.settings.as_of, k, extra=["html_url", "description"])
    return M.repo_top_rows(top)


def overview_top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 best-ranked repositories."""
    k = DEFAULT.top_k["overview_top_repos"]
    return _top_repos(spark, tables_dir, k).select(*TOP_REPO_COLUMNS).orderBy("popularity_rank")


def repo_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best-ranked repositories with owner, URL and flags."""
    k = DEFAULT.top_k["repo_leaderboard"]
    return (_top_repos(spark, tables_dir, k)
            .select(*TOP_REPO_COLUMNS, "owner_login", "repo_url", "is_archived", "is_fork")
            .orderBy("popularity_rank"))


def top_repos_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 repositories with the most stars (ties by name)."""
    k = DEFAULT.top_k["top_repos_by_stars"]
    order = [F.col("stargazers_count").desc(), F.col("meta_full_name").asc()]
    current = _wh(spark, tables_dir, ["stargazers_count"]).current(shared=False)
    top = current.select("meta_full_name", "stargazers_count").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_by_stars"),
                      F.col("meta_full_name").alias("repo_full_name"), "stargazers_count")


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = DEFAULT.top_k["top_languages"]
    return (publish_language_summary(spark, tables_dir)
            .select("language", "repo_count", "total_stars", "avg_stars", "median_stars",
                    "total_forks", "stale_repo_count")
            .orderBy(F.col("total_stars").desc(), F.col("repo_count").desc(), F.col("language").asc())
            .limit(k))


def top_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = DEFAULT.top_k["top_owners"]
    return (publish_owner_summary(spark, tables_dir)
            .select("owner_group", "repo_count", "total_stars", "avg_stars", "total_forks",
                    "total_watchers", "active_repo_count", "archived_repo_count", "language_count")
            .orderBy(F.col("total_stars").desc(), F.col("repo_count").desc(), F.col("owner_group").asc())
            .limit(k))


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = DEFAULT.top_k["top_topics"]
    return (publish_topic_summary(spark, tables_dir)
            .select("topic", "repo_count", "repo_uniq_count", "total_stars", "avg_stars",
                    "median_stars", "total_forks", "total_watchers")
            .orderBy(F.col("total_stars").desc(), F.col("repo_uniq_count").desc(), F.col("topic").asc())
            .limit(k))


def recent_repo_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = DEFAULT.top_k["recent_repo_trends"]
    return (_wh(spark, tables_dir, TREND_COLUMNS).trend()
            .select("snapshot_month", "repo_full_name", "primary_language", "stargazers_count",
                    "forks_count", "watchers_count", "open_issues_count", "repo_popularity_score")
            .orderBy(F.col("snapshot_month").desc(), F.col("repo_full_name").asc())
            .limit(k))


def kpi_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and owner summary totals against the headline KPIs (two rows)."""
    wh = _wh(spark, tables_dir, OWNER_COLUMNS + KPI_COLUMNS)
    cur, as_of = wh.current(), wh.settings.as_of
    kpis = M.site_kpis(cur, as_of).select(
        F.struct("repo_count", "total_stars", "total_forks").alias("k")).scalar()
    zero = F.lit(0).cast("long")

    def totals(summary: DataFrame, source: str) -> DataFrame:
        return summary.agg(F.lit(source).alias("source"),
                           F.coalesce(F.sum("repo_count"), zero).alias("repo_count"),
                           F.coalesce(F.sum("total_stars"), zero).alias("total_stars"),
                           F.coalesce(F.sum("total_forks"), zero).alias("total_forks"))

    sums = totals(M.language_summary(cur, as_of), "language_summary").unionByName(
        totals(M.owner_summary(cur, as_of), "owner_summary"))
    out = sums.select("*", kpis["repo_count"].alias("kpi_repo_count"),
                      kpis["total_stars"].alias("kpi_total_stars"),
                      kpis["total_forks"].alias("kpi_total_forks"))
    agrees = ((F.col("repo_count") == F.col("kpi_repo_count"))
              & (F.col("total_stars") == F.col("kpi_total_stars"))
              & (F.col("total_forks") == F.col("kpi_total_forks")))
    return out.select("source", F.col("repo_count").cast("long"), F.col("total_stars").cast("long"),
                      F.col("total_forks").cast("long"), "kpi_repo_count", "kpi_total_stars",
                      "kpi_total_forks", F.coalesce(agrees, F.lit(False)).alias("agrees"))
