"""Monthly repository history: newest fetch per key, current state, and the stored table.

The history is a Parquet table partitioned by ``meta_snapshot_month``, with numbered versions.  Three
load rules are offered: append-only (a key's incoming winner is appended when it beats the stored
one), the high-water mark (only rows newer than everything stored), and a keyed merge after which the
touched months hold one row per key.  Reads keep the newest fetch per ``(meta_snapshot_month, meta_owner, meta_repo)``
(ties by the greater source path), so every rule reads back one row per key.

"Newest per key" is a ``row_number() == 1`` window.  Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so a repository holding a large share of all rows
leaves one row per map task instead of all of them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens import schemas as S
from repolens.sources import files
from repolens.sources.versions import VersionLog

MONTH = "meta_snapshot_month"
# A merge adds a folder to each month it touches.  It rewrites a month that has this many, so that reads stay fast.
MERGED_FOLDERS = 16


def newest_first() -> list:
    """Newest fetch first, ties by the greater source path."""
    return [F.col("meta_fetched_at").desc(), F.col(S.SOURCE_PATH).desc()]


def newest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def history_rows(staged: DataFrame) -> DataFrame:
    """One row per repository and month: the newest fetch, ties by greater source path."""
    return newest_per_key(staged, S.HISTORY_KEY, newest_first())


def current_rows(history: DataFrame) -> DataFrame:
    """Newest history row of each ``meta_full_name`` across all months."""
    return newest_per_key(history, ["meta_full_name"], newest_first())


def name_changes(snapshots: DataFrame) -> DataFrame:
    """Repositories (by API id) seen under more than one name in ``snapshots``.

    One row per id and spelling: first and last fetch under that spelling, its snapshot
    count, and how many spellings the id has.  Rows are aggregated per (id, name) first, so
    the window per id sees only a repository's few spellings.
    """
    names = (snapshots.where(F.col("id") != 0)
             .groupBy("id", "meta_full_name")
             .agg(F.min("meta_fetched_at").alias("first_fetched_at"),
                  F.max("meta_fetched_at").alias("last_fetched_at"),
                  F.count(F.lit(1)).alias("snapshots")))
    per_id = Window.partitionBy("id")
    return (names.withColumn("names_for_id", F.count(F.lit(1)).over(per_id))
            .where(F.col("names_for_id") > 1)
            .select("id", "meta_full_name", "first_fetched_at", "last_fetched_at", "snapshots",
                    "names_for_id"))


def public_history(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 54 history columns in table order (plus ``extra``), without lineage columns."""
    return df.select(*S.HISTORY_COLUMNS, *(extra or []))


def _default_for(dtype) -> F.Column:
    if dtype.typeName() in ("long", "integer", "short", "byte", "double", "float", "decimal"):
        return F.lit(0).cast(dtype)
    if dtype.typeName() == "boolean":
        return F.lit(False)
    if dtype.typeName() == "string":
        return F.lit("")
    if dtype.typeName() == "array":
        return F.array().cast(dtype)
    return F.lit(None).cast(dtype)


def _with_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with fetch time and source path of their key's newest stored row (null without one), and
    whether they beat it: a greater fetch time, or an equal one with a greater source path."""
    best = history_rows(stored).select(*S.HISTORY_KEY, F.col("meta_fetched_at").alias("_s_ts"),
                                       F.col(S.SOURCE_PATH).alias("_s_path"))
    ts, path = F.col("meta_fetched_at"), F.col(S.SOURCE_PATH)
    wins = (F.col("_s_ts").isNull() | (ts > F.col("_s_ts"))
            | ((ts == F.col("_s_ts")) & (path > F.col("_s_path"))))
    return rows.join(best, S.HISTORY_KEY, "left").withColumn("_wins", wins)


def _winners(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows of ``batch`` that beat their key's newest stored row."""
    return batch if stored is None else _with_stored(batch, stored).where("_wins").select(*batch.columns)


class HistoryTable:
    """The stored history at ``path``, as numbered versions.

    Each write adds a folder ``load=<id>`` of Parquet files by month and never changes it.  A version lists the
    folders of each month, and how many of them merged loads have left with one row per key: among those, only a key's
    newest row counts.  It is published as one small file that readers follow, so a write that stops half-way
    changes nothing, and earlier versions can still be read.  Several writers can work at a time: one that rewrites
    months starts again if another has changed them in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.versions = VersionLog(spark, self.path)

    # -- reading ------------------------------------------------------------------------------
    def version(self) -> int:
        """Number of the newest version, 0 before the first load."""
        return self.versions.latest()

    def _content(self, version: int | None = None) -> dict:
        """The folders of each month and the added columns of a version (the newest by default)."""
        version = self.version() if version is None else version
        return {"months": {}, "added": {}, "merged": {}} | (self.versions.read(version) if version else {})

    def stored(self, version: int | None = None) -> DataFrame | None:
        """All stored rows of a version (the newest by default), or None without any.

        Columns added by later loads read as their type's default (0, '', false, empty list) in
        older rows.  Rows that a merge has replaced are left out.
        """
        content = self._content(version)
        months, merged = content["months"], content["merged"]
        one_per_key = self._rows_of(content | {"months": {m: months[m][:n] for m, n in merged.items()}})
        others = self._rows_of(content | {"months": {m: of_month[merged.get(m, 0):] for m, of_month in months.items()}})
        if one_per_key is None:
            return others
        return history_rows(one_per_key) if others is None else history_rows(one_per_key).unionByName(others)

    def _rows_of(self, content: dict, months: list[str] | None = None) -> DataFrame | None:
        folders = [f"{self.path}/{folder}/{MONTH}={month}" for month, of_month in content["months"].items()
                   for folder in of_month if months is None or month in months]
        if not folders:
            return None
        added = T.StructType([T.StructField.fromJson(f) for f in content["added"].values()])
        schema = T.StructType([*S.HISTORY_SCHEMA.fields, *added.fields, T.StructField(S.SOURCE_PATH, T.StringType())])
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        cols = [F.coalesce(F.col(f.name), _default_for(f.dataType)).alias(f.name) for f in added]
        return df.select(*S.HISTORY_COLUMNS, *cols, S.SOURCE_PATH)

    def extra_columns(self) -> list[str]:
        return list(self._content()["added"])

    def read(self, lineage: bool = False, version: int | None = None) -> DataFrame:
        """Newest row per key, none before the first load; ``lineage`` keeps ``source_path``."""
        df = self._rows_of(self._content(version))
        if df is None:
            schema = T.StructType([*S.HISTORY_SCHEMA.fields, T.StructField(S.SOURCE_PATH, T.StringType())])
            df = self.spark.createDataFrame([], schema)
        rows = history_rows(df)
        return rows if lineage else rows.drop(S.SOURCE_PATH)

    def high_water_mark(self) -> dt.datetime | None:
        """Greatest stored fetch time; only the newest month is scanned."""
        content = self._content()
        if not content["months"]:
            return None
        return self._rows_of(content, [max(content["months"])]).agg(F.max("meta_fetched_at")).first()[0]

    def changes(self, version: int) -> tuple[int, int]:
        """Keys that a version has and the one before lacks, and keys whose row comes from another file."""
        before, after = self._content(version - 1), self._content(version)
        # Rows in folders that both versions have are the same in both.
        written = {m: [f for f in folders if f not in before["months"].get(m, [])] for m, folders in after["months"].items()}
        new = self._rows_of(after | {"months": written})
        if new is None:
            return 0, 0
        new = history_rows(new.select(*S.HISTORY_KEY, "meta_fetched_at", S.SOURCE_PATH))
        old = self._rows_of(before, [m for m, folders in written.items() if folders])
        if old is None:
            return new.count(), 0
        row = _with_stored(new, old).agg(
            F.count_if(F.col("_s_ts").isNull()),
            F.count_if(F.col("_wins") & (F.col("_s_path") != F.col(S.SOURCE_PATH)))).first()
        return row[0], row[1]

    # -- load log -----------------------------------------------------------------------------
    @property
    def _log_path(self) -> str:
        # A folder starting with '_' is not read as part of the table.
        return f"{self.path}/_loads"

    def loaded_paths(self) -> DataFrame:
        """``path`` of every file that a recorded load has considered."""
        if not files.exists(self.spark, self._log_path):
            return self.spark.createDataFrame([], "path string")
        return self.spark.read.schema("path string").parquet(self._log_path)

    def new_files(self, landed: DataFrame) -> DataFrame:
        """The files that no recorded load has considered, whenever they landed.

        A file considered before was loaded or can no longer change the history, because every
        load rule is idempotent.  Skipping it keeps a monthly load proportional to the new files.
        """
        return landed.join(self.loaded_paths(), "path", "left_anti").select(*landed.columns)

    def record_load(self, landed: DataFrame) -> None:
        """Record that ``landed`` has been loaded (after the load itself has committed)."""
        landed.select("path").distinct().write.mode("append").parquet(self._log_path)

    # -- writing ------------------------------------------------------------------------------
    def _write(self, rows: DataFrame, folder: str) -> dict:
        """Write rows to a new folder of the table; returns its months and added columns."""
        rows = rows.drop("landed_at")
        known = {*S.HISTORY_COLUMNS, S.SOURCE_PATH}
        # Each month's rows meet in as few tasks as their size allows, which keeps files large.
        (rows.hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(f"{self.path}/{folder}"))
        return {"months": {m: [folder] for m in files.partitions(self.spark, f"{self.path}/{folder}", MONTH)},
                "added": {f.name: f.jsonValue() for f in rows.schema if f.name not in known}}

    def _append(self, rows: DataFrame) -> None:
        """Publish a version with ``rows`` besides those of the newest version, whichever that is by then."""
        new = self._write(rows, f"load={uuid.uuid4().hex}")
        while True:
            version = self.version()
            content = self._content(version)
            for month, folders in new["months"].items():
                content["months"][month] = content["months"].get(month, []) + folders
            content["added"] |= new["added"]
            if self.versions.publish(version + 1, content):
                return

    def _resolve(self, rows_from: Callable[[dict, list[str]], DataFrame | None], months: list[str] | None = None,
                 rewritten: Callable[[dict, str], bool] = lambda base, month: True) -> None:
        """Publish a version in which some months (all by default) hold one row per key.

        ``rows_from(newest version, rewritten months)`` stands in place of the months that are ``rewritten`` and
        is added to the others.  Starts again from the newest version when the former have changed meanwhile.
        """
        while True:
            base = self._content()
            resolved = list(base["months"]) if months is None else months
            replaced = [m for m in resolved if rewritten(base, m)]
            rows = rows_from(base, replaced)
            new = self._write(rows, f"load={uuid.uuid4().hex}") if rows is not None else {"months": {}, "added": {}}
            while True:
                version = self.version()
                content = self._content(version)
                if any(content["months"].get(m) != base["months"].get(m) for m in replaced):
                    break
                for month, folders in new["months"].items():
                    kept = [] if month in replaced else content["months"].get(month, [])
                    content["months"][month] = kept + folders
                content["added"] |= new["added"]
                content["merged"] |= {m: len(content["months"][m]) for m in resolved if m in content["months"]}
                if self.versions.publish(version + 1, content):
                    return

    def append_newer_than_mark(self, staged: DataFrame) -> dt.datetime:
        """High-water-mark load: append staged rows strictly newer than every stored row.

        Rows at or before the mark (late files, equal fetch times) are not loaded.  Returns
        the mark used (the epoch before the first load).
        """
        mark = self.high_water_mark() or dt.datetime(1970, 1, 1)
        self._append(staged.where(F.col("meta_fetched_at") > F.lit(mark).cast("timestamp_ntz")))
        return mark

    def append_rows(self, staged: DataFrame) -> None:
        """Append every staged row as it is; repeats and superseded rows resolve on read."""
        self._append(staged)

    def append_new(self, staged: DataFrame) -> None:
        """Append-only load: each key's incoming winner is appended when it beats the stored
        winner (greater fetch time, or equal with a greater source path).

        Reloading the same files appends nothing; superseded rows stay stored and resolve on
        read.  Only the months present in the batch are read back.
        """
        if not self._content()["months"]:
            self._append(history_rows(staged))
            return
        with self._batch(staged) as (batch, months):
            self._append(_winners(batch, self._rows_of(self._content(), months)))

    def merge(self, staged: DataFrame) -> None:
        """Keyed merge: the months touched by the batch then hold one row per key, the newest of
        stored and incoming rows.

        Only the incoming rows that replace a stored one or have a new key are written, so a few late files
        don't rewrite the months that they belong to.  Replaying a batch, or merging batches in another order,
        gives the same table.
        """
        with self._batch(staged) as (batch, months):
            def merged(base: dict, crowded: list[str]) -> DataFrame:
                rows = _winners(batch, self._rows_of(base, months))
                stored = self._rows_of(base, crowded)
                return rows if stored is None else history_rows(stored.unionByName(rows, allowMissingColumns=True))

            self._resolve(merged, months, lambda base, m: len(base["months"].get(m, [])) >= MERGED_FOLDERS)

    def compact(self, months: list[str] | None = None) -> None:
        """Rewrite months (``'YYYY-MM-01'``, all by default) to one row per key.

        Append-only loads keep superseded rows; compaction drops them without changing what
        the table reads as.
        """
        def compacted(base: dict, rewritten: list[str]) -> DataFrame | None:
            rows = self._rows_of(base, rewritten)
            return None if rows is None else history_rows(rows)

        self._resolve(compacted, months)

    @contextmanager
    def _batch(self, staged: DataFrame) -> Iterator[tuple[DataFrame, list[str]]]:
        """The batch's newest row per key and its months.

        A batch is used several times, so it is written beside the table for as long as that takes, and
        the raw files are parsed once.
        """
        folder = f"{self.path}/_batches/{uuid.uuid4().hex}"
        rows = history_rows(staged.drop("landed_at"))
        # Not by month: each task would write a small file for every month.
        rows.write.parquet(folder)
        batch = self.spark.read.schema(rows.schema).parquet(folder)
        try:
            yield batch, sorted(m for (m,) in batch.select(F.col(MONTH).cast("string")).distinct().collect())
        finally:
            files.delete_own(self.spark, folder)


def compaction_report(table: HistoryTable, before: int, after: int) -> DataFrame:
    """Rows of each month in two versions of a table: ``snapshot_month, rows_before, rows_after, rows_removed``."""
    def counts(version: int, name: str) -> DataFrame:
        rows = table.stored(version)
        if rows is None:
            return table.spark.createDataFrame([], f"snapshot_month date, {name} long")
        return rows.groupBy(F.col(MONTH).alias("snapshot_month")).agg(F.count(F.lit(1)).alias(name))

    return (counts(before, "rows_before").join(counts(after, "rows_after"), "snapshot_month", "left").fillna(0)
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))
