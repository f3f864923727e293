"""Streaming loads of snapshot files into the history table.

Landed files are read with the file stream source and each micro-batch is staged and written
in ``foreachBatch``.  The checkpoint records which files were processed, so a restarted query
resumes and a second run over the same checkpoint reads nothing.  Both batch writers are
idempotent, so a micro-batch replayed after a failure adds nothing:

* ``append`` applies the high-water-mark rule in landing order: a row is kept when its fetch
  time is later than every row already in the history and every row of the same batch that
  landed earlier.
* ``upsert`` merges by repository and month, keeping the newest fetch whatever the arrival
  order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import schemas as S
from repolens.operators import staging
from repolens.operators.history import HistoryTable
from repolens.operators.ordering import max_before
from repolens.session import new_work_dir, use_utc

EPOCH = dt.datetime(1970, 1, 1)


def append_in_landing_order(table: HistoryTable, files: DataFrame) -> None:
    """High-water-mark append of one batch of files, applied in landing order.

    A first pass over the files reads only their fetch times, for the greatest one before each landing.
    """
    mark = table.high_water_mark() or EPOCH
    times = staging.stage(files, keep_lineage=True, columns=[])
    prior = max_before(times, "landed_at", "meta_fetched_at", "_prior")
    limit = F.greatest(F.col("_prior"), F.lit(mark).cast("timestamp_ntz"))
    table.append_rows(staging.stage(files, keep_lineage=True).join(prior, "landed_at", "left")
                      .where(F.col("meta_fetched_at") > limit).drop("_prior"))


def upsert(table: HistoryTable, files: DataFrame) -> None:
    """Keyed merge of one batch of files into the history."""
    table.merge(staging.stage(files, keep_lineage=True))


def snapshot_stream(spark: SparkSession, source_dir: str, file_glob: str = "snapshot_files.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed snapshot file rows ``(path, body, landed_at)`` from Parquet files."""
    reader = spark.readStream.schema(S.SNAPSHOT_FILES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream(spark: SparkSession, source_dir: str, history_path: str, checkpoint: str,
               mode: str = "append", file_glob: str = "snapshot_files.parquet") -> HistoryTable:
    """Process every file available now into the history, then stop."""
    use_utc(spark)
    table = HistoryTable(spark, history_path)
    writer = append_in_landing_order if mode == "append" else upsert
    query = (snapshot_stream(spark, source_dir, file_glob).writeStream
             .foreachBatch(lambda batch, _id: writer(table, batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def _stream_job(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    work = new_work_dir(spark, f"stream-{mode}")
    table = run_stream(spark, tables_dir, f"{work}/history", f"{work}/checkpoint", mode)
    return table.read()


def history_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming high-water-mark load of all snapshot files; the history read back."""
    return _stream_job(spark, tables_dir, "append")


def history_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming keyed merge of all snapshot files; the history read back."""
    return _stream_job(spark, tables_dir, "upsert")
