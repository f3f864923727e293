"""The landed snapshot files.

A snapshot file is one indented JSON object ``{"_meta": {...}, "data": {...}}`` written by the
fetch job under ``extract_date=YYYY-MM-01/owner=O/repo=R/O__R__<stamp>.json``.  The warehouse
sees the landing area as a table of ``(path, body, landed_at)`` rows, one per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.tables import read_table


def snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files").select("path", "body", "landed_at")


def raw_snapshot_scan(files: DataFrame) -> DataFrame:
    """Each landed file as one string, exactly as stored (nothing parsed, no path columns)."""
    return files.select(F.col("body").alias("json"))


def read_landing_text(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing folder of ``.json`` files as ``(path, body, landed_at)``.

    Files are read whole (``wholetext``); the path is made relative to ``root`` and
    ``landed_at`` is the file's modification time.  Partition values are never inferred
    from the folder names, so an owner named ``007`` stays text.
    """
    root = root.rstrip("/")
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
          .text(root, wholetext=True)
          .select(F.col("value").alias("body"),
                  F.col("_metadata.file_path").alias("abs_path"),
                  F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")))
    rel = F.regexp_extract("abs_path", r"(extract_date=.*)$", 1)
    return df.select(rel.alias("path"), "body", "landed_at")
