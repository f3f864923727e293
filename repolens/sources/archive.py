"""An archive of landed snapshot files: many small files packed into one table by extract date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens import schemas as S
from repolens.sources.files import has_partitions

EXTRACT_DATE = "extract_date"


def extract_date(path: Column) -> Column:
    """The text between ``extract_date=`` at the start of a path and the next '/', else ''."""
    return F.regexp_extract(path, f"^{EXTRACT_DATE}=([^/]*)", 1)


class SnapshotArchive:
    """The archive at ``path``: one row ``path, body, landed_at`` per file, whatever its body holds.

    Files are only ever added, each once.  A run that stops half-way can be repeated: files that it had archived are
    skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _rows(self) -> DataFrame:
        # A fixed schema keeps dates as the text they were; Spark stores an empty one as null.
        schema = T.StructType([*S.SNAPSHOT_FILES_SCHEMA.fields, T.StructField(EXTRACT_DATE, T.StringType())])
        if not has_partitions(self.spark, self.path, EXTRACT_DATE):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def files(self) -> DataFrame:
        """The archived files, in the form in which landed files are read."""
        return self._rows().select(*S.SNAPSHOT_FILES_SCHEMA.names)

    def add(self, landed: DataFrame) -> None:
        """Archive the files that aren't there yet, reading only the extract dates at hand."""
        new = landed.select(*S.SNAPSHOT_FILES_SCHEMA.names, extract_date(F.col("path")).alias(EXTRACT_DATE))
        # One value a month.
        dates = [r[0] for r in new.select(EXTRACT_DATE).distinct().collect()]
        at = F.col(EXTRACT_DATE)
        there = self._rows().where(at.isin(dates) | (at.isNull() if "" in dates else F.lit(False)))
        rows = new.join(there.select("path"), "path", "left_anti").dropDuplicates(["path"])
        rows.hint("rebalance", at).write.mode("append").partitionBy(EXTRACT_DATE).parquet(self.path)

    def report(self, listed: DataFrame) -> DataFrame:
        """Per extract date: files listed, files in the archive and the length of their bodies in UTF-8."""
        kept = self._rows().groupBy(F.coalesce(EXTRACT_DATE, F.lit("")).alias(EXTRACT_DATE)).agg(
            F.count(F.lit(1)).alias("files_kept"), F.sum(F.octet_length("body")).cast("long").alias("body_bytes"))
        return (listed.groupBy(extract_date(F.col("path")).alias(EXTRACT_DATE)).agg(F.count(F.lit(1)).alias("files_listed"))
                .join(kept, EXTRACT_DATE).select(EXTRACT_DATE, "files_listed", "files_kept", "body_bytes"))
