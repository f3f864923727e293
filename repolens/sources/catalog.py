"""The repository URL catalog: one row per data line, numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.columns import strip_unicode_space
from repolens.operators.ordering import number_rows


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """Stripped, non-blank catalog entries ``(line_no, url)``; repeats keep their own line."""
    url = strip_unicode_space(F.col("url"))
    return (catalog.select("line_no", url.alias("url"))
            .where(F.col("url").isNotNull() & (F.col("url") != "")))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered catalog CSV file (column ``url``) as ``(line_no, url)``.

    Rows keep their file order: each row gets an increasing id in file order (split index in
    the high bits), and the distributed numbering turns those ids into line numbers 1..n.
    CRLF and LF line endings are both read.
    """
    rows = (spark.read.option("header", "true").option("multiLine", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema("url string").csv(path)
            .withColumn("_pos", F.monotonically_increasing_id()))
    return number_rows(rows, [F.col("_pos").asc()], "line_no").select("line_no", "url")
