"""Reading the input tables of the warehouse and materializing derived tables.

Inputs are Parquet tables named after what they hold (``snapshot_files``, ``url_catalog``,
``fetch_outcomes``, ``search_responses``, ``search_candidates``, ``releases``,
``release_files``) inside one folder.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` in full and return the table as read back.

    Reading back cuts the lineage: later consumers scan the written files instead of
    recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out
