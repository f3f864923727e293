"""Exact duplicates found by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, every range is sorted (spilling to disk
when it has to), and equal texts end up next to each other, where a window compares them in full.

The range key is the text's first characters, its SHA-256 and a slice number rather than the
whole text: the splitters that Spark samples to the driver then stay small, however long the
texts are.  The slice is 0 for all but the few texts that make up a large share of the table.
Their copies are dealt over ``SLICES`` slices, so that no task has to hold such a group, and the
groups' totals (at most ``1 / HOT_SHARE`` rows) are joined back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.frames import as_struct, whole_text

HOT_SHARE = 0.002
SLICES = 256
HEAD_CHARS = 16


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    normalise: Callable[[Column], Column] | None = None,
                    keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: ``row, keep_id, group_size, kept, text_sha256``.

    ``row`` is the input row as a struct.  Of rows whose normalised texts are identical, the one
    with the smallest (or ``keep="largest"``) id is kept.  A null text counts as empty, a null id
    comes after all others, and of rows that repeat an id and its text just one is kept.  An
    empty table gives an empty result.
    """
    def text_of(row: Column) -> Column:
        text = whole_text(row)
        return normalise(text) if normalise else text

    text = text_of(docs[text_col])
    rows = docs.select(as_struct(docs), F.substring(text, 1, HEAD_CHARS).alias("head"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), docs[id_col].alias("id"))
    hot = [bytes(x) for x in rows.stat.freqItems(["digest"], HOT_SHARE).first()[0] or []]
    is_hot = F.col("digest").isin(hot) if hot else F.lit(False)
    best = F.min if keep == "smallest" else F.max
    hot_groups = (rows.where(is_hot).groupBy("digest")
                  .agg(best("id").alias("hot_id"), F.count(F.lit(1)).alias("hot_size")))

    ranged = (rows.withColumn("slice", F.when(is_hot, F.pmod(F.xxhash64("id"), F.lit(SLICES)))
                              .otherwise(F.lit(0)))
              .repartitionByRange("head", "digest", "slice")
              .withColumn("body", text_of(F.col(f"row.{text_col}"))))
    equal = Window.partitionBy("head", "digest", "slice", "body")
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    marked = (ranged.withColumn("place", F.row_number().over(equal.orderBy(order)))
              .withColumn("first_id", F.first("id").over(equal.orderBy(order)))
              .withColumn("size", F.count(F.lit(1)).over(equal))
              .drop("body", "head"))
    keep_id = F.when(F.col("hot_size").isNull(), F.col("first_id")).otherwise(F.col("hot_id"))
    return (marked.join(F.broadcast(hot_groups), "digest", "left")
            .select("row", keep_id.alias("keep_id"),
                    F.coalesce("hot_size", "size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with the columns of ``docs``."""
    return mark_duplicates(docs, **options).where("kept").select("row.*")
