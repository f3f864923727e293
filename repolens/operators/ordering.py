"""Numbering rows 1..n in a total order without funnelling them through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single partition.  Here
the rows are instead range-partitioned on the order (balanced by sampling, so a value shared by
many rows is split by the tie-breaking columns), every range is
sorted and pinned by a checkpoint, and per-partition counts (one row per partition) give each
partition the offset to add to its rows' places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import shared_root, shuffle_parallelism


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = position (1-based, bigint) of each row in ``order``.

    ``order`` must be a total order (its last columns unique) for the numbering to be
    deterministic.  ``partitions`` fixes the number of ranges; by default the session's
    shuffle partitions are used and adaptive execution may merge small ones.
    """
    spark = df.sparkSession
    shared_root(spark)
    # Without a fixed count, adaptive execution may merge neighbouring ranges; merged ranges
    # are still contiguous, so partition ids stay in order.
    ranged_input = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # An increasing id holds the partition above its lower 33 bits and the row's place in them.
    ranged = (ranged_input.sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_id", 33)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over at most ``n`` rows.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + place).cast("long"))
            .drop("_part", "_offset", "_id"))


def number_within(df: DataFrame, groups: list[str], order: list[Column], name: str) -> DataFrame:
    """Add column ``name`` = position (1-based, bigint) of each row in ``order`` within its group.

    All rows are numbered by group and ``order`` across tasks, so a group can be larger than a task; each
    group's first number is then taken off.
    """
    numbered = number_rows(df, [*map(F.col, groups), *order], "_place")
    first = numbered.groupBy(*groups).agg(F.min("_place").alias("_first"))
    return numbered.join(first, groups).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def max_before(df: DataFrame, order_col: str, value_col: str, name: str,
               buckets: int | None = None) -> DataFrame:
    """For each distinct ``order_col`` value: max of ``value_col`` over rows with a smaller one.

    Rows are first reduced to one per order value (partial aggregation, so a value shared by
    many rows costs nothing extra).  Order values are then cut into quantile buckets whose
    bounds (at most ``buckets`` numbers) come from ``approxQuantile``; a window per bucket
    gives the running max inside it and a window over the per-bucket maxima (one row per
    bucket) gives the max of all earlier buckets.  Returns ``(order_col, name)``.
    """
    spark = df.sparkSession
    n = buckets or shuffle_parallelism(spark)
    per = df.groupBy(order_col).agg(F.max(value_col).alias("_m"))
    key = F.unix_micros(F.col(order_col).cast("timestamp")) if dict(per.dtypes)[order_col].startswith(
        "timestamp") else F.col(order_col).cast("double")
    per = per.withColumn("_k", key.cast("double"))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(per.approxQuantile("_k", probs, 0.001))) if probs else []
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    per = per.withColumn("_b", F.size(F.filter(bound_arr, lambda b: b <= F.col("_k"))))
    bucket_max = per.groupBy("_b").agg(F.max("_m").alias("_bm"))
    earlier_buckets = bucket_max.select(
        "_b", F.max("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"))
    within = F.max("_m").over(Window.partitionBy("_b").orderBy("_k")
                              .rowsBetween(Window.unboundedPreceding, -1))
    return (per.withColumn("_within", within)
            .join(F.broadcast(earlier_buckets), "_b", "left")
            .select(order_col, F.greatest("_within", "_before_bucket").alias(name)))
