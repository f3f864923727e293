"""Removal of lines that many documents repeat.

The index of lines is a set of sorted runs, held in levels.  A run has, for each line, the number of documents
that hold it and the one with the largest id.  Documents arrive in batches.  A batch is anti-joined with the
lines that the runs show to be repeated already, and the others are added as a run of its own.  Whenever a level has
``fanout`` runs they are merged into one run of the next level, which adds up their counts.

Lines are known by two independent 64-bit hashes, which together make chance matches between
different lines negligible at any corpus size.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.frames import ASCII_SPACE, ascii_lower, stored, whole_text
from repolens.session import new_work_dir
from repolens.sources.tables import materialize
from repolens.sources.versions import VersionLog

KEY = ["h1", "h2"]


class LineRuns:
    """Levelled sorted runs of ``h1, h2, n_docs, holder`` in ``folder``.

    A line counts as repeated from ``min_docs`` documents on.  Opening the folder again goes on with its runs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 3, min_docs: int = 5):
        self.spark = spark
        self.folder = (folder or new_work_dir(spark, "line-runs")).rstrip("/")
        self.fanout, self.min_docs = fanout, min_docs
        self.versions = VersionLog(spark, self.folder)
        latest = self.versions.latest()
        self.levels: list[list[str]] = self.versions.read(latest)["levels"] if latest else [[]]

    def runs(self) -> list[DataFrame]:
        return [self._read(name) for level in self.levels for name in level]

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _write(self, lines: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        materialize(lines.repartitionByRange(*KEY).sortWithinPartitions(*KEY), f"{self.folder}/{name}")
        return name

    def add(self, lines: DataFrame) -> None:
        """Add the lines ``h1, h2, doc_id`` of documents that no earlier batch had."""
        own = (lines.select(*KEY, "doc_id").distinct().groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("holder")))
        for run in self.runs():
            # More documents change nothing for a line that is repeated, unless one has a larger id.
            known = run.where(F.col("n_docs") >= self.min_docs).select(*KEY, F.col("holder").alias("largest"))
            own = own.alias("l").join(known.alias("r"), (F.col("l.h1") == F.col("r.h1")) & (F.col("l.h2") == F.col("r.h2"))
                                      & F.coalesce(F.col("l.holder") <= F.col("r.largest"), F.col("l.holder").isNull()), "left_anti")
        self.levels[0].append(self._write(own))
        self._compact()
        self.versions.publish(self.versions.latest() + 1, {"levels": self.levels})

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def _compact(self) -> None:
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged = self._write(self._merged([self._read(name) for name in self.levels[level]]))
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    def repeated(self) -> DataFrame:
        """``h1, h2, holder`` of the repeated lines; ``holder`` is the largest id that holds the line."""
        return self._merged(self.runs()).where(F.col("n_docs") >= self.min_docs).select(*KEY, "holder")


def long_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Each line whose key has ``min_chars`` code points: ``doc_id, body, pos, h1, h2``.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    ``body`` is a hash of the whole text, which tells apart rows that repeat an id.
    """
    text = whole_text(docs[text_col])
    lines = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("body"),
                        F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    key = ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))
    return (lines.select("doc_id", "body", "pos", key.alias("key"))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "body", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop the lines found in ``min_docs`` documents, except in the largest id holding them.

    Returns per row of ``docs``: ``doc_id, n_lines, n_dropped, kept_text``.  A null or empty text
    is one empty line.  Rows that repeat an id count as one document; rows without an id count as
    one document below all others.  Batches run from the largest ids to the smallest, so once a line is
    repeated, later batches needn't add it.
    """
    spark = docs.sparkSession
    lines = stored(long_lines(docs, id_col, text_col, min_chars), "long-lines")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns(spark, min_docs=min_docs)
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        part = lines
        if high is not None:
            part = part.where((F.col("doc_id") <= high) | F.col("doc_id").isNull())
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        runs.add(part)

    dropped = (lines.join(stored(runs.repeated(), "repeated-lines"), KEY)
               .where(~F.col("doc_id").eqNullSafe(F.col("holder")))
               .groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("pos")).alias("drops")))
    text = whole_text(docs[text_col])
    rows = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("body"))
    marked = (rows.alias("d").join(stored(dropped, "dropped-lines").alias("x"),
                                   F.col("d.doc_id").eqNullSafe(F.col("x.doc_id"))
                                   & (F.col("d.body") == F.col("x.body")), "left")
              .select("d.doc_id", "d.text", "x.drops"))
    # The lines between two dropped ones stay together, so a text is rebuilt in one pass.  The
    # one-element array makes the split lines a lambda variable, which is evaluated once.
    kept = F.expr(r"""transform(array(split(text, '\n', -1)), lines -> concat_ws('\n', flatten(zip_with(
        concat(array(0), transform(drops, p -> p + 1)), concat(drops, array(size(lines))),
        (start, stop) -> slice(lines, start + 1, stop - start)))))[0]""")
    return marked.select(
        "doc_id", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))
