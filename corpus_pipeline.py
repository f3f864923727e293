"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and works on everything that the stage before it kept.
``run`` writes each result as Parquet in shared storage and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repolens.llm.decontamination import drop_contaminated
from repolens.llm.exact_dedup import drop_duplicates
from repolens.llm.frames import stored
from repolens.llm.ngram_join import one_of_each_class
from repolens.llm.packing import pack_documents
from repolens.llm.quality import drop_low_grades
from repolens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are probably of good quality and not toxic."""
    return drop_low_grades(docs, read_table(spark, tables_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, each with its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_content),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
