"""The corpus operators applied to whole input tables.

Each function takes the session and the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    decontamination,
    exact_dedup,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    quality,
    ranked_search,
    secret_scan,
    suffix_model,
    token_alignment,
    token_counts,
    warc,
)
from repolens.llm.frames import stored
from repolens.sources.tables import read_table


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the long lines that five or more documents share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with identical texts; the newest (largest id) of each group stays."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return (exact_dedup.mark_duplicates(docs, keep="largest")
            .select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name or contain."""
    return license_scan.scan_licences(read_table(spark, tables, "documents"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, access keys and other secrets in documents, as counts and spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables, "documents"))
    base = ["assign", "access", "hex"]

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")

    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(text_of(F.filter(spans, lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
                        text_of(spans).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file; without it, the byte-level one in ``TOKENIZER_DIR`` is used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), tokenizer)
    placed = packing.place_pieces(stored(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word runs."""
    return ngram_join.similarity_classes(read_table(spark, tables, "documents"))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document's text is under a model of the other documents' words."""
    return suffix_model.score_documents(read_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item or a long excerpt of one, up to small edits."""
    return decontamination.find_passages(read_table(spark, tables, "documents"),
                                         read_table(spark, tables, "benchmark"))


def quality_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grades of all documents, learned from the judgements on some of them."""
    return quality.grade_documents(read_table(spark, tables, "documents"),
                                   quality.ratings_of(read_table(spark, tables, "labels")), top=2, select=2)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Web pages after a round trip through WARC archives."""
    return warc.archive_round_trip(read_table(spark, tables, "pages"))


def token_counts_of_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1024 tokens.

    ``tokenizer`` is a tokenizer file; without it, the byte-level one in ``TOKENIZER_DIR`` is used.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer)


def documents_by_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(ranked_search.index_documents(read_table(spark, tables, "documents")), "search-index")
    return ranked_search.search(index, ranked_search.query_terms(read_table(spark, tables, "benchmark")))


def aligned_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``folder`` holds the tokenizer files; without it, ``TOKENIZER_DIR`` names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id())
                     .withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    graded = token_alignment.grade_links(aligned, token_alignment.link_counts(aligned), "row")
    return graded.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
