"""The corpus pipeline: what each stage must have removed, and that the others stay whole."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from repolens.llm import decontamination, ngram_join
from repolens.llm.frames import stored
from repolens.sources.tables import read_table


def test_each_stage_works_on_what_the_one_before_kept(spark, tiny):
    docs, left = read_table(spark, tiny, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stored(stage(spark, docs, tiny), "test-stage")
        assert out.columns == docs.columns
        # Kept rows are unchanged rows of the stage's input.
        assert out.exceptAll(docs).count() == 0 < out.count()
        docs = left[name] = out

    labels = {r.doc_id: r for r in read_table(spark, tiny, "labels").collect()}
    every = {r.doc_id for r in read_table(spark, tiny, "documents").collect()}
    good = {i for i, r in labels.items() if r.quality and not r.toxic and i in every}
    graded = {r.doc_id for r in left["quality classifier"].collect()}
    assert len(good & graded) >= 0.95 * len(good)
    bad = {i for i, r in labels.items() if i in every} - good
    assert len(bad & graded) <= 0.3 * len(bad)

    texts = left["exact dedup"].select(F.coalesce("text", F.lit("")).alias("text"))
    assert texts.count() == texts.distinct().count()
    assert ngram_join.similarity_classes(left["n-gram Jaccard join"]).where("n_links > 0").count() == 0
    assert decontamination.find_passages(docs, read_table(spark, tiny, "benchmark")).count() == 0


def test_pipeline_packs_the_kept_documents(spark, tiny):
    got = corpus_pipeline.run(spark, tiny).toPandas()
    assert got.doc_id.nunique() > 0 and (got.groupby("sequence_id").length.sum() <= 2048).all()
    assert (got.ids.map(len) == 4 * got.length).all()
    pieces = got.sort_values(["doc_id", "piece"])
    assert (pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start).all()
