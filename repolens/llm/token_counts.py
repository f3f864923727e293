"""Token counts of texts, for budgets and length limits.

Texts are encoded in Arrow batches inside the tasks that read them, and only lengths come back.  How long
encoding takes depends on bytes and not on rows, so texts are dealt into batches of about equal size: short
ones together, long ones cut between words where the counts of the parts add up to that of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from repolens.llm.frames import whole_text
from repolens.llm.tokens import tokens_of

BATCH_CHARS = 1 << 18


def _batches(texts: list[str], parts_of, size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts, about ``size`` characters at a time, each with the number of its text."""
    rows, parts, chars = [], [], 0
    for row, text in enumerate(texts):
        for part in parts_of(text, size):
            rows.append(row)
            parts.append(part)
            chars += len(part)
            if chars >= size:
                yield rows, parts
                rows, parts, chars = [], [], 0
    if parts:
        yield rows, parts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text", batch_chars: int = BATCH_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row, by the tokenizer file ``tokenizer``.

    Counts are those of the file's own library without begin and end tokens; nothing is cut off or
    padded.  A null or empty text has no bytes and no tokens.  Repeated rows and null ids keep their own rows,
    other columns are ignored, and no rows give no rows.  ``over_limit``: more than ``limit`` tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            totals = np.zeros(len(texts), np.int64)
            for rows, parts in _batches(texts.to_pylist(), tokens.parts, batch_chars):
                np.add.at(totals, rows, [len(ids) for ids in tokens.ids(parts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(totals), pa.array(totals > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
