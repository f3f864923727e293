"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  A token-byte incidence matrix has a row for each token and a one for each of
its bytes.  The product of one such matrix with the other's transpose holds, for each pair of tokens, how
many bytes they share.  Where both tokenizers end a token at the same byte, a group of tokens ends.  A
second pair of matrices marks the tokens that end with a group, and their product links the tokens that
end together.

The matrices are in compressed sparse row form and multiplied row by row (Gustavson's algorithm).  The
matrices of all texts of a batch are the blocks of one matrix, so a batch takes one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.frames import whole_text
from repolens.llm.tokens import tokens_of

BATCH_CHARS = 1 << 18
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups string, "
           "links array<struct<a:int,b:int,n:int>>")


class Rows(NamedTuple):
    """A sparse matrix: row i has ``values`` in ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def ones(starts: np.ndarray, columns: np.ndarray) -> Rows:
    return Rows(starts, columns, np.ones(len(columns), np.int64))


def product(a: Rows, b: Rows, width: int) -> Rows:
    """``a`` times ``b``, which has ``width`` columns.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names, times their values.
    """
    sizes = np.diff(b.starts)[a.columns]
    first = np.repeat(b.starts[a.columns] - (np.cumsum(sizes) - sizes), sizes)
    taken = first + np.arange(len(first))
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    place = row * width + b.columns[taken]
    value = np.repeat(a.values, sizes) * b.values[taken]
    if np.any(place[1:] < place[:-1]):
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    place = place[new]
    starts = np.searchsorted(place, np.arange(len(a.starts)) * width)
    return Rows(starts, place % width, np.add.reduceat(value, new) if len(new) else value)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def align_bytes(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, Rows, Rows]:
    """Align tokens of one or more bytes that cover the same bytes.

    Returns the group of each a token and of each b token, the shared bytes of overlapping tokens, and the links
    between tokens that end together.
    """
    n_a, n_b, n_bytes = len(sizes_a), len(sizes_b), int(sizes_a.sum())
    every_byte = np.arange(n_bytes + 1)
    a_by_byte = ones(_starts(sizes_a), every_byte[:-1])
    byte_by_b = ones(every_byte, np.repeat(np.arange(n_b), sizes_b))
    overlaps = product(a_by_byte, byte_by_b, n_b)
    # Overlaps run down the diagonal.  From one to the next, one of the tokens stays, unless a group ends.
    a = np.repeat(np.arange(n_a), np.diff(overlaps.starts))
    b = overlaps.columns
    ends = np.append((np.diff(a) > 0) & (np.diff(b) > 0), True)[:len(a)]
    group = np.cumsum(ends) - ends
    group_a, group_b = group[overlaps.starts[:-1]], np.zeros(n_b, np.int64)
    group_b[b] = group
    last_a, last_b = np.zeros(n_a, np.int64), np.zeros(n_b, np.int64)
    last_a[a[ends]], last_b[b[ends]] = 1, 1
    a_by_group = ones(_starts(last_a), group_a[last_a > 0])
    group_by_b = ones(_starts(np.bincount(group_b[last_b > 0], minlength=int(ends.sum()))), np.flatnonzero(last_b))
    return group_a, group_b, overlaps, product(a_by_group, group_by_b, n_b)


class _Names:
    """Ids as text, followed by each of the signs that can come after a token."""

    def __init__(self, count: int, signs: str):
        self.of = [f"{i}{sign}" for sign in signs for i in range(count)]
        self.count = count


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text",
                 batch_chars: int = BATCH_CHARS) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (a) and of a sentencepiece file (b).

    As b puts a space before each text, a reads the text after a space too.  The strings of special tokens
    inside texts are ordinary text.  One row per document: ``doc_id``, tokens ``n_a, n_b``, ``n_groups``,
    pairs of overlapping tokens ``n_overlaps``, ``groups`` as ``a1,a2|b1;a3|b2`` (ids in order), and ``links``:
    pairs of ids whose tokens end together, with their number in the document.

    A text that is null or empty, or whose bytes either tokenizer doesn't keep, has no tokens: zeros, '' and no
    links.  Repeated rows and null ids keep their own rows; other columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokens_of(first, special=False), tokens_of(second)
        bytes_a, bytes_b = a.token_bytes(), b.token_bytes()
        sizes_a, sizes_b = (np.array([len(t) for t in of]) for of in (bytes_a, bytes_b))
        names_a, names_b = _Names(len(bytes_a), ",|"), _Names(len(bytes_b), ",;")

        def rows(doc_ids: list[int], texts: list[str]) -> pa.RecordBatch:
            spaced = [f" {t}" if t else "" for t in texts]
            ids_a = [np.asarray(i, np.int64) for i in a.ids(spaced)]
            ids_b = [np.asarray(i, np.int64) for i in b.ids(texts)]
            for k, text in enumerate(spaced):
                whole = text.encode()
                # Byte-level tokens always spell the text, so their number of bytes tells.
                if (sizes_a[ids_a[k]].sum() != len(whole)
                        or b"".join(map(bytes_b.__getitem__, ids_b[k].tolist())) != whole):
                    ids_a[k] = ids_b[k] = np.zeros(0, np.int64)
            n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
            all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
            group_a, group_b, overlaps, links = align_bytes(sizes_a[all_a], sizes_b[all_b])
            doc_a = np.repeat(np.arange(len(texts)), n_a)
            linked_a = np.repeat(np.arange(len(all_a)), np.diff(links.starts))

            # Ids in reading order: the a tokens of a group, then its b tokens.
            ends_a, ends_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
            place_a = np.arange(len(all_a)) + _starts(np.bincount(group_b))[group_a]
            place_b = np.arange(len(all_b)) + _starts(np.bincount(group_a))[group_b + 1]
            words = np.empty(len(all_a) + len(all_b), object)
            words[place_a] = list(map(names_a.of.__getitem__, (all_a + ends_a * names_a.count).tolist()))
            words[place_b] = list(map(names_b.of.__getitem__, (all_b + ends_b * names_b.count).tolist()))
            words, bounds = words.tolist(), _starts(n_a + n_b).tolist()
            groups = ["".join(words[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

            width = len(bytes_b)
            pair = (doc_a[linked_a] * len(bytes_a) + all_a[linked_a]) * width + all_b[links.columns]
            pair, times = np.unique(pair, return_counts=True)
            doc, pair = np.divmod(pair, len(bytes_a) * width)
            pairs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (pair // width, pair % width, times)], ["a", "b", "n"])

            def per_doc(of_each: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(of_each, minlength=len(texts)).astype(np.int64))

            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(n_a.astype(np.int64)), pa.array(n_b.astype(np.int64)),
                 per_doc(doc_a[ends_a]), per_doc(np.repeat(doc_a, np.diff(overlaps.starts))),
                 pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32), pairs)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups", "links"])

        for batch in batches:
            doc_ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(text)
                chars += len(text)
                if chars >= batch_chars:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, chars = [], [], 0
            if texts:
                yield rows(doc_ids, texts)

    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       whole_text(docs[text_col]).alias("text")).mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``a, b, count``, and whether the pair is the
    most frequent one of its b id (``best``, true for each of several).

    Of two tokens that end together, one is an ending of the other.  So there are at most as many pairs as the
    entries of both vocabularies have bytes, about half a million, however many documents there are.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
              .agg(F.sum("link.n").alias("count")))
    most = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == most)


def grade_links(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add to stored ``aligned`` documents, whose column ``key`` has no repeats, the number of their links
    (``n_links``), of those that are the best of their b id (``n_best``) and the sum of the links' counts.

    ``counts`` comes from ``link_counts``, which bounds its size, so every executor gets it whole.
    """
    links = aligned.select(key, F.inline("links"))
    graded = (links.join(F.broadcast(counts), ["a", "b"]).groupBy(key)
              .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return aligned.join(graded, key, "left").fillna(0, ["n_links", "n_best", "count_sum"])
