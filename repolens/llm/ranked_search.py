"""Ranked search for many queries in an inverted index (Block-Max MaxScore).

Indexing: each task turns the documents it reads into shards of a few million words.  A shard numbers its
documents by length and keeps, for each term, blocks of up to 128 postings (document and frequency) as packed
bytes.  Beside each block stand its first document, its largest frequency and its smallest document length.
The documents of a block are about equally long, so these give a tight bound of what the term can add there.

Searching: the postings of the queries' terms meet by shard.  A query reads its terms from the highest bound to the
lowest.  The terms are essential as long as those that follow could lift a new document among the best k.  The other
terms only add to documents found by then, and first the bounds of their blocks reject documents, so blocks without
a remaining one are never unpacked.  The best k of each shard are merged.

A document's score for a query sums ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` over the query's terms,
with ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 10 + (90 * n * N) div L``.  N is the number of
documents with terms, L the number of their terms, n that of one document, df the documents with the term
and tf its number in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.frames import stored, text_rows, whole_text

SHARD_TERMS = 2_000_000
BLOCK = 128
# Query terms that one task holds beside the postings of a shard; more are dealt into several groups.
GROUP_TERMS = 2_000_000
# The row of a shard that lists its documents in place of postings.
DOCUMENTS = ""
INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.string()), ("df", pa.int64()), ("total", pa.int64()),
    ("first", pa.list_(pa.int32())), ("most", pa.list_(pa.int32())), ("shortest", pa.list_(pa.int32())),
    ("blocks", pa.list_(pa.binary()))])
INDEX_DDL = ("shard long, term string, df long, total long, first array<int>, most array<int>, "
             "shortest array<int>, blocks array<binary>")

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.  In UTF-8 the latter have no ASCII bytes.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lower-cased."""
    return text.translate(_TO_TERMS).split()


def _pack(gaps: np.ndarray, tfs: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Each block's gaps between documents and frequencies, in as few bytes each as its largest one needs."""
    stops = np.append(starts[1:], len(gaps))
    parts = []
    for values in (gaps, tfs):
        largest = np.maximum.reduceat(values, starts)
        width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
        by_width = {w: values.astype(f"<u{w}").tobytes() for w in (1, 2, 4)}
        parts.append([by_width[w][i * w:j * w] for w, i, j in zip(
            width.tolist(), starts.tolist(), stops.tolist(), strict=True)])
    return [bytes([len(g) // n, len(t) // n]) + g + t for g, t, n in zip(*parts, (stops - starts).tolist(), strict=True)]


def _unpack(block: bytes, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and frequencies of a block."""
    g, t = block[0], block[1]
    n = (len(block) - 2) // (g + t)
    gaps = np.frombuffer(block, f"<u{g}", n, 2)
    return np.cumsum(gaps, dtype=np.int64) + first, np.frombuffer(block, f"<u{t}", n, 2 + n * g).astype(np.int64)


def _shard(number: int, doc_ids: list[int], lengths: list[int], words: list[bytes], ids: np.ndarray) -> pa.RecordBatch:
    """The index rows of a shard: ``ids`` are places in ``words``, one document after another."""
    lengths = np.array(lengths)
    order = np.argsort(lengths, kind="stable")
    by_length = np.empty(len(order), np.int64)
    by_length[order] = np.arange(len(order))
    place, tfs = np.unique(ids * len(order) + np.repeat(by_length, lengths), return_counts=True)
    term, docs = np.divmod(place, len(order))
    starts = np.searchsorted(term, np.arange(len(words) + 1))
    in_term = np.arange(len(term)) - starts[term]
    blocks = np.flatnonzero(in_term % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[blocks] = 0
    at = np.append(np.searchsorted(blocks, starts), len(blocks) + 1).astype(np.int32)

    def lists(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(at, values)

    def ints(values: np.ndarray) -> pa.Array:
        return pa.array(np.append(values, 0).astype(np.int32))

    listed = np.array(doc_ids, "<i8")[order].tobytes() + lengths[order].astype("<i4").tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(words) + 1, number)), pa.array([*(w.decode() for w in words), DOCUMENTS]),
         pa.array([*np.diff(starts).tolist(), len(order)]),
         pa.array([*np.bincount(ids, minlength=len(words)).tolist(), len(ids)]),
         lists(ints(docs[blocks])), lists(ints(np.maximum.reduceat(tfs, blocks))), lists(ints(lengths[order][docs[blocks]])),
         lists(pa.array([*_pack(gaps, tfs, blocks), listed], pa.binary()))], schema=INDEX)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The inverted index of all documents, one row per shard and term.

    Documents without terms are not in it, nor are those with a null id, which a result couldn't name.  Each repeated row
    is a document of its own.  Store the index before searching it: shard numbers depend on the tasks.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        words, doc_ids, lengths, ids, size = defaultdict(count().__next__), [], [], [], 0
        for doc_id, text in text_rows(batches):
            terms = terms_of(text)
            if not terms:
                continue
            doc_ids.append(doc_id)
            lengths.append(len(terms))
            ids.append(np.fromiter(map(words.__getitem__, terms), np.int64, len(terms)))
            size += len(terms)
            if size >= shard_terms:
                yield _shard(next(numbers), doc_ids, lengths, list(words), np.concatenate(ids))
                words, doc_ids, lengths, ids, size = defaultdict(count().__next__), [], [], [], 0
        if size:
            yield _shard(next(numbers), doc_ids, lengths, list(words), np.concatenate(ids))

    named = docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).cast("binary").alias("text"))
    return named.where(F.col("doc_id").isNotNull()).mapInArrow(build, INDEX_DDL)


def query_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each item's distinct terms ``item_id, term``.  Rows with the same id are one item; a null id is none."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_id, text in text_rows(batches):
            terms = sorted({t.decode() for t in terms_of(text)})
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(terms), pa.int64()), pa.array(terms, pa.string())],
                                             ["item_id", "term"])

    named = items.select(items[id_col].cast("long").alias("item_id"), whole_text(items[text_col]).cast("binary").alias("text"))
    return named.where(F.col("item_id").isNotNull()).mapInArrow(split, "item_id long, term string").distinct()


class _Postings:
    """One term's postings in a shard, unpacked block by block when needed."""

    def __init__(self, row: dict, spread: np.ndarray):
        self.weight, self.blocks, self.spread = row["w"], row["blocks"], spread
        self.first = np.array(row["first"])
        self.bounds = self.weight * _share(np.array(row["most"], np.int64), spread[self.first])
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def added(self, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks and what the term adds to their scores."""
        for i in blocks:
            if i not in self.read:
                docs, tfs = _unpack(self.blocks[i], int(self.first[i]))
                self.read[i] = docs, self.weight * _share(tfs, self.spread[docs])
        docs, adds = zip(*(self.read[i] for i in blocks), strict=True)
        return np.concatenate(docs), np.concatenate(adds)


def _share(tf: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * tf) // (1000 * tf + 8 * spread)


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def best_of_shard(lists: list[_Postings], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best ``k``, and their scores; all that tie with the last are there."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = [*np.cumsum([x.bound for x in reversed(lists)])[::-1].tolist(), 0]
    scores, least, i = np.zeros(n_docs, np.int64), 0, 0
    while i < len(lists) and rest[i] >= least:
        docs, adds = lists[i].added(range(len(lists[i].blocks)))
        scores[docs] += adds
        least, i = _kth(scores, k), i + 1
    found = np.flatnonzero((scores > 0) & (scores + rest[i] >= least))
    for n, terms in enumerate(lists[i:], i + 1):
        block = np.searchsorted(terms.first, found, "right") - 1
        possible = scores[found] + np.where(block >= 0, terms.bounds[block], 0) + rest[n]
        found, block = found[possible >= least], block[possible >= least]
        needed = np.unique(block[block >= 0]).tolist()
        if needed:
            docs, adds = terms.added(needed)
            scores[docs] += adds
            least = max(least, _kth(scores[found], k))
    found = found[scores[found] >= least]
    return found, scores[found]


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of a stored ``index`` with the highest scores above 0 for each item: ``item_id, rank,
    doc_id, score``, equal scores by ascending id.

    ``items`` comes from ``query_terms``.  An item without terms, or whose terms no document has, gets no rows.
    """
    items = stored(items, "query-terms")
    groups = 1 + items.count() // GROUP_TERMS
    wanted = items.select("term").distinct()
    n_docs, n_terms = index.where(F.col("term") == DOCUMENTS).agg(
        F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("df") + 1)))
    weights = index.select("term", "df").join(wanted, "term").groupBy("term").agg(weight.alias("w"))
    of_term = (items.withColumn("items", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int"))
               .groupBy(F.col("items").alias("part"), "term").agg(F.collect_list("item_id").alias("items")).join(weights, "term"))
    spark = index.sparkSession
    everywhere = spark.range(groups).select(F.lit(DOCUMENTS).alias("term"), F.col("id").cast("int").alias("part"),
                                            F.array().cast("array<long>").alias("items"), F.lit(0).cast("long").alias("w"))
    terms = stored(of_term.unionByName(everywhere), "search-terms")

    def best(table: pa.Table) -> pa.Table:
        lists, spread, doc_ids = defaultdict(list), None, None
        rows = table.to_pylist()
        for row in rows:
            if row["term"] == DOCUMENTS:
                n = row["df"]
                doc_ids = np.frombuffer(row["blocks"][0], "<i8", n)
                lengths = np.frombuffer(row["blocks"][0], "<i4", n, 8 * n).astype(np.int64)
                spread = 10 + (90 * lengths * n_docs) // n_terms
        for row in rows:
            if row["w"] > 0:
                postings = _Postings(row, spread)
                for item in row["items"]:
                    lists[item].append(postings)
        out = [], [], []
        for item, of_item in lists.items():
            docs, scores = best_of_shard(of_item, len(doc_ids), k)
            order = np.lexsort((doc_ids[docs], -scores))[:k]
            for column, values in zip(out, ([item] * len(order), doc_ids[docs][order].tolist(), scores[order].tolist()),
                                      strict=True):
                column.extend(values)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["item_id", "doc_id", "score"])

    found = index.join(terms, "term").groupBy("shard", "part").applyInArrow(best, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
