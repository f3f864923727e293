"""Scoring of texts with a probabilistic suffix tree.

The tree predicts a text's next byte from the bytes before it, across the ends of words.  Its states
are contexts of up to ``DEPTH`` bytes.  A context is a state if it occurs at least ``LEAST_COUNT``
times and if the bytes after it diverge from what its longest suffix among the states predicts.  A
byte is scored in the longest suffix of its context that is a state, smoothed towards the next
shorter one, down to the byte's own frequency.

Texts are read as words in lower case with a space after each.  A further space ends the text, and
counts as a word of its own, which is empty.

The tree and the counts of words grow with the corpus, so no task holds them whole.  Documents are
joined into chunks of about ``CHUNK`` bytes.  A chunk asks once for each different window of bytes
and each different word in it.  What it asks is dealt out by key, first to count the training
documents, then to look up the answers, which go back to the chunk.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.frames import stored, text_rows, whole_text

DEPTH = 5
LEAST_COUNT = 8
DIVERGENCE = 0.5
FOLDS, HELD_OUT = 7, 2
CHUNK = 12 << 20
SLICE = 1 << 21
FACTOR = 0x9E3779B97F4A7C15
# A key is a window of DEPTH + 1 bytes, the last one lowest, or a word's hash with this bit set.
WORD = 1 << 62
SPACE = ord(" ")


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training; a null id counts as an empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT


def plain_line(text: str) -> bytes:
    """The words of a text between ASCII white space, A-Z in lower case, and its end, a space after each."""
    return b" ".join([*text.encode("utf-8", "replace").lower().split(), b""]) + b" "


def line_parts(line: bytes) -> Iterator[bytes]:
    """A line in parts of whole words and about ``SLICE`` bytes, each after the ``DEPTH`` bytes before it.

    What would lie before the line is 0.
    """
    padded, start = bytes(DEPTH) + line, 0
    while start < len(line):
        stop = line.find(b" ", start + SLICE) + 1 or len(line)
        yield padded[start:stop + DEPTH]
        start = stop


def text_chunks(texts: DataFrame) -> DataFrame:
    """``chunk, rows, doc_ids, sizes, data``: the parts of many documents, one after the other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(found: list[tuple[int, int | None, bytes]]) -> pa.RecordBatch:
            rows, doc_ids, parts = zip(*found, strict=True)
            return pa.RecordBatch.from_pydict(
                {"chunk": [first + number], "rows": [rows], "doc_ids": [doc_ids], "sizes": [[*map(len, parts)]],
                 "data": [zstandard.compress(b"".join(parts))]}, pa.schema([("chunk", pa.int64()), *((c, pa.list_(pa.int64())) for c in (
                     "rows", "doc_ids", "sizes")), ("data", pa.binary())]))

        first, number, size, found = TaskContext.get().partitionId() << 40, 0, 0, []
        for row, (doc_id, text) in enumerate(text_rows(batches), first):
            for part in line_parts(plain_line(text)):
                found.append((row, doc_id, part))
                size += len(part)
                if size >= CHUNK:
                    yield chunk(found)
                    number, size, found = number + 1, 0, []
        if found:
            yield chunk(found)

    return texts.mapInArrow(
        join, "chunk long, rows array<long>, doc_ids array<long>, sizes array<long>, data binary")


def chunk_keys(sizes: np.ndarray, compressed: bytes) -> Iterator[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
    """A few parts of a chunk at a time: which ones, then their keys of bytes and their keys of words, each
    with the number of keys in each part."""
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    ends = np.cumsum(sizes)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1), len(sizes)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        starts = ends[a:b] - sizes[a:b] - (ends[a] - sizes[a])
        line = data[ends[a] - sizes[a]:ends[b - 1]]
        own = np.ones(len(line), bool)
        own[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
        windows = line.astype(np.int64)
        for d in range(1, DEPTH + 1):
            windows[d:] |= line[:-d].astype(np.int64) << (8 * d)
        letters, line = sizes[a:b] - DEPTH, line[own]
        stops = np.flatnonzero(line == SPACE)
        words = np.diff(np.searchsorted(stops, np.append(0, np.cumsum(letters))))
        yield slice(a, b), [(windows[own], letters), (word_keys(line, stops), words)]


def word_keys(line: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The key of each word of ``line``, which end with the spaces at ``stops``."""
    lengths = np.diff(stops, prepend=-1)
    starts = stops + 1 - lengths
    powers = np.full(lengths.max(), FACTOR, np.uint64).cumprod()
    hashes = np.add.reduceat(line * powers[np.arange(len(line)) - np.repeat(starts, lengths)], starts)
    hashes ^= hashes >> np.uint64(32)
    return ((hashes * np.uint64(FACTOR)) >> np.uint64(2)).view(np.int64) | WORD


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(n[order], first)


def packed(values: np.ndarray) -> bytes:
    """8-byte values, compressed with all first bytes first, then all second ones, as like bytes are close then."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _ask(buckets: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, doc_ids, sizes, data in text_rows(batches):
            keys, counts = [], []
            trained = np.array([not is_held_out(doc_id) for doc_id in doc_ids])
            for part, kinds in chunk_keys(np.array(sizes), data):
                for found, lengths in kinds:
                    learnt = np.repeat(trained[part], lengths)
                    for own, weight in ((found[learnt], 1), (found[~learnt], 0)):
                        own, n = np.unique(own, return_counts=True)
                        keys.append(own)
                        counts.append(n * weight)
            every, n = summed(keys, counts)
            bucket = every % buckets
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "bucket": used, "chunk": np.full(len(used), chunk),
                "keys": [packed(every[own]) for own in np.split(order, first[1:])],
                "counts": [packed(n[own]) for own in np.split(order, first[1:])]})

    return ask


def _count(asked: pa.Table) -> pa.Table:
    keys, n = summed(*([unpacked(x, np.int64) for x in asked[c].to_pylist()] for c in ("keys", "counts")))
    return pa.table({"key": keys, "n": n})


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("key")
    keys, values = known["key"].to_numpy(), known["value"].to_numpy()
    found = [packed(values[np.searchsorted(keys, unpacked(x, np.int64))]) for x in asked["keys"].to_pylist()]
    return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"], "answers": pa.array(found, pa.binary())})


def _score(buckets: int, base: float) -> Callable:
    """Sums the answers over each part of a chunk; ``base`` is what the plain model divides by."""
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        (chunk,) = chunks.to_pylist()
        parts = []
        for _, kinds in chunk_keys(np.array(chunk["sizes"]), chunk["data"]):
            for found, lengths in kinds:
                keys, at = np.unique(found, return_inverse=True)
                parts.append((keys, at.astype(np.int32), lengths))
        every = np.unique(np.concatenate([keys for keys, _, _ in parts]))
        values, bucket = np.empty(len(every)), every % buckets
        for own, found in zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist(), strict=True):
            values[bucket == own] = unpacked(found, np.float64)

        def sums(kind: int, value: Callable) -> np.ndarray:
            return np.concatenate([
                np.add.reduceat(value(values[np.searchsorted(every, keys)])[at], np.cumsum(lengths) - lengths)
                for keys, at, lengths in parts[kind::2]])

        return pa.table({
            "row": chunk["rows"], "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_tokens": np.concatenate([lengths for _, _, lengths in parts[1::2]]),
            "n_known": sums(1, lambda n: (n > 0).astype(np.int64)),
            "base_score": sums(1, lambda n: np.log10((n + 1) / base)), "score": sums(0, lambda chance: chance)})

    return score


def _names(start: int, stop: int) -> list[str]:
    return [f"s{d}" for d in range(start, stop + 1)]


def grow_tree(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``s0, s1..., chance``: the chance of each byte ``s0`` after each context, nearest byte first.

    ``counts`` has ``n``, the occurrences in training, for each ``s0`` after the ``depth`` bytes
    before it; those to be scored only have 0.
    """
    levels = [counts]
    for d in range(depth - 1, -1, -1):
        levels.append(stored(levels[-1].groupBy(*_names(0, d)).agg(F.sum("n").alias("n")), f"tree-counts-{d}"))
    total = levels[-1].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = levels.pop().select("s0", ((F.col("n") + 1) / (total + 256)).alias("chance"))
    for d, level in enumerate(reversed(levels), 1):
        pairs = stored(level.join(known, _names(0, d - 1)), f"tree-pairs-{d}")
        # The information in nats that a context adds over its suffix, summed over its occurrences.
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("chance"))) - F.sum("n") * F.log(F.sum("n"))
        states = (pairs.where("n > 0").groupBy(*_names(1, d))
                  .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), gain.alias("gain"))
                  .where((F.col("total") >= LEAST_COUNT) & (F.col("gain") >= DIVERGENCE * F.col("kinds")))
                  .drop("gain"))
        smoothed = (F.col("n") + F.col("kinds") * F.col("chance")) / (F.col("total") + F.col("kinds"))
        known = (pairs.join(states, _names(1, d), "left")
                 .withColumn("chance", F.coalesce(smoothed, "chance")).drop("n", "total", "kinds"))
    return known


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the tree's log10 probability of the text, ``base_score`` that of a model that
    counts words and adds one to each count.  Both learn from the documents that aren't held out.
    ``n_known`` counts the tokens that occur in training.  A null text counts as empty: its only
    token is the end.  Rows that repeat an id are scored one by one.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).alias("text"))
    chunks = stored(text_chunks(texts), "text-chunks")
    # An odd number deals windows out by all their bytes and not just by the last ones.
    buckets = chunks.count() | 1
    asked = stored(chunks.select("chunk", "doc_ids", "sizes", "data").mapInArrow(
        _ask(buckets), "bucket long, chunk long, keys binary, counts binary"), "asked-keys")
    totals = stored(asked.groupBy("bucket").applyInArrow(_count, "key long, n long"), "key-counts")

    words = totals.where(F.col("key") >= WORD)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("words")).first()
    symbols = [F.shiftright("key", 8 * d).bitwiseAND(255).cast("short").alias(f"s{d}") for d in range(DEPTH + 1)]
    tree = grow_tree(totals.where(F.col("key") < WORD).select(*symbols, "n"))
    window = sum((F.shiftleft(F.col(f"s{d}").cast("long"), 8 * d) for d in range(1, DEPTH + 1)), F.col("s0").cast("long"))
    known = (tree.select(window.alias("key"), F.log10("chance").cast("float").cast("double").alias("value"))
             .union(words.select("key", F.col("n").cast("double"))).withColumn("bucket", F.col("key") % buckets))
    answers = (asked.select("bucket", "chunk", "keys").groupBy("bucket").cogroup(known.groupBy("bucket"))
               .applyInArrow(_answer, "bucket long, chunk long, answers binary"))
    parts = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(buckets, size.tokens + size.words + 1),
        "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT
    return parts.groupBy("row", "doc_id").agg(
        held_out.alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score")).drop("row")
