"""Similarity join of documents on word n-grams (shingles), exact by Jaccard similarity.

1. Every text becomes a set of shingle hashes and a MinHash signature.  Texts with the same words
   are copies; one of them stands for all from here on.
2. Documents that agree in a band of signature values are candidates.  24 bands of 4 values miss a
   pair of similarity 0.8 with a probability of 3 in a million, and fewer above it.
3. Candidates are compared a few signature values at a time.  A pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below ``TOLERANCE``.
4. The Jaccard similarity of the remaining pairs is computed from their full shingle sets.

Buckets are compared in blocks of at most about ``BLOCK`` documents a side, so a large bucket is
spread over many tasks and no pair of it is left out.  A block reports for each document how many
links it found and the smallest id that these lead to.  So every link counts, but a group of n
near copies gives rows in proportion to n and not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.components import connected_components
from repolens.llm.frames import stored, text_rows, whole_text

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
VALUES = BANDS * ROWS
STEP = 16
TOLERANCE = 1e-6
BLOCK = 1024
SMALL = 32
PAIRS = 200_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, INVERSE):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def plain_words(text: str) -> bytes:
    """The words of a text in lower case, with single spaces between them."""
    return b" ".join(text.lower().encode("utf-8", "replace").split())


def shingles(words: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words of ``plain_words``.

    A shorter text is one run; a text without words has none.  Each hash is a polynomial over the
    bytes of its run, taken from prefix sums, and is then mixed.
    """
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(words, np.uint8)
    powers, inverse = _powers(max(16, int(len(line)).bit_length()))
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line + np.uint64(1)) * powers[:len(line)], out=sums[1:])
    ends = np.append(np.flatnonzero(line == 32), len(line))
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(ends) - width + 1)
    stops = ends[min(width, len(ends)) - 1:]
    hashes = (sums[stops] - sums[starts[:runs]]) * inverse[starts[:runs]]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return (random.integers(0, 2**31, (VALUES, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, (VALUES, 1), np.uint32))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value under each permutation."""
    factor, shift = _permutations()
    low = hashes.astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at:at + 4096] * factor + shift).min(axis=1), out=least)
    return least.astype(np.uint16)


def jaccard(i: np.ndarray, j: np.ndarray, texts: list[str]) -> np.ndarray:
    """The similarity of each pair of row numbers, from the rows' whole shingle sets."""
    rows, at = np.unique(np.concatenate((i, j)), return_inverse=True)
    sets = [shingles(plain_words(texts[row])) for row in rows]
    sizes = np.array([len(x) for x in sets])
    i, j = at[:len(i)], at[len(i):]
    shared = np.zeros(len(i), np.int64)
    order = np.argsort(i, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
        own = sets[i[same[0]]]
        others = np.concatenate([sets[k] for k in j[same]])
        found = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        shared[same] = np.add.reduceat(found, np.cumsum(sizes[j[same]]) - sizes[j[same]], dtype=np.int64)
    return shared / (sizes[i] + sizes[j] - shared)


def smallest_linked(count: int, ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest id that it reaches over the links i - j."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        if (least == before).all():
            return least


@cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """The matches that a pair needs after each ``STEP`` compared values to stay a candidate.

    With a uniform prior, the posterior of the similarity after m matches in n values is
    Beta(m + 1, n - m + 1), and it exceeds t with the probability that a binomial variable of
    n + 1 trials with chance t is at most m.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar_pairs(i: np.ndarray, j: np.ndarray, sizes: np.ndarray, values: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs of row numbers, those whose signatures and sizes may reach the threshold."""
    near = np.minimum(sizes[i], sizes[j]) >= threshold * np.maximum(sizes[i], sizes[j])
    i, j = i[near], j[near]
    matches = np.zeros(len(i), np.int32)
    for step, least in enumerate(least_matches(threshold)):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[i, part] == values[j, part]).sum(axis=1, dtype=np.int32)
        alive = matches >= least
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j


def _row_pairs(cuts: np.ndarray, side: np.ndarray, same: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare, a bounded number at a time.

    ``cuts`` has the first row of each block and the number of rows.  A block on the diagonal
    compares all its rows, another one its rows of the first part with those of the second.
    """
    lengths = np.diff(cuts)
    block = np.repeat(np.arange(len(lengths)), lengths)
    small = (lengths <= SMALL) & same
    rows = np.flatnonzero(small[block])
    for apart in range(1, int(lengths[small].max(initial=0))):
        left = rows[rows + apart < cuts[block[rows] + 1]]
        for at in range(0, len(left), PAIRS):
            yield left[at:at + PAIRS], left[at:at + PAIRS] + apart
    for k in np.flatnonzero(~small):
        every = np.arange(cuts[k], cuts[k + 1])
        first, second = (every, every) if same[k] else (every[~side[every]], every[side[every]])
        step = max(1, PAIRS // max(1, len(second)))
        for at in range(0, len(first), step):
            i, j = (x.ravel() for x in np.meshgrid(first[at:at + step], second, indexing="ij"))
            yield (i[i < j], j[i < j]) if same[k] else (i, j)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text in text_rows([batch]):
            words = plain_words(text)
            hashes = shingles(words)
            out.append((doc_id, blake2b(words, digest_size=16).digest(), len(hashes), signature(hashes).tobytes()))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int32(), pa.binary()),
                                            strict=True)], ["doc_id", "words", "size", "signature"])


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by block; a block may go on in the next batch."""
        def found(table: pa.Table) -> pa.RecordBatch:
            key, low, high, ids, sizes, copies, band, part = (table[c].to_numpy() for c in (
                "key", "low", "high", "id", "size", "copies", "band", "part"))
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
            bands = values.view(np.uint64)
            new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            cuts = np.concatenate(([0], np.flatnonzero(new) + 1, [len(ids)]))
            pairs = [np.empty((2, 0), np.int64)]
            for i, j in _row_pairs(cuts, part != low, (low == high)[cuts[:-1]]):
                i, j = similar_pairs(i, j, sizes, values, threshold)
                # Two documents can share several bands; the first one reports the pair.
                first = (bands[i] == bands[j]).argmax(axis=1) == band[i]
                pairs.append(np.stack((i[first], j[first])))
            i, j = np.concatenate(pairs, axis=1)
            if len(i):
                near = jaccard(i, j, table["text"].to_pylist()) >= threshold
                i, j = i[near], j[near]
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            linked = links > 0
            least = smallest_linked(len(ids), ids, i, j)
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)),
                                               pa.array(least[linked])], ["id", "links", "least"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
            last = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield found(table.slice(0, whole).combine_chunks())
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield found(rest.combine_chunks())

    return compare


def similarity_classes(docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    A class holds the documents that are linked directly or through others, and is named by its
    smallest id; ``n_links`` counts the documents that reach the threshold with this one.  Null
    texts count as empty, texts without words are copies of each other, and an id that occurs
    with several texts is compared by one of them.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).alias("text"))
    features = stored(rows.mapInArrow(
        _features, "doc_id long, words binary, size int, signature binary"), "shingle-signatures")
    groups = stored(features.groupBy("words").agg(F.min("doc_id").alias("representative"),
                                                  F.count(F.lit(1)).alias("copies")), "same-words")
    chosen = stored(features.join(groups, "words")
                    .where((F.col("doc_id") == F.col("representative")) & (F.col("size") > 0))
                    .select(F.col("doc_id").alias("id"), "size", "signature", "copies")
                    .dropDuplicates(["id"]), "representatives")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        F.substring("signature", i * (2 * ROWS) + 1, F.lit(2 * ROWS)), i))).alias("band", "key")
    buckets = chosen.select("id", band)
    shared = (buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = stored(buckets.join(shared, "key").withColumn("part", part)
                    .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
                    .select("id", "band", "key", "part", F.least("part", "other").alias("low"),
                            F.greatest("part", "other").alias("high")), "signature-blocks")
    at = ["key", "low", "high"]
    # A merge join at any size: the texts are dealt out by id once, whatever the number of blocks.
    texts = rows.join(blocks.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    compared = (blocks.join(chosen, "id")
                .join(texts.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id").hint("merge"), "id")
                .repartition(*at).sortWithinPartitions(*at))
    links = stored(compared.mapInArrow(_compare(threshold), "id long, links long, least long"), "links")

    named = (links.groupBy("id").agg(F.sum("links").alias("others"))
             .join(connected_components(links.select("id", "least")).toDF("id", "component"), "id", "left")
             .withColumnRenamed("id", "representative"))
    return features.join(groups, "words").join(named, "representative", "left").select(
        "doc_id", F.coalesce("component", "representative").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def one_of_each_class(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that are similar to one that stays: the smallest id of
    each class is kept, with all columns."""
    extra = similarity_classes(docs, threshold).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(stored(extra, "similar-to-kept"), "doc_id", "left_anti").select(*docs.columns)
