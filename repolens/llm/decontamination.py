"""Search for benchmark passages in documents, allowing for small edits.

A passage of m characters that occurs with at most k edits shares at least m - q + 1 - k q of its
q-grams with the text, and they lie on at most k + 1 neighbouring diagonals (position in the text
less position in the passage).  So the shared q-grams are counted in bands of diagonals that
overlap by half, bands that reach the bound are kept, and a banded alignment of those regions
gives the true number of edits.

Long benchmark items are searched in windows of ``WINDOW`` characters.  Overlapping windows of
``EXCERPT`` characters, one every ``STEP``, find excerpts wherever they begin; the longer ones allow
more edits in one place.  Items of fewer than ``LEAST_CHARS`` characters count only verbatim and as whole
words, as a few edits would turn them into ordinary text.
The documents are never shuffled: the benchmark's q-gram index travels to them, in blocks of
bounded size, each of which is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.frames import stored, text_rows, whole_text

Q = 8
WINDOW = 160
EXCERPT, STEP = 80, 40
EDIT_SHARE = 0.08
LEAST_CHARS, SHORTEST = 32, 16
# An index takes about 35 bytes a character.
BLOCK_CHARS = 5_000_000
FILTER_BITS = 22
FILTER = np.uint64((1 << FILTER_BITS) - 1)
FACTOR = 0x9E3779B97F4A7C15


def plain(text: str) -> np.ndarray:
    """Code points in lower case with any white space as a space; positions stay the same."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[(points >= 9) & (points <= 13) | (points == 160)] = 32
    return points


def grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``Q`` code points."""
    out, factor = points.astype(np.uint64), FACTOR
    for width in (1, 2, 4):
        if len(out) <= width:
            return np.empty(0, np.uint64)
        out = out[:-width] * np.uint64(factor) + out[width:]
        factor = factor * factor % 2**64
    return out ^ (out >> np.uint64(29))


def edits(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """The fewest edits that turn ``passage`` into a part of ``text``, and that part's bounds.

    Only the ``width`` diagonals from ``first`` on are aligned.  Rows are the passage's characters,
    entry b of a row is the text position row + first + b.  A verbatim copy needs no alignment.
    """
    region = text[max(0, first):max(0, first + len(passage) + width)]
    at = region.tobytes().find(passage.tobytes())
    if at >= 0 and at % 4 == 0:
        return 0, max(0, first) + at // 4, max(0, first) + at // 4 + len(passage)
    far = len(passage) + len(text)
    steps = np.arange(width)
    cost, start = np.zeros(width, np.int64), first + steps
    outside = (start < 0) | (start > len(text))
    cost[outside] = far
    for row, point in enumerate(passage):
        at = row + first + steps
        inside = (at >= 0) & (at < len(text))
        same = np.zeros(width, bool)
        same[inside] = text[at[inside]] == point
        step = np.where(inside, cost + ~same, far)
        skip = np.append(cost[1:] + 1, far)
        start = np.where(skip < step, np.append(start[1:], 0), start)
        best = np.minimum(step, skip)
        # An inserted character moves along the row: the best entry to the left plus the distance.
        left = np.minimum.accumulate(best - steps)
        origin = np.maximum.accumulate(np.where(best - steps == left, steps, 0))
        cost, start = left + steps, start[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), len(passage) + first + end


def _windows(size: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Bounds of an item's windows and of its excerpts.  The last of each ends with the item, so none is
    shorter than it need be."""
    long = [(at, size if size - at <= 1.5 * WINDOW else at + WINDOW) for at in range(0, max(1, size - WINDOW // 2), WINDOW)]
    last = max(0, size - EXCERPT)
    excerpts = [(at, min(size, at + EXCERPT)) for at in (*range(0, last, STEP), last)]
    return long, [bounds for bounds in excerpts if bounds not in long]


def _spread(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The ``times[i]`` numbers from ``first[i]`` on, for each i."""
    return np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())


@dataclass
class Passages:
    """An index of the q-grams of benchmark items, and the windows in which they count.

    ``text`` holds all items one after the other, and the other places refer to it.  The ``places`` of the different
    q-grams ``keys`` begin at ``first``; ``covers`` has for each the first and the number of the windows that hold it,
    and then the same of excerpts.
    A window has its ``sizes``, the edits ``allowed`` in it and the ``least`` q-grams that it then shares.
    """

    text: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    sizes: np.ndarray
    allowed: np.ndarray
    least: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    places: np.ndarray
    covers: list[tuple[np.ndarray, np.ndarray]]
    maybe: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        texts = [plain(text) for _, text in rows]
        begins = np.cumsum([0, *map(len, texts)])
        windows = [[], []]
        for (item, _), text, begin in zip(rows, texts, begins.tolist()):
            for kind, bounds in zip(windows, _windows(len(text)), strict=True):
                kind += [(item, begin + at, begin + stop) for at, stop in bounds]
        found = [grams(text) for text in texts]
        keys = np.concatenate([*found, np.empty(0, np.uint64)])
        places = _spread(begins[:-1], np.array([len(f) for f in found], np.int64)).astype(np.uint32)
        order = np.argsort(keys, kind="stable")
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[keys & FILTER] = True
        items, starts, stops = np.array([*windows[0], *windows[1]], np.int64).reshape(-1, 3).T.copy()
        sizes = stops - starts
        allowed = np.where(sizes < LEAST_CHARS, 0, sizes * EDIT_SHARE).astype(np.int64)
        keys, places = keys[order], places[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        covers = []
        for begin, end in ((0, len(windows[0])), (len(windows[0]), len(items))):
            # Neither starts nor stops go back from one window to the next, so those of a place are neighbours.
            low = np.searchsorted(stops[begin:end], places + np.int64(Q))
            times = np.maximum(0, np.searchsorted(starts[begin:end], places, "right") - low)
            covers.append(((low + begin).astype(np.uint32), times.astype(np.uint8)))
        return cls(np.concatenate([*texts, np.empty(0, np.uint32)]), items, starts, stops, sizes, allowed,
                   sizes - Q + 1 - allowed * Q, keys[first], np.append(first, len(keys)), places, covers, maybe)

    def _covering(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows that hold some q-grams, and for each the number of its q-gram."""
        windows, grams_of = [], []
        for first, times in self.covers:
            times = times[entries].astype(np.int64)
            windows.append(_spread(first[entries].astype(np.int64), times))
            grams_of.append(np.repeat(np.arange(len(entries)), times))
        return np.concatenate(windows), np.concatenate(grams_of)

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``item, start, stop, edits`` of each window that ``text`` holds.

        Edits count in the longest windows only: one that overlaps another counted one has 0.
        """
        points = plain(text)
        found = grams(points)
        if not len(self.keys):
            return
        at = np.flatnonzero(self.maybe[found & FILTER])
        number = np.minimum(np.searchsorted(self.keys, found[at]), len(self.keys) - 1)
        there = self.keys[number] == found[at]
        at, number = at[there], number[there]
        low, times = self.first[number], self.first[number + 1] - self.first[number]
        entry = _spread(low, times)
        window, gram = self._covering(entry)
        sizes, allowed, least = self.sizes, self.allowed, self.least
        # Most windows share too few q-grams with the whole text to reach the bound in any band.
        likely = (np.bincount(window, minlength=len(sizes)) >= least)[window]
        if not likely.any():
            return
        window, gram = window[likely], gram[likely]
        place, at = self.places[entry[gram]] - self.starts[window], np.repeat(at, times)[gram]
        # A q-gram of the passage counts once for each band, however often the text repeats it.
        band = (at - place + sizes[window]) // (allowed[window] + 1)
        span = np.int64(len(points) + 2 * WINDOW + 2)
        best: dict[int, tuple[int, int, int]] = {}
        key = (window * span + band) * (2 * WINDOW) + place
        hit = np.unique(np.concatenate((key, key - 2 * WINDOW))) // (2 * WINDOW)
        keys, shared = np.unique(hit, return_counts=True)
        for key in keys[shared >= least[keys // span]]:
            w, b = int(key // span), int(key % span)
            k = int(allowed[w])
            passage = self.text[self.starts[w]:self.stops[w]]
            wrong, start, stop = edits(passage, points, b * (k + 1) - int(sizes[w]), 2 * (k + 1))
            if len(passage) < LEAST_CHARS and not _whole_words(points, start, stop):
                continue
            if wrong <= k and (w not in best or wrong < best[w][0]):
                best[w] = wrong, start, stop
        counted: dict[int, list[tuple[int, int]]] = {}
        for w in sorted(best, key=lambda w: (-int(sizes[w]), w)):
            wrong, start, stop = best[w]
            first, end = int(self.starts[w]), int(self.stops[w])
            others = counted.setdefault(int(self.items[w]), [])
            if any(first < b and a < end for a, b in others):
                wrong = 0
            else:
                others.append((first, end))
            yield int(self.items[w]), start, stop, wrong


def _whole_words(points: np.ndarray, start: int, stop: int) -> bool:
    """Whether neither end of a part lies within a word."""
    def inside(at: int) -> bool:
        return 0 < at < len(points) and chr(points[at - 1]).isalnum() and chr(points[at]).isalnum()

    return not inside(start) and not inside(stop)


def passage_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Iterator[Broadcast]:
    """The benchmark's passages in broadcasts of about ``BLOCK_CHARS`` characters each.

    Items of fewer than ``SHORTEST`` characters, such as "true or false", are ordinary text and are left out.
    """
    items = stored(benchmark.select(benchmark[item_col].cast("long").alias("item_id"),
                                    whole_text(benchmark[text_col]).alias("text"))
                   .where(F.length("text") >= SHORTEST).distinct(), "benchmark-items")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(
            Passages.of([(r.item_id, r.text) for r in part.toLocalIterator()]))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items that documents hold: ``doc_id, item_id, start, stop, edits``.

    One row per document and item; the span covers all windows of the item that were found, in
    code points, and ``edits`` adds up the edits of those that don't overlap.  Null texts count as empty.
    Rows that repeat an id count as one document, whose spans and edits are taken together.
    """
    schema = "doc_id long, item_id long, start long, stop long, edits long"
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).alias("text"))

    def search(block: Broadcast) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in text_rows([batch])
                        for found in block.value.find(text)]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start", "stop", "edits"])

        return texts.mapInArrow(find, schema)

    none = docs.sparkSession.createDataFrame([], schema)
    return (reduce(DataFrame.union, map(search, passage_blocks(benchmark)), none).groupBy("doc_id", "item_id")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("edits").alias("edits")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, with all columns.

    Documents with a null or empty text stay, and so do those with a null id, if their text is clean.
    """
    def clean(block: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([next(block.value.find(t), None) is None for t in texts], dtype=bool)

        return holds_none(whole_text(docs["text"]))

    return reduce(DataFrame.where, map(clean, passage_blocks(benchmark)), docs)
