"""Packing of tokenised documents into training sequences of fixed length.

How the pieces fit together depends on their lengths only, and there are at most ``capacity``
different lengths.  So Spark tokenises the documents and counts the lengths, the bin-packing
problem is solved on those counts, and Spark assigns every piece its place.

The solution follows the linear grouping scheme: large lengths are sorted and cut into groups of
equal numbers of pieces, each group is rounded up to its longest piece, good configurations are
searched for the few sizes that remain, the actual pieces then take the places of the rounded
ones, and the small pieces go where they fit best.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.frames import stored, text_rows, whole_text
from repolens.llm.tokens import packed, tokens_of

CAPACITY = 2048
END_ID = 0
ID = np.dtype("<u4")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Pieces of tokenised documents: ``doc_id, piece, start, length, ids, part, nth``.

    A document is its text's ids and then ``END_ID``; a null text is just that.  Strings of special tokens
    inside a text become those tokens, as is the tokenizer's default.  Rows that repeat an id are packed each.  Documents longer
    than ``capacity`` are cut into pieces of that length, the first of which may be shorter.
    ``ids`` holds little-endian 32-bit numbers.  ``nth`` numbers the pieces of equal length in
    partition ``part`` from 0; both are meaningful once the result is stored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
    end = np.array([END_ID], ID).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(tokenizer)
        part, counts = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for rows in batched(text_rows(batches), 256):
            out = []
            for doc_id, text in rows:
                ids = packed(tokens.ids([text])[0]) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    length = stop - start
                    out.append((doc_id, piece, start, length, ids[4 * start:4 * stop], part, counts[length]))
                    counts[length] += 1
                    start, piece = stop, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(),
                            pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       whole_text(docs[text_col]).alias("text")).mapInArrow(cut, schema)


def _groups(counts: np.ndarray, smallest: int, groups: int) -> list[tuple[int, list[list[int]]]]:
    """Large pieces, longest first, in groups of equal numbers: rounded size, [length, number]s."""
    lengths = [n for n in range(len(counts) - 1, smallest - 1, -1) if counts[n]]
    share = max(1, -(-int(sum(counts[n] for n in lengths)) // groups))
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in lengths:
        left = int(counts[length])
        while left:
            if not room:
                out.append((length, []))
                room = share
            taken = min(left, room)
            out[-1][1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def _fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size to take so that their sum comes closest to ``room``.

    Bit n of a mask says that the sum n can be reached; the masks are walked back to a choice.
    """
    full, reach = (1 << (room + 1)) - 1, [1]
    for size, number in zip(sizes, left, strict=True):
        mask = reach[-1]
        for _ in range(min(number, room // size)):
            mask |= (mask << size) & full
        reach.append(mask)
        if mask >> room & 1:
            break
    total, taken = reach[-1].bit_length() - 1, {}
    for i in range(len(reach) - 2, -1, -1):
        while not reach[i] >> total & 1:
            taken[i] = taken.get(i, 0) + 1
            total -= sizes[i]
    return taken


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, groups: int = CAPACITY,
                   small: float = 1 / 16) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences with ``counts[n]`` pieces of each length n.

    Returns kinds of sequences as (number of such sequences, [(length, pieces of it in each)]).
    The work and the number of kinds depend on ``capacity`` and ``groups``, not on the counts.
    """
    smallest = max(1, int(capacity * small))
    grouped = _groups(counts, smallest, groups)
    sizes, left = [g[0] for g in grouped], [sum(n for _, n in g[1]) for g in grouped]
    kinds: list[tuple[int, list[tuple[int, int]]]] = []
    for i in range(len(sizes)):
        while left[i]:
            left[i] -= 1
            taken = _fullest(sizes[i:], left[i:], capacity - sizes[i])
            left[i] += 1
            used = {i: 1}
            for k, n in taken.items():
                used[i + k] = used.get(i + k, 0) + n
            times = min(left[k] // n for k, n in used.items())
            for k, n in used.items():
                left[k] -= n * times
            kinds += _substitute(grouped, used, times)
    return _best_fit(kinds, counts, smallest, capacity)


def _substitute(grouped: list, used: dict[int, int], times: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Put actual pieces, longest first, in the places that ``used`` gives to rounded ones."""
    out = []
    while times:
        lengths: dict[int, int] = {}
        step = times
        for k, n in used.items():
            length, there = grouped[k][1][-1]
            if there >= n:
                lengths[length] = lengths.get(length, 0) + n
                step = min(step, there // n)
            else:
                # The last few of a length share a sequence with the next length of the group.
                step, need, at = 1, n, len(grouped[k][1]) - 1
                while need:
                    length, there = grouped[k][1][at]
                    lengths[length] = lengths.get(length, 0) + min(there, need)
                    need, at = need - min(there, need), at - 1
        for k, n in used.items():
            need = n * step
            while need:
                run = grouped[k][1][-1]
                taken = min(run[1], need)
                run[1], need = run[1] - taken, need - taken
                if not run[1]:
                    grouped[k][1].pop()
        out.append((step, sorted(lengths.items(), reverse=True)))
        times -= step
    return out


def _best_fit(kinds: list, counts: np.ndarray, smallest: int, capacity: int) -> list:
    """Add the small pieces, longest first, where the least room is left."""
    by_room: dict[int, list] = {}
    for times, parts in kinds:
        by_room.setdefault(capacity - sum(n * k for n, k in parts), []).append((times, parts))
    for length in range(smallest - 1, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            times, parts = by_room[room].pop() if room is not None else (left, [])
            free = capacity if room is None else room
            each = min(free // length, left)
            filled = min(times, left // each)
            if room is not None and times > filled:
                by_room[room].append((times - filled, parts))
            elif room is not None and not by_room[room]:
                del by_room[room]
            by_room.setdefault(free - each * length, []).append((filled, [*parts, (length, each)]))
            left -= each * filled
    return [kind for same in by_room.values() for kind in same]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``token_pieces``, replacing ``part, nth``."""
    spark = pieces.sparkSession
    by_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    rows, sequence, placed = [], 0, [0] * (capacity + 1)
    for times, parts in plan_sequences(counts, capacity):
        offset = 0
        for length, each in parts:
            last = placed[length] + each * times
            rows.append((length, placed[length], last, each, sequence, offset))
            placed[length], offset = last, offset + each * length
        sequence += times
    places = spark.createDataFrame(
        rows, "length long, first long, last long, each long, sequence long, offset0 long")
    before = by_part.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    # The ranks grow with the number of partitions, so they are merged and not broadcast.
    ranked = pieces.join(stored(before, "piece-ranks").hint("merge"), ["part", "length"]).withColumn(
        "rank", F.col("before") + F.col("nth"))
    nth = F.col("rank") - F.col("first")
    found = ranked.join(F.broadcast(places.withColumnRenamed("length", "size")),
                        (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("last")))
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return found.select(*kept, (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                        (F.col("offset0") + nth % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Sequences of at most ``capacity`` tokens, as few as can be found, one row per piece:
    ``doc_id, piece, start, length, ids, sequence_id, offset``."""
    return place_pieces(stored(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)
