"""Quality grades of documents by ordinal regression on rated examples.

The model is the cumulative-link one: the chance that a document's grade is at least j is
sigmoid(w x - t_j), with one set of weights w for all grades and ordered thresholds t_j.  It gives
both an expected grade and the probability of reaching a grade, which is what selection uses.

The features x are hashed: the words that a text uses, and properties of the text as a whole (how
much of it is upper case, punctuation, repeated words and so on) in steps, which are hashed like
words.  Weights are fitted on at most ``SAMPLE`` rated documents, with a penalty that leaves most
of them at zero.  Every document is then scored in the pass that reads it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.frames import stored, text_rows, whole_text

SAMPLE = 12_000
SLOTS = 1 << 18
PENALTY = 2e-4
ROUNDS = 200
REMEMBERED = 500_000
LEAST_CHANCE = 0.5
MARKS = re.compile(r"[^\w\s]{2,}|[|<>{}\[\]\\~^=*#$%&@_]")


class WordSlots(dict):
    """The feature slot of each word, in lower case and without marks at its edges."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = slot = slot_of(word.strip(".,;:!?()\"'").lower())
        return slot


def slot_of(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % SLOTS


_SLOTS = WordSlots()


def features(text: str) -> np.ndarray:
    """The distinct feature slots of a text; words count in lower case without edge marks."""
    words = text.split()
    total, chars = max(1, len(words)), max(1, len(text))
    distinct = set(words)
    marks = MARKS.findall(text)
    shares = {
        "upper": sum(w.isupper() and len(w) > 1 for w in words) / total,
        "marks": len(marks) / total,
        "repeated": 1 - len(distinct) / total,
        "in a row": sum(map(str.__eq__, words, words[1:])) / total,
        "digits": sum(map(text.count, "0123456789")) / chars,
        "lines": text.count("\n") / total,
    }
    names = {f"mark {m[:3]}" for m in set(marks)}
    # A share is told by all the steps that it reaches, so its effect can only build up.
    names.update(f"{name} over {step}" for name, share in shares.items()
                 for step in (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9) if share > step)
    names.update(f"words over {2**k}" for k in range(2, 16) if len(words) > 2**k)
    return np.unique(np.array([*map(_SLOTS.__getitem__, distinct), *map(slot_of, names)], np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``weights`` by feature slot; ``thresholds[j]`` is what a text needs for grade j + 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, slots: np.ndarray) -> np.ndarray:
        """The chance of reaching grade 1, 2 and so on; their sum is the expected grade."""
        return _sigmoid(self.weights[slots].sum() - self.thresholds)


def fit_grades(slots: list[np.ndarray], grades: np.ndarray, top: int) -> GradeModel:
    """Maximum likelihood with an absolute-value penalty on the weights, by proximal gradient
    steps with momentum and a step size per weight.  Without examples every grade is as likely."""
    weights, thresholds = np.zeros(SLOTS), np.linspace(-1, 1, top) if top > 1 else np.zeros(top)
    if not slots:
        return GradeModel(weights, thresholds)
    column = np.concatenate(slots)
    used, column = np.unique(column, return_inverse=True)
    row = np.repeat(np.arange(len(slots)), list(map(len, slots)))
    # A slot that few texts have gets a small curvature bound and so a large step.
    common = np.bincount(column).astype(float)
    width = np.bincount(row, weights=np.sqrt(common[column]), minlength=len(slots))
    bound = 0.25 * np.bincount(column, weights=width[row]) / np.sqrt(common) / len(slots) + 1e-6
    w = ahead = np.zeros(len(used))
    t = ahead_t = thresholds
    pace = 1.0
    for _ in range(ROUNDS):
        score = np.bincount(row, weights=ahead[column], minlength=len(slots))
        # Chances at the upper and lower end of the grade: P(>= grade) and P(>= grade + 1).
        ends = np.concatenate(([-np.inf], ahead_t, [np.inf]))
        above, below = _sigmoid(score - ends[grades]), _sigmoid(score - ends[grades + 1])
        above, below = np.where(grades == 0, 1.0, above), np.where(grades == top, 0.0, below)
        chance = np.maximum(above - below, 1e-9)
        slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
        slope = np.bincount(column, weights=(slope_below - slope_above)[row]) / len(slots)
        slope_t = np.array([slope_above[grades == j + 1].sum() - slope_below[grades == j].sum()
                            for j in range(top)]) / len(slots)
        moved = ahead - slope / bound
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - PENALTY / bound)
        new_t = np.maximum.accumulate(ahead_t - slope_t)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - w)
        ahead_t = new_t
        w, t, pace = new, new_t, next_pace
    weights[used] = w
    return GradeModel(weights, t)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, top: int, id_col: str = "doc_id",
                   text_col: str = "text") -> GradeModel:
    """Fit the model on the rated documents.

    ``ratings`` has ``doc_id, grade`` with grades from 0 to ``top``; rows with nulls are ignored
    and, where they are many, the ``SAMPLE`` with the smallest id hashes are used.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(grade, features(text)) for text, grade in text_rows([batch])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in rows], pa.int32()), pa.array([s.tobytes() for _, s in rows], pa.binary())],
                ["grade", "slots"])

    chosen = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, top))
              .select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), whole_text(docs[text_col]).alias("text"))
    # Both the join and the collected features are bounded by SAMPLE.
    examples = (texts.join(F.broadcast(stored(chosen, "rated-sample")), "doc_id").select("text", "grade")
                .mapInArrow(extract, "grade int, slots binary").collect())
    return fit_grades([np.frombuffer(r.slots, np.int32) for r in examples],
                      np.array([r.grade for r in examples], np.int64), top)


def grades(text: Column, model: GradeModel, select: int) -> Column:
    """A struct of the text's ``expected_grade`` and its ``chance`` of grade ``select`` or better."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([shared.value.at_least(features(t)) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": chances.sum(axis=1), "chance": chances[:, select - 1]})

    return grade(whole_text(text))


def grade_documents(docs: DataFrame, ratings: DataFrame, top: int, select: int, least_chance: float = LEAST_CHANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, expected_grade, chance, kept``.

    ``chance`` is the probability of grade ``select`` or better, and a document is kept if it is at
    least ``least_chance``.  A null text counts as empty.  Without ratings all grades are guesses.
    """
    model = fit_on_ratings(docs, ratings, top, id_col, text_col)
    graded = docs.select(docs[id_col].alias("doc_id"), grades(docs[text_col], model, select).alias("g"))
    return graded.select("doc_id", "g.*", (F.col("g.chance") >= least_chance).alias("kept"))


def ratings_of(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from two judgements: a point for good quality, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def drop_low_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without documents that are probably poor or toxic, with all columns."""
    model = fit_on_ratings(docs, ratings_of(labels), top=2)
    return docs.where(grades(docs["text"], model, select=2)["chance"] >= LEAST_CHANCE)
