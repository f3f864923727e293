"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.session import new_work_dir
from repolens.sources.tables import materialize

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(column: Column) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(column.cast("string"), F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(column, UPPER, UPPER.lower())


def as_struct(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, so that an operator's own columns cannot clash."""
    return F.struct(*[df[c] for c in df.columns]).alias(name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage at files that every executor can read, and lets the planner see the
    true size of the table when it picks a join.
    """
    return materialize(df, new_work_dir(df.sparkSession, label))


def text_rows(batches: Iterator) -> Iterator[tuple]:
    """Rows of Arrow record batches, one tuple per row, a batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
