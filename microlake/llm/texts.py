"""Words, word shingles and text keys as built-in Spark expressions, and size-checked broadcasts.

A word is a run of ASCII letters, ASCII digits and characters outside ASCII; letters are
compared in lower case. NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.workspace import shared_dir

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
SIMILAR = 0.8
BROADCAST_CELLS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order, lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def shingles(word_list: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``size`` words, in order; empty for shorter texts."""

    def rolled(w: Column) -> Column:
        hashed = F.transform(
            w, lambda word, i: F.xxhash64(word, *[F.get(w, i + step) for step in range(1, size)])
        )
        return F.slice(hashed, F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(0)))

    return let(word_list, rolled)


def text_key(text: Column) -> Column:
    """128-bit key of a text; equal texts, and only they, share it. NULL and '' have two keys."""
    return F.struct(
        F.xxhash64(text).alias("a"),
        F.xxhash64(F.lit(1), text, text.isNull()).alias("b"),
    )


def unit_draw(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone, evenly spread."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def stored(table: DataFrame) -> DataFrame:
    """``table`` computed once and kept in the shared checkpoint folder, so that a lost executor
    costs no recomputation of what came before."""
    shared_dir(table.sparkSession)
    return table.checkpoint()


def small_or_shuffled(table: DataFrame, cells: Column | None = None,
                      limit: int = BROADCAST_CELLS) -> DataFrame:
    """``table`` marked for broadcast if it holds at most ``limit`` cells, else unchanged, so that
    a join shuffles it. ``cells`` counts what a row holds, 1 by default. Pass a stored table: its
    size is measured by a count."""
    held = table.agg(F.coalesce(F.sum(F.lit(1) if cells is None else cells), F.lit(0))).first()[0]
    return F.broadcast(table) if held <= limit else table
