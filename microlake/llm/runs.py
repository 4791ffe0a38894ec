"""Find stretches of a text that repeat themselves, and collapse each to its first round.

A run is a stretch of words in which words ``period`` apart are the same. Every word of a run
occurs in it at least as often as the run has rounds. So a word that is too rare in a stretch of text
belongs to no run there, and the stretch is split at it. The parts are split again by the words that
are too rare within them, until nothing changes. In ordinary text nothing is left by then; what is
left is scanned for runs, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from microlake.llm.shingling import slices

ROUNDS = 4
LEAST_WORDS = 6
FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("runs", ArrayType(StructType([
        StructField(name, LongType()) for name in ("start", "length", "period")]))),
    StructField("collapsed", StringType()),
])


def split_by_rare_words(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS,
                        least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """First and last position (exclusive) of the stretches that may hold runs.

    ``words`` are the words of many texts as numbers, ``text`` says which text each belongs to. In
    every stretch returned, each word occurs at least ``rounds`` times.
    """
    at, part, found = np.arange(len(words)), text, []
    while len(at):
        _, part = np.unique(part, return_inverse=True)
        pairs, _ = pd.factorize(part * (int(words.max()) + 1) + words[at])
        rare = np.bincount(pairs)[pairs] < rounds
        short = np.bincount(part)[part] < least
        settled = (np.bincount(part, weights=rare) == 0)[part]
        whole = at[settled & ~short]
        if len(whole):
            ends = np.flatnonzero(np.diff(part[settled & ~short])) + 1
            found += zip(whole[np.r_[0, ends]].tolist(), (whole[np.r_[ends - 1, -1]] + 1).tolist())
        left = ~(settled | short | rare)
        at, part = at[left], part[left]
        part = np.cumsum(np.r_[True, (np.diff(at) != 1) | (np.diff(part) != 0)][:len(at)])
    return found


def _same_until(same_at, limit: int) -> int:
    """The smallest step below ``limit`` at which two words differ, or ``limit``. ``same_at`` compares
    the steps from a to b at once."""
    first, size = 0, 64
    while first < limit:
        same = same_at(first, min(first + size, limit))
        if not same.all():
            return first + int(same.argmin())
        first, size = first + size, size * 2
    return limit


def runs_of(w: np.ndarray, rounds: int = ROUNDS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a stretch as (start, length, period), by start and period.

    A run of period q with r rounds holds r multiples of q in a row, and the words there are the same.
    So for each q only these are compared, and the neighbourhood only where r in a row agree. Where
    a run of a smaller period covers all r, q is no smallest period (for r of three or more).
    """
    found, size = [], len(w)
    reach = np.zeros(size, np.int64)  # how far runs that hold a position go
    for q in range(1, size // rounds + 1):
        sampled = w[::q]
        same = sampled[1:] == sampled[:-1]
        agree = same[:len(same) - rounds + 2]
        for step in range(1, rounds - 1):
            agree = agree & same[step:len(same) - rounds + 2 + step]
        hits = np.flatnonzero(agree) * q
        hits = hits[reach[hits] <= hits + (rounds - 1) * q]
        upto = -1
        for i in hits.tolist():
            if i < upto:
                continue
            upto = i + _same_until(lambda a, b: w[i + a:i + b] == w[i + q + a:i + q + b], size - q - i)
            if upto - i < (rounds - 1) * q - q:
                continue
            start = i - _same_until(
                lambda a, b: (w[i - b:i - a] == w[i + q - b:i + q - a])[::-1], i)
            end = upto + q
            if end - start >= max(least, rounds * q) and reach[start] < end:
                found.append((start, end - start, q))
                np.maximum(reach[start:end], end, out=reach[start:end])
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(texts: pa.Array, rounds: int, least: int) -> pa.StructArray:
    cut = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = cut.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy())
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    begins = np.searchsorted(text, np.arange(len(texts) + 1))

    kept, rows = np.ones(len(words), bool), []
    for first, last in sorted(split_by_rare_words(numbers, text, rounds, least)):
        for start, length, period in runs_of(numbers[first:last], rounds, least):
            kept[first + start + period:first + start + length] = False
            rows.append((text[first], first + start - begins[text[first]], length, period))
    rows = np.array(rows, np.int64).reshape(-1, 4)
    runs = pa.StructArray.from_arrays(
        [pa.array(rows[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)).astype(np.int32)), runs)
    ends = np.r_[0, np.cumsum(kept)][begins].astype(np.int32)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(begins)), runs, collapsed], ["n_words", "runs", "collapsed"])


def find_runs(documents: DataFrame, text: str = "text", rounds: int = ROUNDS,
              least: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``, which replace columns so named.

    Words lie between ASCII white space and are compared as they are. ``runs`` lists the start (in
    words, from 0), length and smallest period of every run that has at least ``rounds`` periods and
    ``least`` words and can't be made longer, by start and period. ``collapsed`` is the text without
    the words that any run holds after its first period, its words one space apart. NULL and
    empty texts have no words, no runs and an empty ``collapsed``. Equal rows give equal rows.
    """
    if rounds < 3:
        raise ValueError("runs are found from three rounds on")

    added = ("n_words", "runs", "collapsed")
    kept = [c for c in documents.columns if c.lower() not in added]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    rows = documents.select(row, F.col(text).alias("text"))
    schema = StructType([rows.schema["row"], *FOUND.fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                found = _collapse(part.column("text"), rounds, least).flatten()
                yield pa.RecordBatch.from_arrays([part.column("row"), *found], schema.names)

    return rows.mapInArrow(find, schema).select(
        *[F.col(f"row.`{c}`") for c in kept], *FOUND.names)
