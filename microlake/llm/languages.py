"""Tell languages apart with a bit-sliced Bloom filter of letter runs.

Every language has a Bloom filter of the letter runs typical for it. The filters are sliced: one
table holds, for each position, a mask of the languages whose filter has that bit set, in as many
numbers as there are languages for. Three lookups then give all languages that contain a run, as a mask. The masks of a text are counted by
language, and the counts are corrected for the filters' false positives. The highest count wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.samples import held_out, sample_labels
from microlake.llm.shingling import scramble, text_bytes
from microlake.sources.tables import read_table

# Labelled texts of each language that are read to the driver, at most about this many.
SAMPLE_PER_LANGUAGE = 800
RUN_BYTES = 5
# A run with fewer letters says nothing about a language.
LEAST_LETTERS = 3
FILTER_BITS = 20
LOOKUPS = 3
BLOCK = 1 << 18
UNKNOWN = "und"

_MASKS = (np.uint8, np.uint16, np.uint32, np.uint64)


def _letters() -> np.ndarray:
    """Each byte as a letter in lower case; everything that is no letter is one gap."""
    values = np.full(256, 32, np.uint64)
    for b in range(256):
        if b >= 128 or chr(b).isalpha():
            values[b] = ord(chr(b).lower()) if b < 128 else b
    return values


_LETTERS = _letters()


def letter_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of RUN_BYTES bytes, as numbers, in blocks of bounded size: the first text of the block,
    the runs, and where each text's runs start. A long text is spread over several blocks. Runs
    with fewer than LEAST_LETTERS letters are 0."""
    data, offsets = text_bytes(column)
    for start in range(0, len(data), BLOCK):
        end = min(start + BLOCK, len(data) - RUN_BYTES + 1)
        if end <= start:
            return
        values = _LETTERS[data[start:end + RUN_BYTES - 1]]
        runs = np.zeros(end - start, np.uint64)
        for step in range(RUN_BYTES):
            runs = (runs << np.uint64(8)) | values[step:step + len(runs)]
        gaps = np.concatenate([[0], np.cumsum(values == 32)])
        runs[gaps[RUN_BYTES:] - gaps[:-RUN_BYTES] > RUN_BYTES - LEAST_LETTERS] = 0
        first = int(np.searchsorted(offsets, start, "right")) - 1
        last = int(np.searchsorted(offsets, end, "left"))
        cuts = offsets[first:last + 1]
        for back in range(1, RUN_BYTES):  # a run must not reach into the next text
            across = cuts[1:] - back
            runs[across[(across >= start) & (across < end)] - start] = 0
        yield first, runs, np.clip(cuts, start, end) - start


@dataclass(frozen=True)
class LanguageFilters:
    """``slices`` has a mask of languages for each filter position, in one or more columns."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_rates: np.ndarray

    def masks(self, runs: np.ndarray) -> np.ndarray:
        """For each run, the languages whose filter contains it, as a row of masks."""
        mixed = scramble(runs)
        found = None
        for lookup in range(LOOKUPS):
            at = (mixed >> np.uint64(lookup * FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)
            mask = self.slices[at.astype(np.int64)]
            found = mask if found is None else found & mask
        found[runs == 0] = 0
        return found

    def shares(self, column: pa.Array) -> np.ndarray:
        """Share of each text's runs that each language contains, false positives taken out."""
        counts = np.zeros((len(column), len(self.languages)))
        total = np.zeros(len(column))
        for first, runs, cuts in letter_runs(column):
            masks = self.masks(runs)
            texts = slice(first, first + len(cuts) - 1)

            def per_text(hits: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(hits)])[cuts])

            total[texts] += per_text(runs != 0)
            for number in range(len(self.languages)):
                column, bit = divmod(number, 8 * masks.itemsize)
                counts[texts, number] += per_text((masks[:, column] >> masks.dtype.type(bit)) & 1)
        found = (counts - total[:, None] * self.false_rates) / (1 - self.false_rates)
        return np.clip(found / np.maximum(total, 1)[:, None], 0, 1)


def fit_languages(texts: Mapping[str, Sequence[str]]) -> LanguageFilters:
    """Build the filters from sample texts of each language, however many there are.

    A run belongs to a language if it occurs there more than once and at least a third as often,
    for the amount of text, as in any other language.
    """
    languages = tuple(sorted(texts, key=lambda name: (-len(texts[name]), name)))
    rates: dict[str, Counter] = {}
    for name in languages:
        seen: list[np.ndarray] = []
        for _, runs, _ in letter_runs(pa.array([f"  {t}  " for t in texts[name]], pa.string())):
            seen.append(runs[runs != 0])
        values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]),
                                   return_counts=True)
        enough = counts > 1
        rates[name] = dict(zip(values[enough].tolist(),
                               (counts[enough] / max(counts.sum(), 1)).tolist()))
    highest: dict[int, float] = {}
    for own in rates.values():
        for run, rate in own.items():
            highest[run] = max(highest.get(run, 0.0), rate)
    kind = next((m for m in _MASKS if np.iinfo(m).bits >= len(languages)), np.uint64)
    bits = np.iinfo(kind).bits
    slices = np.zeros((1 << FILTER_BITS, max(-(-len(languages) // bits), 1)), kind)
    filled = np.zeros(len(languages))
    for number, name in enumerate(languages):
        column, bit = divmod(number, bits)
        typical = np.array([run for run, rate in rates[name].items() if 3 * rate >= highest[run]],
                           np.uint64)
        mixed = scramble(typical)
        for lookup in range(LOOKUPS):
            at = (mixed >> np.uint64(lookup * FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)
            slices[at.astype(np.int64), column] |= kind(1 << bit)
        filled[number] = ((slices[:, column] >> kind(bit)) & 1).mean()
    return LanguageFilters(languages, slices, filled**LOOKUPS)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                    language: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Build the filters from about ``per_language`` texts of each language. NULL languages and
    empty texts are left out."""
    worded = labelled.filter(F.length(text) > 0)
    rows = sample_labels(worded, key, language, per_language).select(
        F.col(language).alias("language"), F.col(text).alias("text")).toPandas()
    return fit_languages({k: v.text.tolist() for k, v in rows.groupby("language")})


def identify_languages(documents: DataFrame, filters: LanguageFilters,
                       text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``score`` is the share of the text's letter runs that the language contains, from 0 to 1. Runs
    with fewer than LEAST_LETTERS letters don't count. Ties go to the language with more samples. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if no language was learned. The whole text counts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            if not known.languages:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(batch), "score": 0.0})
                continue
            shares = known.shares(pa.array(batch, pa.large_string()))
            best = shares.argmax(1)
            yield pd.DataFrame({"lang": np.array(known.languages, object)[best],
                                "score": shares[np.arange(len(best)), best]})

    padded = F.concat(F.lit("  "), F.coalesce(F.col(text), F.lit("")), F.lit("  "))
    worded = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kept = [F.col(f"`{c}`") for c in documents.columns
            if c.lower() not in ("lang_pred", "score")]
    found = documents.select(*kept, worded.alias("__worded"), F.pandas_udf(
        identified, "lang string, score double")(padded).alias("__found"))
    return found.select(
        *kept, F.when(F.col("__worded"), F.col("__found.lang")).otherwise(UNKNOWN)
        .alias("lang_pred"),
        F.when(F.col("__worded"), F.col("__found.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter of the ids."""
    documents = read_table(spark, tables_dir, "documents")
    filters = learn_languages(documents.filter(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
