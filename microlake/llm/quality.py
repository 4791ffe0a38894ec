"""Score text quality by how well dictionaries of good and bad text compress it.

One zstandard dictionary is built from texts labelled good, one from texts labelled bad. A text is
compressed with both; the difference of the sizes, over their sum, says which it is more like. A
logistic curve, fitted on labelled texts that the dictionaries haven't seen, turns the difference
and the compression ratio (a text that repeats itself shrinks to almost nothing) into a
probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.samples import held_out, sample_labels
from microlake.llm.texts import small_or_shuffled, stored
from microlake.sources.tables import read_table

# Labelled texts of each class that are read to the driver, at most about this many.
SAMPLE_PER_CLASS = 2000
DICTIONARY_SHARE = 0.6
DICTIONARY_BYTES = 65_536
# Long texts are compressed piece by piece, so that each piece leans on the dictionary.
PIECE_BYTES = 1000
GOOD = 0.7


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: Sequence[str]) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text for a trained dictionary
        return b"".join(pieces)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the logistic curve over (size difference, log ratio, 1). A model that has
    seen one class only has no dictionaries and gives every text the share of good labels."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...]

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        compress = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=1)
            compress.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False,
                write_dict_id=False).compress)
        out = np.ones((len(texts), 3))
        for i, text in enumerate(texts):
            pieces = _pieces(text)
            as_good = sum(len(compress[0](piece)) for piece in pieces)
            as_bad = sum(len(compress[1](piece)) for piece in pieces)
            size = sum(map(len, pieces))
            out[i, 0] = (as_bad - as_good) / (as_bad + as_good + 100)
            out[i, 1] = np.log((as_bad + as_good + 1) / (size + 1))
        return out

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        if not self.good:
            return np.full(len(texts), self.curve[0])
        return 1 / (1 + np.exp(-self.features(texts) @ np.array(self.curve)))


def _fit_curve(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by steps with a fixed bound on the curvature, which always
    converge."""
    mean, spread = features[:, :-1].mean(0), features[:, :-1].std(0) + 1e-9
    scaled = features.copy()
    scaled[:, :-1] = (features[:, :-1] - mean) / spread
    ridge = 1e-4 * len(scaled)
    step = np.linalg.inv(0.25 * (scaled * weight[:, None]).T @ scaled + ridge * np.eye(3))
    curve = np.zeros(3)
    for _ in range(500):
        miss = 1 / (1 + np.exp(-scaled @ curve)) - good
        curve -= step @ (scaled.T @ (weight * miss) + ridge * curve)
    slopes = curve[:-1] / spread
    return (*slopes, curve[-1] - slopes @ mean)


def fit_quality(good: Sequence[str], bad: Sequence[str], good_share: float) -> QualityModel:
    """Fit on labelled texts; ``good_share`` is the share of good texts where it will be used."""
    if len(good) < 2 or len(bad) < 2:
        return QualityModel(b"", b"", (good_share,))
    cut_good, cut_bad = (max(1, int(len(x) * DICTIONARY_SHARE)) for x in (good, bad))
    model = QualityModel(_dictionary(good[:cut_good]), _dictionary(bad[:cut_bad]), ())
    if not model.good or not model.bad:
        return QualityModel(b"", b"", (good_share,))
    unseen = [*good[cut_good:], *bad[cut_bad:]]
    is_good = np.arange(len(unseen)) < len(good) - cut_good
    weight = np.where(is_good, good_share / is_good.mean(), (1 - good_share) / (~is_good).mean())
    curve = _fit_curve(model.features(unseen), is_good, weight)
    return QualityModel(model.good, model.bad, curve)


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id",
                  text: str = "text", label: str = "quality",
                  per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on a sample of about ``per_class`` labelled documents of each class (1 good, 0 bad).

    Labels without a document, and other or NULL labels, are left out. Without any label, every
    text scores 0.5.
    """
    labels = labels.select(F.col(key).alias("__key"), F.col(label).cast("int").alias("label"))
    labels = labels.filter(F.col("label").isin(0, 1))
    total = labels.agg(F.avg("label")).first()[0]
    chosen = stored(sample_labels(labels, "__key", "label", per_class))
    rows = documents.join(small_or_shuffled(chosen), F.col(key) == F.col("__key")).filter(
        F.length(text) > 0).select(F.xxhash64("__key").alias("at"), F.col(text).alias("text"),
                                   "label").toPandas().sort_values("at", kind="stable")
    return fit_quality(rows.text[rows.label == 1].tolist(), rows.text[rows.label == 0].tolist(),
                       0.5 if total is None else float(total))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability of good quality, which replaces a column of
    that name. The whole text counts. NULL scores as empty text does."""

    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch.tolist()))

    return documents.withColumn("score", F.pandas_udf(scored, "double")(F.col(text)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out quarter of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    scored = score_quality(documents, learn_quality(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))
