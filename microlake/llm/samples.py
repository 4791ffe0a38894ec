"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.llm.texts import unit_draw


def sample_labels(labelled: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer, chosen by the hash of
    ``key``. NULL labels are left out. Equal keys are chosen together."""
    known = labelled.filter(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == value) & (unit_draw(F.col(key)) < per_label / count))
    return known.filter(chosen)


def held_out(key: str = "doc_id"):
    """True for the quarter of rows, by the checksum of the key, that nothing is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2
