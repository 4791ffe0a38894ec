"""Replace personal data and secrets by surrogates that keep texts usable.

A keyed hash gives each entity a surrogate of its own kind: the same everywhere, so that mentions
still refer to each other, and of the same form, script and gender. All distinct entities are then
checked together: no two may share a surrogate, and no surrogate may be an entity that really
occurs. Those that fail get another draw.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.entities import find_entities, in_form, surrogate
from microlake.llm.texts import small_or_shuffled, stored, text_key
from microlake.sources.tables import read_table

KEY_SETTING = "spark.microlake.surrogates.key"


def entities_of(documents: DataFrame, text: str = "text") -> DataFrame:
    """``text_key``, ``kind`` and ``value`` of every entity in the texts, once for each text."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(a, b, kind, value) for a, b, text in zip(batch.a, batch.b, batch.text)
                    for kind, value in {(e.kind, e.value) for e in find_entities(text)}]
            yield pd.DataFrame(rows, columns=["a", "b", "kind", "value"])

    keyed = documents.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    rows = keyed.select("key.a", "key.b", "text").mapInPandas(
        found, "a long, b long, kind string, value string")
    return rows.select(F.struct("a", "b").alias("text_key"), "kind", "value")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """One row per distinct ``kind`` and ``value``: its ``surrogate`` and the ``attempt`` that gave
    it. Surrogates differ from each other and from all values of their kind."""

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, int(a), key)
                          for k, v, a in zip(kinds, values, attempts)], dtype=object)

    known = stored(entities.select("kind", "value").distinct())
    real = known.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    tried = known.withColumn("attempt", F.lit(0))
    while True:
        tried = stored(tried.withColumn("surrogate", drawn("kind", "value", "attempt")))
        owners = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        judged = tried.join(owners, ["kind", "surrogate"]).join(
            real, ["kind", "surrogate"], "left").withColumn(
            "fails", F.col("real").isNotNull() | (F.col("value") != F.col("owner")))
        judged = stored(judged.select("kind", "value", "attempt", "surrogate", "fails"))
        if judged.filter("fails").isEmpty():
            return judged.drop("fails")
        tried = judged.select("kind", "value",
                              (F.col("attempt") + F.col("fails").cast("int")).alias("attempt"))


def replace_entities(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in their texts and ``replaced``, the number of places changed,
    which replaces a column of that name.

    NULL stays NULL and a text without entities stays as it is. Whole texts are searched. Other
    columns aren't changed, also if they hold personal data.
    """
    found = entities_of(documents, text)
    later = stored(assign_surrogates(found, key).filter("attempt > 0"))
    attempts = stored(found.join(small_or_shuffled(later), ["kind", "value"]).groupBy(
        F.col("text_key").alias("__key")).agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("__later")))

    @F.pandas_udf("text string, replaced int")
    def rewritten(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
        out = []
        for text, known in zip(texts, later):
            attempt = {} if known is None else {
                (e["kind"], e["value"]): e["attempt"] for e in known}
            parts, at, count = [], 0, 0
            for e in find_entities(text):
                drawn = surrogate(e.kind, e.value, attempt.get((e.kind, e.value), 0), key)
                parts += [text[at:e.start], in_form(drawn, text[e.start:e.end], e.kind)]
                at, count = e.end, count + 1
            out.append((text if not count else "".join([*parts, text[at:]]), count))
        return pd.DataFrame(out, columns=["text", "replaced"])

    kept = [c for c in documents.columns if c.lower() != "replaced"]
    joined = documents.select(*[F.col(f"`{c}`") for c in kept],
                              text_key(F.col(text)).alias("__key")).join(
        small_or_shuffled(attempts, 3 * F.size("__later") + 2), "__key", "left")
    done = joined.withColumn("__done", rewritten(F.col(text), F.col("__later")))
    return done.select(*[F.col("__done.text").alias(text) if c == text else F.col(f"`{c}`")
                         for c in kept], F.col("__done.replaced").alias("replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced. The key is taken from the setting
    ``spark.microlake.surrogates.key``; keep it secret, or surrogates can be traced back. Without it,
    each run draws a key of its own, and its surrogates can't be repeated."""
    key = (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()
    return replace_entities(read_table(spark, tables_dir, "documents"), key)
