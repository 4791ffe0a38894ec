"""Find test items inside documents by MinHash containment search.

Test items are partitioned by their number of shingles, in powers of two. An item is known by its
MinHash sketch, the shingles with the smallest hashes among those that the fewest items have; the
partition sets how many. A document
that holds at least the wanted share of an item misses fewer shingles than the sketch has, so it
holds at least one of the sketch: no such document is missed, however long it is. Documents that
share a sketch value with an item are then verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.texts import (
    SHINGLE_WORDS, SIMILAR, let, shingles, small_or_shuffled, stored, text_key, words,
)
from microlake.sources.tables import read_table


def item_sketches(items: DataFrame, item: str = "item_id", text: str = "text",
                  share: float = SIMILAR, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per item: ``item``, its distinct ``shingles``, their ``sketch`` and the number of
    ``words`` in a shingle.

    An item with fewer than ``size`` words has one shingle of all its words. Items without words are
    left out. Any shingles would do for the sketch; those of few items give fewer needless candidates.
    """
    cut = items.select(F.col(item).alias("item"), words(F.col(text)).alias("word_list"))
    cut = cut.withColumn("words", F.least(F.size("word_list"), F.lit(size))).filter("words > 0")
    cut = stored(cut.select("item", "words", F.array_distinct(
        shingles_of(F.col("word_list"), range(1, size + 1), F.col("words"))).alias("shingles")))
    common = cut.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("items"))
    ranked = cut.select("item", "words", "shingles", F.explode("shingles").alias("shingle")).join(
        common, "shingle").groupBy("item", "words", "shingles").agg(
        F.array_sort(F.collect_list(F.struct("items", "shingle"))).alias("ranked"))
    largest_of_partition = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    depth = (F.floor(largest_of_partition * (1 - share) + 1e-9) + 1).cast("int")
    return ranked.select("item", "words", "shingles", F.transform(
        F.slice("ranked", F.lit(1), depth), lambda s: s["shingle"]).alias("sketch"))


def shingles_of(word_list: Column, sizes: Iterable[int], only: Column | None = None) -> Column:
    """Shingles of all ``sizes``, or of the size ``only`` among them."""

    def cut(w: Column) -> Column:
        return F.concat(*[
            shingles(w, n) if only is None else
            F.when(only == n, shingles(w, n)).otherwise(F.array().cast("array<bigint>"))
            for n in sizes])

    return let(word_list, cut)


def find_items(documents: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text",
               share: float = SIMILAR, size: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of a document text and an item of which it holds at least ``share``.

    Returns ``text_key`` (see ``texts.text_key``), ``item`` and ``contained``, the exact share of
    the item's distinct shingles that the text holds. Equal texts give one row. NULL and empty
    texts hold nothing; repeated items count once. An item shorter than ``size`` words is held where its
    words stand in a row.
    """
    sketches = stored(item_sketches(items, item, text, share, size))
    # At most ``size`` different numbers; most tables of items need only the largest.
    sizes = sorted(r["words"] for r in sketches.select("words").distinct().collect()) or [size]
    values = small_or_shuffled(stored(sketches.select(
        F.explode("sketch").alias("shingle"), "item").distinct()))
    rolled = documents.select(
        text_key(F.col(text)).alias("text_key"),
        F.explode(shingles_of(words(F.col(text)), sizes)).alias("shingle"),
    )
    candidates = stored(rolled.join(values, "shingle").select("text_key", "item").distinct())
    held = documents.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    held = held.join(small_or_shuffled(candidates.select("text_key").distinct()), "text_key",
                     "left_semi").dropDuplicates(["text_key"])
    held = held.select("text_key", shingles_of(words(F.col("text")), sizes).alias("held"))
    pairs = held.join(small_or_shuffled(candidates), "text_key").join(
        small_or_shuffled(sketches.select("item", "shingles"), F.size("shingles") + 1), "item")
    contained = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return pairs.select("text_key", "item", contained.alias("contained")).filter(
        F.col("contained") >= share).groupBy("text_key", "item").agg(
        F.max("contained").alias("contained"))


def drop_contaminated(documents: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the texts in ``found``, the result of ``find_items``."""
    keys = small_or_shuffled(stored(found.select(F.col("text_key").alias("__key")).distinct()))
    return documents.join(keys, text_key(F.col(text)) == F.col("__key"), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    documents = read_table(spark, tables_dir, "documents")
    found = stored(find_items(documents, read_table(spark, tables_dir, "benchmark")))
    rows = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return rows.join(small_or_shuffled(found), "text_key").select(
        "doc_id", F.col("item").alias("item_id"), "contained")
