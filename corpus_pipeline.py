"""Turn raw documents into a training corpus, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage before it kept, and
returns a table that is written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.contamination import drop_contaminated, find_items
from microlake.llm.languages import UNKNOWN, identify_languages, learn_languages
from microlake.llm.mixing import mix, source_rates
from microlake.llm.near_copies import keep_one_of_each, similar_texts
from microlake.llm.sharding import SHARDS, even_tree, place_documents
from microlake.llm.texts import stored
from microlake.sources.tables import read_table
from microlake.workspace import join, run_dir

# A document in a known language shares more letter runs with it than this.
LEAST_KNOWN = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled documents have. If
    none is labelled, all documents with letters stay."""
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, filters)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_KNOWN)
    return found.filter(known).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id. Texts without words
    are copies of nothing."""
    return keep_one_of_each(docs, stored(similar_texts(docs)))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. NULL and empty texts hold none."""
    return drop_contaminated(docs, find_items(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source's volume follows the square root of its share. NULL is a
    source of its own; equal rows get equally many copies."""
    return mix(docs, source_rates(docs)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document on one of the shards."""
    return place_documents(docs, even_tree(SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("benchmark", drop_benchmark_items),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
