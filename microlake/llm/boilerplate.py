"""Remove lines that many sites share.

One pass over the lines keeps a small HyperLogLog sketch of the sites for each line hash; Spark
merges the sketches as it aggregates. Sketches decide lines far from the threshold. Lines near
it get an exact count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.texts import small_or_shuffled, stored, text_key
from microlake.sources.tables import read_table

MIN_SITES = 10
SKETCH_ERROR = 0.1
NEAR = 4 * SKETCH_ERROR


def line_hash(line: Column) -> Column:
    """Hash of a line without surrounding blanks; NULL for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(documents: DataFrame, site: str = "source", text: str = "text",
                 min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines that stand on at least ``min_sites`` distinct sites."""
    lines = documents.select(
        F.xxhash64(site).alias("site"), F.col(site).isNull().alias("unknown"),
        F.explode(F.split(text, "\n")).alias("line"),
    ).select("line", F.when(~F.col("unknown"), F.col("site")).alias("site"))
    lines = lines.select(line_hash(F.col("line")).alias("line"), "site").filter(
        "line is not null and site is not null")
    spread = stored(
        lines.groupBy("line").agg(
            F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.count("*").alias("n")
        ).filter((F.col("sites") >= min_sites * (1 - NEAR)) & (F.col("n") >= min_sites))
    )
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = small_or_shuffled(spread.filter(~sure).select("line"))
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
    return spread.filter(sure).select("line").union(
        exact.filter(F.col("count") >= min_sites).select("line"))


def remove_shared_lines(documents: DataFrame, site: str = "source", text: str = "text",
                        min_sites: int = MIN_SITES) -> DataFrame:
    """Documents without the lines that stand on at least ``min_sites`` distinct sites.

    Every row stays, with its other columns; ``removed_lines`` counts the lines taken out and
    replaces a column of that name. Blank lines stay. Documents of unknown (NULL) site lose
    shared lines too but don't add to a line's spread. NULL text stays NULL; a text of shared
    lines alone becomes empty.
    """
    shared = small_or_shuffled(stored(shared_lines(documents, site, text, min_sites)))
    places = documents.select(
        text_key(F.col(text)).alias("__key"), F.posexplode(F.split(text, "\n")).alias("at", "line")
    ).select("__key", "at", line_hash(F.col("line")).alias("line"))
    found = stored(
        places.join(shared, "line", "left_semi").groupBy("__key")
        .agg(F.collect_set("at").alias("__gone"))
    )
    found = small_or_shuffled(found, F.size("__gone") + 2)
    kept = [c for c in documents.columns if c.lower() != "removed_lines"]
    rest = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("__gone", at)), "\n")
    marked = documents.select(*[F.col(f"`{c}`") for c in kept],
                              text_key(F.col(text)).alias("__key")).join(found, "__key", "left")
    return marked.select(
        *[F.when(F.col("__gone").isNull(), F.col(text)).otherwise(rest).alias(text) if c == text
          else F.col(f"`{c}`") for c in kept],
        F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).alias("removed_lines"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_shared_lines(read_table(spark, tables_dir, "documents"))
