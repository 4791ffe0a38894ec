"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the hash of the document's key and the child's
path, divided by the child's weight; the smallest draw wins. A child wins with a probability in
proportion to its weight, and raising one child's weight moves keys only into that child. Keys
below untouched subtrees stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from microlake.llm.texts import small_or_shuffled, stored, unit_draw
from microlake.sources.tables import read_table

SHARDS = 8
SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2

Tree = Mapping[str, "Tree | tuple[int, float]"]


def even_tree(shards: int, shards_per_rack: int = SHARDS_PER_RACK,
              racks_per_region: int = RACKS_PER_REGION) -> dict:
    """Regions of racks of shards, numbered from 0, each shard with weight 1."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = rack // racks_per_region
        racks = tree.setdefault(f"region-{region}", {})
        racks.setdefault(f"rack-{rack}", {})[f"shard-{shard}"] = (shard, 1.0)
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """``tree`` grown by one shard in a region of its own, which only takes keys into itself."""
    region = f"region-of-{shard}"
    return {**tree, region: {f"rack-of-{shard}": {f"shard-{shard}": (shard, weight)}}}


def weight_of(node: Tree | tuple[int, float]) -> float:
    """A shard's own weight, or the sum of the weights below a region or rack."""
    return node[1] if isinstance(node, tuple) else sum(weight_of(n) for n in node.values())


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """Shard number of ``key``. NULL is a key like any other. Shards of weight 0 take nothing."""
    children = [(f"{path}/{name}", node) for name, node in tree.items() if weight_of(node) > 0]
    if not children:
        raise ValueError("the tree has no shard with a positive weight")
    draws = [
        F.struct((-F.log(unit_draw(key, F.lit(name))) / weight_of(node)).alias("draw"),
                 F.lit(i).alias("child"))
        for i, (name, node) in enumerate(children)
    ]
    winner = F.array_min(F.array(*draws))["child"]
    below = [F.lit(node[0]) if isinstance(node, tuple) else shard_of(key, node, name)
             for name, node in children]
    choice = below[-1]
    for i in reversed(range(len(below) - 1)):
        choice = F.when(winner == i, below[i]).otherwise(choice)
    return choice


def number_rows(rows: DataFrame, group: str, order: list[str | Column], column: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in ``order``, into ``column``.

    Rows are dealt out by range over group and order together, so that a group of any size
    spreads over many tasks. Each task numbers its own rows; the counts of earlier tasks, at
    most one row for each task and group, are then added.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    block = F.struct(F.shiftrightunsigned("__at", 33).alias("part"), F.col(group).alias("group"))
    placed = stored(dealt.withColumn("__at", F.monotonically_increasing_id())).withColumn(
        "__block", block)
    blocks = placed.groupBy("__block").agg(F.min("__at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("__block.group").orderBy("__block.part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = blocks.select("__block", (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("__shift"))
    joined = placed.join(small_or_shuffled(stored(starts)), "__block")
    number = (F.col("__at") + F.col("__shift")).alias(column)
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], number)


def place_documents(documents: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``documents`` with the column ``shard``, which replaces a column of that name.

    Rows with equal keys share a shard; NULL keys share one too. An empty table stays empty.
    """
    return documents.withColumn("shard", shard_of(F.col(key), tree))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight and its slot there, with the shard it would have of nine.

    The document's id and the tree alone decide the shard. Slots follow the checksum of the
    text, so copies of a text stand side by side in each shard.
    """
    tree = even_tree(SHARDS)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = place_documents(read_table(spark, tables_dir, "documents"), tree).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
    )
    numbered = number_rows(placed, "shard", ["text_crc32", "doc_id"], "slot")
    return numbered.withColumn("grown_shard", shard_of(F.col("doc_id"), with_region(tree, SHARDS)))
