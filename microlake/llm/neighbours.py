"""Find the nearest vectors with neighbour graphs, one for each shard of the vectors.

Vectors are dealt out to shards of bounded size and a graph is built for each. Queries go to all
shards in blocks; a beam search finds each shard's nearest, and the best over all shards remain.
Copies of a vector are one point of a graph, so that thousands of copies don't crowd out others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.llm.graph_index import BEAM, build, lengthen, search
from microlake.llm.texts import stored
from microlake.sources.tables import read_table

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
NEAREST = 20
QUERY_STEP = 20


def usable(vector: Column) -> Column:
    """True for a vector without NULL or non-finite components and with one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _graph(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id", kind="stable")
    vectors, group = np.unique(np.stack(rows.vector.to_list()).astype(np.float64), axis=0,
                               return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    return pd.DataFrame({
        "size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]],
        "vectors": [vectors.tobytes()],
        "edges": [build(lengthen(vectors)).astype(np.int32).tobytes()],
        "ids": [rows.id.to_numpy()[by_group].astype(np.int64).tobytes()],
        "copies": [np.bincount(group.ravel(), minlength=len(vectors)).astype(np.int64).tobytes()],
    })


def _searcher(nearest: int, beam: int):
    def found(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = graph.iloc[0]
        copies = np.frombuffer(held["copies"], np.int64)
        vectors = np.frombuffer(held["vectors"], np.float64).reshape(len(copies), -1)
        edges = np.frombuffer(held["edges"], np.int32).reshape(len(copies), -1).astype(np.int64)
        ids = np.frombuffer(held["ids"], np.int64)
        first = np.cumsum(copies) - copies
        points = lengthen(vectors)
        wanted = np.stack(queries.vector.to_list()).astype(np.float64)
        towards = np.column_stack([wanted / np.abs(wanted).max(1, keepdims=True),
                                   np.zeros(len(wanted))]).astype(np.float32)
        out = []
        for start in range(0, len(wanted), 256):
            part = slice(start, start + 256)
            near = search(points, edges, towards[part], max(beam, nearest + 1))
            query, place = np.nonzero(near >= 0)
            point = near[query, place]
            score = (vectors[point] * wanted[part][query]).sum(1)
            # Of equal vectors, only those with the smallest ids can be in the result.
            take = np.minimum(copies[point], nearest + 1)
            each = np.repeat(np.arange(len(point)), take)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(take) - take, take)
            table = pd.DataFrame({"query_id": queries.id.to_numpy()[part][query[each]],
                                  "vec_id": ids[first[point[each]] + nth], "score": score[each]})
            table = table[table.query_id != table.vec_id].sort_values(
                ["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(table.groupby("query_id").head(nearest))
        return pd.concat(out)

    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id: str = "vec_id",
                    vector: str = "embedding", nearest: int = NEAREST, beam: int = BEAM,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row of ``queries`` its ``nearest`` rows of ``vectors`` by inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id. A row with the query's own id is no candidate. Vectors
    that aren't ``usable``, and rows with a NULL id, take no part; vectors of different sizes are
    never compared. With fewer candidates than ``nearest``, all are returned.
    """

    def taking_part(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn(
            "size", F.size("vector"))

    def dealt(table: DataFrame, count: int, most: int, name: str) -> DataFrame:
        parts = max(1, -(-count // most))
        return table.withColumn(name, F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int"))

    candidates, asked = taking_part(vectors), taking_part(queries)
    held, wanted = candidates.count(), asked.count()
    graphs = stored(dealt(candidates, held, shard_rows, "shard").groupBy("size", "shard")
                    .applyInPandas(_graph, "size int, shard int, vectors binary, edges binary, "
                                           "ids binary, copies binary"))
    shards, blocks = max(1, -(-held // shard_rows)), max(1, -(-wanted // BLOCK_ROWS))
    keys = ["size", "shard", "block"]
    graph_blocks = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    query_blocks = dealt(asked, wanted, BLOCK_ROWS, "block").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = graph_blocks.groupBy(*keys).cogroup(query_blocks.groupBy(*keys)).applyInPandas(
        _searcher(nearest, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter(F.col("vec_id") % QUERY_STEP == 0))
