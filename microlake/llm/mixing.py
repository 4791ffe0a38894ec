"""Mix document sources to target weights by Poisson replication.

Each source has a mean repetition rate: the volume it should have in the mix over the volume it
has. Every document draws a number from the hash of its key; the inverse Poisson distribution
with its source's rate turns that number into a count of copies. The copies are then shuffled
globally by another hash. The same input, weights and seed always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.texts import small_or_shuffled, stored, unit_draw
from microlake.sources.tables import read_table

# A rate above PART_RATE is drawn as a sum of equal parts: a sum of Poisson draws is one too. For
# rates up to it, more than STEPS copies have a probability below that of the finest draw.
PART_RATE = 16.0
STEPS = 80
TEMPERING = 0.5


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events at a mean ``rate`` of at most PART_RATE."""
    first = F.exp(-rate)
    start = F.struct(F.array(first).alias("upto"), first.alias("last"))

    def grow(state: Column, k: Column) -> Column:
        last = state["last"] * rate / k
        upto = F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + last))
        return F.struct(upto.alias("upto"), last.alias("last"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, grow, lambda s: s["upto"])


def source_rates(documents: DataFrame, source: str = "source", text: str = "text",
                 weights: DataFrame | None = None, volume: float | None = None,
                 tempering: float = TEMPERING) -> DataFrame:
    """One row per source: ``source``, its ``held`` bytes and its mean repetition ``rate``.

    ``weights`` has columns ``source`` and ``weight``; sources it leaves out, or gives NULL or a
    negative weight, get rate 0. Without it, the weight is the source's share to the power
    ``tempering``: 1 keeps the shares, 0 makes all sources equal. ``volume`` is the size of the
    mix in bytes, by default that of the documents. NULL is a source of its own.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    held = documents.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("held"))
    if weights is None:
        weighed = held.withColumn("weight", F.pow(F.col("held").cast("double"), F.lit(tempering)))
    else:
        given = weights.groupBy(F.col("source").alias("__source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighed = held.join(given, F.col("source").eqNullSafe(F.col("__source")), "left")
        weighed = weighed.withColumn(
            "weight", F.greatest(F.coalesce(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
        ).drop("__source")
    weighed = stored(weighed)
    total = weighed.agg(F.sum("weight").alias("w"), F.sum("held").alias("h")).first()
    if not total["w"]:
        return weighed.select("source", "held", F.lit(0.0).alias("rate"))
    wanted = F.col("weight") / F.lit(float(total["w"])) * F.lit(float(volume or total["h"]))
    return weighed.select("source", "held", (wanted / F.col("held")).alias("rate"))


def mix(documents: DataFrame, rates: DataFrame, key: str = "doc_id", source: str = "source",
        text: str = "text", seed: int = 0) -> DataFrame:
    """Documents repeated at their source's mean rate, in a random global order.

    Returns the documents' columns and ``copy``, from 1, which replaces a column of that name.
    Equal rows get the same number of copies. NULL keys, sources and texts are values like any
    other. A source missing in ``rates`` has rate 0. An empty table gives an empty mix.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    steps = small_or_shuffled(stored(rates.select(
        F.struct(F.col("source").alias("name")).alias("__source"), parts.alias("__parts"),
        F.col("rate").alias("__rate"),
    ).withColumn("__steps", poisson_steps(F.col("__rate") / F.col("__parts"))).drop("__rate")),
        F.lit(STEPS))
    kept = [c for c in documents.columns if c.lower() != "copy"]
    identity = [F.col(f"__row.`{key}`"), F.xxhash64(F.col(f"__row.`{text}`")), F.lit(seed)]
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("__parts")), F.lit(0),
        lambda n, part: n + F.size(
            F.filter("__steps", lambda upto: upto <= unit_draw(*identity, part))),
    )
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__row"),
                            F.struct(F.col(source).alias("name")).alias("__source"))
    copies = rows.join(steps, "__source").withColumn("__n", drawn).filter("__n > 0").select(
        "__row", F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("copy")
    )
    order = F.xxhash64(*identity, F.lit("order"), F.col("copy"))
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions(
        "__order").select("__row.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that each source's volume follows the square root of its share."""
    documents = read_table(spark, tables_dir, "documents")
    return mix(documents, source_rates(documents))
