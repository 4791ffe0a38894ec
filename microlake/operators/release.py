"""Microdata for publication: values become ranges that enough rows share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from microlake.sources.zones import read_zone, write_zone
from microlake.workspace import join

CELL, STATE, ROUND = "__cell", "__state", "__round"
LARGE, SMALL, FINAL = "large", "small", "final"


def _final_cells(columns: Sequence[np.ndarray], least: int) -> Iterator[np.ndarray]:
    """Row numbers of each group that no median cuts into two parts of ``least`` rows."""
    waiting = [np.arange(len(columns[0]))]
    while waiting:
        rows = waiting.pop()
        best = None
        for column in columns:
            ordered = np.sort(column[rows])
            median = ordered[(len(rows) - 1) // 2]
            below = np.searchsorted(ordered, median, side="right")
            distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1])
            if min(below, len(rows) - below) >= least and (best is None or distinct > best[0]):
                best = distinct, column[rows] <= median
        if best is None:
            yield rows
        else:
            waiting += [rows[best[1]], rows[~best[1]]]


def _median_cuts(rows: DataFrame, values: Column, least: int) -> DataFrame:
    """The cut of each cell that has one: the place in ``values`` of its column, the median and the rows
    on both sides. Only counts per value are shuffled and sorted, never the rows of a cell."""
    counts = rows.select(CELL, F.posexplode(values).alias("place", "value")).groupBy(
        CELL, "place", "value").agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy(CELL, "place")
    upto = counts.select(
        CELL, "place", "value", F.sum("n").over(column.orderBy("value")).alias("below"),
        F.sum("n").over(column).alias("n"), F.count(F.lit(1)).over(column).alias("distinct"))
    medians = upto.where(F.col("below") * 2 >= F.col("n")).groupBy(CELL, "place").agg(
        F.min(F.struct("value", "below", (F.col("n") - F.col("below")).alias("above"),
                       "distinct")).alias("cut")).select(CELL, "place", "cut.*")
    return medians.where((F.col("below") >= least) & (F.col("above") >= least)).groupBy(CELL).agg(
        F.max_by(F.struct("place", "value", "below", "above"),
                 F.struct("distinct", -F.col("place"))).alias("cut"))


def publishable_rows(rows: DataFrame, groups: Sequence[str], ranges: Sequence[str], root: str,
                     least: int = 10, task_rows: int = 200_000) -> DataFrame:
    """Replace the numbers in ``ranges`` by ``<name>_from`` and ``<name>_to``, so that at least ``least``
    rows share every combination of ``groups`` and ranges.

    Rows equal in ``groups`` (NULL is a value) start as one cell; cells under ``least`` rows are left out,
    and so are rows with a NULL in ``ranges``. A cell is cut at the lower median of the column with the
    most distinct values among those that leave ``least`` rows on both sides (ties: the first in
    ``ranges``), until none does. Cells above ``task_rows`` are cut by Spark in rounds, each of which halves
    them and is stored below ``root``; smaller ones are finished in one task each. Both follow one rule, so
    ``task_rows`` does not change the result.
    """
    spark = rows.sparkSession
    placed = rows.dropna(subset=list(ranges)).withColumn(CELL, F.to_json(F.struct(*groups)))
    schema = StructType([*placed.schema.fields, StructField(ROUND, IntegerType()),
                         StructField(STATE, StringType())])
    values = F.array(*[F.col(c).cast("double") for c in ranges])

    def state(size: Column) -> Column:
        return F.when(size > task_rows, LARGE).otherwise(SMALL)

    # Large cells are few, so joins by cell are broadcast; where cells are many, they are about even.
    sizes = placed.groupBy(CELL).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    out = placed.join(sizes, CELL).withColumn(STATE, state(F.col("size"))).drop("size")
    number = 0
    while True:
        write_zone(out, join(root, f"{ROUND}={number}"), [STATE])
        stored = read_zone(spark, root, schema)
        large = stored.where((F.col(ROUND) == number) & (F.col(STATE) == LARGE)).drop(ROUND, STATE)
        if large.isEmpty():
            break
        low = values[F.col("cut.place")] <= F.col("cut.value")
        out = large.join(_median_cuts(large, values, least), CELL, "left").withColumns({
            STATE: F.when(F.col("cut").isNull(), FINAL).otherwise(
                state(F.when(low, F.col("cut.below")).otherwise(F.col("cut.above")))),
            CELL: F.concat(CELL, F.when(low, "0").when(~low, "1").otherwise("")),
        }).drop("cut")
        number += 1

    bounds = [f"{c}_{end}" for c in ranges for end in ("from", "to")]
    types = dict(rows.dtypes)

    def finish(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in ranges]
        ends = [np.empty_like(c) for c in columns for _ in range(2)]
        for cell in _final_cells(columns, least):
            for i, column in enumerate(columns):
                ends[2 * i][cell], ends[2 * i + 1][cell] = column[cell].min(), column[cell].max()
        for name, end in zip(bounds, ends):
            table = table.append_column(name, pa.array(end))
        return table

    kept = [c for c in rows.columns if c not in ranges]
    small = stored.where(F.col(STATE) == SMALL).select(*rows.columns, CELL)
    fields = ", ".join([small.schema.toDDL(), *[f"{b} {types[b.rsplit('_', 1)[0]]}" for b in bounds]])
    final = stored.where(F.col(STATE) == FINAL)
    ends = final.groupBy(CELL).agg(*[
        end(c).alias(f"{c}_{name}") for c in ranges for end, name in ((F.min, "from"), (F.max, "to"))])
    return small.groupBy(CELL).applyInArrow(finish, fields).select(*kept, *bounds).unionByName(
        final.join(ends, CELL).select(*kept, *bounds))
