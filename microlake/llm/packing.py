"""Pack documents of very different lengths into training sequences of one length.

Documents become token ids and are cut into pieces that fit a sequence. The packing itself looks
only at the histogram of piece lengths: lengths are placed from the longest to the shortest, each
into the packs that are shortest so far, and packs that hold the same lengths are one pattern with a
count. The plan therefore costs the same for any number of documents. Each piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from microlake.llm.sharding import number_rows
from microlake.llm.shingling import slices
from microlake.llm.texts import stored
from microlake.llm.tokens import spread, text_encoder
from microlake.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 2


def token_pieces(documents: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end: int = END_OF_TEXT,
                 words_apart: bool = False) -> DataFrame:
    """Token ids of every document, with ``end`` after the last, in pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``start`` (how many ids of the document come before), ``length``, ``ids``
    (unsigned 32-bit, little-endian) and ``doc_tokens``. NULL and empty texts have the end id only.
    Repeated rows give repeated pieces. ``tokenizer_file`` must be readable on every machine; see
    ``tokens.TextEncoder`` for ``words_apart``.
    """
    schema = StructType([
        StructField("doc_id", documents.schema[id].dataType),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, words_apart)
        for batch in batches:
            for first, last in slices(batch.column("text")):
                part = batch.slice(first, last - first)
                found, held = encoder.encode(part.column("text"))
                total = held + 1
                ids = np.full(int(total.sum()), end, "<u4")
                begins = np.cumsum(total) - total
                ids[spread(begins, held)] = found

                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                start = spread(np.zeros(len(total), np.int64), pieces) * capacity
                length = np.minimum(total[row] - start, capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                binary = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                     binary, pa.array(total[row])],
                    schema.names)

    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, schema)


def plan_packs(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, list]]:
    """Packs for ``counts`` pieces of each length: patterns as (packs, [(length, pieces), ...]).

    Longest lengths first; each piece goes to the pack with the most room. If it fits in none, as
    few new packs are opened as the pieces of that length need. A length adds at most three
    patterns, and no pack holds more different lengths than add up to ``capacity``.
    """
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    packs: dict[int, list] = defaultdict(list)
    most_room: list[int] = []

    def put(room: int, count: int, pattern: list) -> None:
        if count:
            if not packs[room]:
                heapq.heappush(most_room, -room)
            packs[room].append((count, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and most_room and -most_room[0] >= length:
            room = -most_room[0]
            count, pattern = packs[room].pop()
            if not packs[room]:
                heapq.heappop(most_room)
            taken = min(count, left)
            put(room, count - taken, pattern)
            again = bool(pattern) and pattern[-1][0] == length
            held = pattern[-1][1] if again else 0
            put(room - length, taken, [*(pattern[:-1] if again else pattern), (length, held + 1)])
            left -= taken
        each = capacity // length
        full, rest = divmod(left, each)
        put(capacity - each * length, full, [(length, each)])
        put(capacity - rest * length, min(rest, 1), [(length, rest)])
    return [pack for room in sorted(packs) for pack in packs[room]]


def places(patterns: list[tuple[int, list]]) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank from ``rank`` on: ``each`` pieces side by
    side from ``offset`` on in every sequence from ``sequence`` on. Sorted by length and rank."""
    rows, taken, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += count * each
            offset += length * each
        sequence += count
    table = pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")
    return table.sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place among sequences of ``capacity``.

    Both replace columns of those names. ``length`` must be 1 to ``capacity``; a piece with a NULL
    length gets no place. All other columns are kept as they are, repeated rows too. Pieces of one
    length are taken in the order of their hash, so neighbours in the table don't end up together.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*[F.col(f"`{c}`") for c in kept]))
    counts = pieces.groupBy(F.col(length).cast("long").alias("length")).count()
    counts = {row["length"]: row["count"] for row in counts.collect() if row["length"] is not None}
    table = places(plan_packs(counts, capacity))
    lengths, first = table["length"].to_numpy(), table["rank"].to_numpy()
    # Lengths and ranks in one number, so that one search finds both.
    widest = max(counts.values(), default=0) + 1
    keys = lengths * widest + first

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"sequence_id": pd.array([None] * len(length), "Int64"),
                              "offset": pd.array([None] * len(length), "Int64")})
        known = length.notna().to_numpy()
        size, rank = length[known].to_numpy(np.int64), rank[known].to_numpy(np.int64)
        at = table.iloc[np.searchsorted(keys, size * widest + rank, "right") - 1]
        pack, place = np.divmod(rank - at["rank"].to_numpy(), at["each"].to_numpy())
        found.loc[known, "sequence_id"] = at["sequence"].to_numpy() + pack
        found.loc[known, "offset"] = at["offset"].to_numpy() + place * size
        return found

    spread_out = F.xxhash64(*[F.col(f"`{c}`") for c in kept])
    ranked = number_rows(pieces, length, [spread_out], "__rank")
    placed = ranked.withColumn("__place", find(F.col(length).cast("long"), F.col("__rank")))
    return placed.select(*[F.col(f"`{c}`") for c in kept], "__place.*")


def joined_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids`` end to end and its ``pieces``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    joined = F.aggregate(in_order, F.lit(b""), lambda upto, piece: F.concat(upto, piece["ids"]))
    return packed.filter("sequence_id is not null").groupBy("sequence_id").agg(
        joined.alias("ids"), F.count("*").alias("pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids and its place in a sequence."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), file, words_apart=True)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                              "doc_tokens"))
