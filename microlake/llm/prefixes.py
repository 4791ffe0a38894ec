"""Build the tree of shared beginnings of conversations, to see how much of them is processed twice.

A node of the tree is a distinct sequence of first turns. Conversations are dealt into small shards.
Each shard is indexed vertically: every (position, turn) has a bitset of the conversations that have
this turn there. Going depth first from the root, the members of a node that share the next turn are
the intersection of its bitset with one of the index. Nodes of several shards that stand for the same
turns are then merged by a key of those turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.llm.texts import stored

# Conversations in a shard: the bits of each bitset.
SHARD = 4096
ROOT = bytes(16)
FIELDS = pa.schema([
    ("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("members", pa.int64()),
    ("chars", pa.int64()), ("above", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64())),
])


class PrefixTree(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` the conversations that end at each node, in blocks
    of ids; blocks and ids ascend."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``turns``, an array of (role, text).

    Turns are in the order of ``turn``, NULL first, then of role and text; NULL role or text becomes
    empty. Repeated rows are repeated turns.
    """
    said = F.struct(F.col(turn).isNotNull().alias("known"), F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.groupBy(F.col(id).cast("long").alias("conv_id")).agg(F.transform(
        F.sort_array(F.collect_list(said)),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _coded(turn: Column) -> Column:
    """A turn as a 128-bit ``key`` of its role and text, and the number of ``chars`` of the text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return F.struct(F.unhex(F.md5(named)).alias("key"), F.length(text).cast("long").alias("chars"))


def _bits(held: int) -> Iterator[int]:
    while held:
        lowest = held & -held
        yield lowest.bit_length() - 1
        held ^= lowest


def shard_nodes(ids: list[int], turns: list[list[dict]]) -> Iterator[tuple]:
    """All nodes of the conversations of one shard, depth first, as rows of FIELDS. ``ids`` ascend;
    a turn has a ``key`` and the number of its ``chars``."""
    index: list[dict[bytes, int]] = []
    for bit, said in enumerate(turns):
        while len(index) < len(said):
            index.append(defaultdict(int))
        for position, turn in enumerate(said):
            index[position][turn["key"]] |= 1 << bit
    going_on = [0] * (len(index) + 1)
    for position, postings in enumerate(index):
        for held in postings.values():
            going_on[position] |= held

    path: list[bytes] = []
    left = [(ROOT, 0, (1 << len(ids)) - 1, 0)]
    while left:
        node, depth, members, chars = left.pop()
        path[depth:] = [node]
        above, step = [], 1
        while step <= depth:
            above.append(path[depth - step])
            step *= 2
        first = (members & -members).bit_length() - 1
        ends = [ids[bit] for bit in _bits(members & ~going_on[depth])]
        yield node, depth, ids[first], members.bit_count(), chars, above, ends
        rest = members & going_on[depth]
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & index[depth][turn["key"]]
            rest &= ~child
            key = hashlib.blake2b(node + turn["key"], digest_size=16).digest()
            left.append((key, depth + 1, child, turn["chars"]))


def _shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), SHARD):
            part = batch.slice(first, SHARD)
            rows = shard_nodes(part.column("conv_id").to_pylist(), part.column("turns").to_pylist())
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, field.type) for c, field in zip(columns, FIELDS)], schema=FIELDS)


def prefix_tree(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> PrefixTree:
    """The tree of shared beginnings of ``conversations``, one row each with an array of (role, text).

    ``nodes`` has ``node``, a key of the turns; ``conv_id``, the smallest id of its ``n_convs`` members
    (the conversations that begin with these turns); ``depth``, the number of turns; the parent's
    ``parent_conv_id``; ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself
    included; and ``saved_chars``: the characters in its subtree that needn't be processed again if
    every node is processed once. The root has depth 0. NULL or empty ``turns`` make a member of the
    root alone, NULL roles and texts count as empty, repeated rows are members of their own, and rows
    without id are left out. An empty table has no nodes.
    """
    coded = F.transform(F.coalesce(F.col(turns), F.array()), _coded)
    known = conversations.select(F.col(id).cast("long").alias("conv_id"), coded.alias("turns"))
    known = known.filter("conv_id is not null")
    dealt = known.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    parts = stored(dealt.mapInArrow(
        _shard_tables, "node binary, depth long, conv_id long, members long, chars long, "
        "above array<binary>, ends array<long>"))

    merged = stored(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.sum("members").alias("n_convs"), F.min("chars").alias("chars"),
        F.min("above").alias("above")))
    children = merged.filter("depth > 0").groupBy(F.col("above")[0].alias("node")).agg(
        F.count("*").alias("n_children"), F.sum(F.expr("int(n_convs = 1)")).alias("lone"))
    nodes = merged.join(children, "node", "left").fillna(0, ["n_children", "lone"])

    # Below a node with one member is one leaf and nothing to save: only the others are summed up.
    sums = nodes.filter("n_convs > 1").select(
        "node", "above", (F.col("lone") + F.expr("int(n_children = 0)")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    sums = _subtree_sums(stored(sums), ["leaves", "saved"])
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumn("parent", F.get("above", F.lit(0))).join(parents, "parent", "left")
    nodes = nodes.join(sums.drop("above"), "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_chars"))
    return PrefixTree(nodes, parts.filter(F.size("ends") > 0).select("node", "ends"))


def _subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``nodes`` with ``columns`` summed over each node's subtree.

    ``above`` names the ancestors 1, 2, 4, ... steps up. After n rounds a node has the sum of the
    2**n levels from itself down, so that the rounds grow with the logarithm of the depth.
    """
    rounds = nodes.agg(F.max(F.size("above"))).first()[0] or 0
    for step in range(rounds):
        below = nodes.filter(F.size("above") > step).groupBy(F.col("above")[step].alias("node")).agg(
            *[F.sum(c).alias(f"{c}_below") for c in columns])
        nodes = stored(nodes.join(below, "node", "left").select("node", "above", *[
            (F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in columns]))
    return nodes
