"""The prefix tree of conversations, checked against dictionaries of all their beginnings."""

import random
from collections import defaultdict

from microlake.llm import prefixes
from microlake.llm.prefixes import gather_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, depth string"


def all_beginnings(conversations):
    """Rows of the tree, and the ids that end at each node, by (smallest member, depth)."""
    members = defaultdict(list)
    for id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((id, len(turns) == depth))
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    rows, ends = {}, {}
    for node, held in members.items():
        children = sum(len(n) == len(node) + 1 for n in below[node])
        leaves = sum(len(below[n]) == 1 for n in below[node])
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        name = (min(id for id, _ in held), len(node))
        parent = min(id for id, _ in members[node[:-1]]) if node else None
        rows[name] = (parent, len(held), children, leaves, saved)
        ends[name] = sorted(id for id, last in held if last)
    return rows, ends


def check(spark, conversations):
    table = spark.createDataFrame([(id, turns, "x", "y") for id, turns in conversations], SCHEMA)
    tree = prefix_tree(table)
    want, want_ends = all_beginnings([c for c in conversations if c[0] is not None])
    nodes = tree.nodes.collect()
    assert len(nodes) == len(want)
    names = {bytes(r["node"]): (r["conv_id"], r["depth"]) for r in nodes}
    got = {(r["conv_id"], r["depth"]): (
        r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"])
        for r in nodes}
    assert got == want
    ends = defaultdict(list)
    for r in tree.ends.collect():
        ends[names[bytes(r["node"])]].append(r["ends"])
    assert {name: sum(sorted(ends[name]), []) for name in want} == want_ends


# The turns are made up for these tests.
def test_trees_equal_all_beginnings(spark):
    draw = random.Random(3)
    turns = [("user", "hi"), ("user", "hi there"), ("assistant", "ü😀"), (None, None), ("", "x"), ("x", "")]
    conversations = [(id, [draw.choice(turns[:draw.randint(1, 6)]) for _ in range(draw.randint(0, 9))])
                     for id in draw.sample(range(-50, 5000), 400)]
    long = [("user", "same")] * 70
    conversations += [(9000, None), (9001, []), (None, long), (9002, long), (9003, long[:-1]), (9004, long)]
    check(spark, conversations)


def test_shards_are_merged(spark):
    same = [("user", "one"), ("assistant", "two")]
    conversations = [(id, same + [("user", str(id % 7))] * (id % 3)) for id in range(prefixes.SHARD + 900)]
    check(spark, conversations)


def test_an_empty_table_has_no_tree(spark):
    tree = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.count() == tree.ends.count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "y"), (1, None, "c", "z"), (1, 0, None, None), (1, 2, "a", "y"), (2, 0, "a", "y"),
            (2, 0, "a", "y")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("c", "z"), ("", ""), ("a", "y"), ("b", "y")], 2: [("a", "y"), ("a", "y")]}
