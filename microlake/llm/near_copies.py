"""Join texts whose sets of word runs are alike, and group them into classes.

MinHash signatures are cut into bands. Texts that agree in a band share a bucket. The number of
bands and rows follows from the wanted recall at the similarity threshold. In each bucket every
text is compared with one text, the hub, on the full sets, so that a bucket of any size costs as
many comparisons as it has texts. Only where a bucket still holds several classes are the texts
outside the hub's class compared with all others, in blocks, each inside one task. A block returns which
classes it joins, never the pairs of texts.

Every link lies within a class. To count the links of each text, all texts of a class are compared, also
in blocks, and a block returns one number for each of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.shingling import BLOCK, by_text, scramble, shingle_hashes, slices
from microlake.llm.texts import SHINGLE_WORDS, SIMILAR, small_or_shuffled, stored
from microlake.sources.tables import read_table

# Of the links just at the threshold, one in a thousand million may be missed, of closer ones still fewer.
RECALL = 1 - 1e-9
MAX_HASHES = 96
# About so many texts are compared with a hub one after another.
PART_TEXTS = 4096
# Texts of different classes are compared in blocks of about so many, or fewer if they are long.
BLOCK_TEXTS = 1024
BLOCK_CHARS = 1 << 23
TEXT_BYTES = 1 << 22


def choose_bands(similarity: float = SIMILAR, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows, so the fewest needless comparisons, with which two
    texts of the given similarity share a band with at least the probability ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        missed = 1 - similarity**rows
        bands = int(np.ceil(np.log(1 - recall) / np.log(missed))) if missed else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")
    return best


def band_hashes(column: pa.Array, bands: int, rows: int, size: int) -> np.ndarray:
    """A hash for each text and band; rows of texts without words are all 0."""
    runs, starts = shingle_hashes(column, size)
    out = np.zeros((len(column), bands), np.uint64)
    rng = np.random.default_rng(7)
    odd = rng.integers(0, 2**63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    flip = rng.integers(0, 2**63, (bands, rows), np.uint64)
    filled = np.flatnonzero(np.diff(starts))
    first = 0
    while first < len(filled):
        start = starts[filled[first]]
        last = max(np.searchsorted(starts[filled], start + BLOCK), first + 1)
        texts = filled[first:last]
        block, cuts = runs[start:starts[texts[-1] + 1]], starts[texts] - start
        for band in range(bands):
            agreed = np.full(len(texts), band + 1, np.uint64)
            for row in range(rows):
                least = np.minimum.reduceat((block ^ flip[band, row]) * odd[band, row], cuts)
                agreed = scramble(agreed ^ least) + least
            out[texts, band] = agreed
        first = last
    return out


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with little text at once, as hashing takes many times its size."""
    for batch in batches:
        for first, last in slices(batch.column("text"), TEXT_BYTES):
            yield batch.slice(first, last - first)


def _buckets(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            found = band_hashes(batch.column("text"), bands, rows, size).view(np.int64)
            flat = pa.array(found.ravel())
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("node"), batch.column("chars"),
                 pa.ListArray.from_arrays(offsets, flat)],
                ["id", "node", "chars", "buckets"])

    return texts.withColumn("chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).mapInArrow(
        signed, "id long, node long, chars long, buckets array<long>")


def _one_text_each(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the given ``nodes``, read from the one copy with their ``first_id``, so
    that the other copies of a text aren't moved."""
    wanted = nodes.select(F.col("node").alias("wanted"), "first_id").distinct()
    copies = texts.join(wanted, F.expr("node = wanted and id <=> first_id"), "left_semi")
    return copies.groupBy("node").agg(F.first("text").alias("text"))


def _similarities(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``pairs`` of a ``node`` and a ``hub`` with their exact Jaccard ``similarity``.

    The nodes of a hub are dealt to several tasks by their number ``held``. Each task reads the hub
    first and then its nodes one after another, so a hub may have any number of them.
    """
    part = F.pmod("node", F.ceil(F.col("held") / PART_TEXTS)).cast("long")
    pairs = pairs.select("node", "hub", part.alias("part"), F.lit(True).alias("compared"))
    hubs = pairs.select(F.col("hub").alias("node"), "hub", "part", F.lit(False).alias("compared"))
    rows = pairs.union(hubs.distinct()).join(texts, "node")

    def jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        amid = np.zeros(0, np.uint64)
        for batch in _small(batches):
            compared, alike = batch.column("compared").to_numpy(zero_copy_only=False), []
            for is_node, runs in zip(compared, by_text(*shingle_hashes(batch.column("text"), size))):
                runs = np.unique(runs)
                if is_node:
                    common = len(np.intersect1d(runs, amid, assume_unique=True))
                    alike.append(common / max(len(runs) + len(amid) - common, 1))
                else:
                    amid = runs
            nodes = batch.filter(batch.column("compared"))
            yield pa.RecordBatch.from_arrays(
                [nodes.column("node"), nodes.column("hub"), pa.array(alike, pa.float64())],
                ["node", "hub", "similarity"])

    # Few rows take long to compare: deal them out by number, not by size.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, "hub", "part").sortWithinPartitions("hub", "part", "compared")
    return dealt.select("node", "hub", "compared", "text").mapInArrow(
        jaccard, "node long, hub long, similarity double")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for every linked node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, on to its smallest neighbour. Every step is a grouped minimum and a join.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    edges = stored(edges.filter("node != label").distinct())
    before = None
    while True:
        both = edges.union(edges.select("label", "node"))
        least = both.groupBy("node").agg(F.min("label").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hooked = both.join(least, "node").filter("label > node").select(
            F.col("label").alias("node"), F.col("least").alias("label"))
        hooked = hooked.distinct()
        low = hooked.groupBy("node").agg(F.min("label").alias("least"))
        moved = hooked.join(low, "node").filter("label != least").select(
            F.col("label").alias("node"), F.col("least").alias("label"))
        edges = stored(moved.union(low.select("node", F.col("least").alias("label"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def similar_texts(documents: DataFrame, id: str = "doc_id", text: str = "text",
                  similarity: float = SIMILAR, size: int = SHINGLE_WORDS,
                  recall: float = RECALL, count_links: bool = False) -> DataFrame:
    """One row per document: ``id``, ``node``, ``class_id``, ``class_node`` and ``similarity``; with
    ``count_links`` also ``links``, how many other documents have at least the wanted similarity to it.

    ``node`` is a hash of the text, the same for equal texts. A class holds the documents connected by
    links of at least the wanted similarity. Its representative is the document with the smallest id,
    then the smallest node, named by ``class_id`` and ``class_node``; ``similarity`` is the document's
    exact similarity to it, which can be lower within a chain of links. Texts without words (NULL and
    empty ones too) are linked with nothing and are classes of their own. Repeated rows are copies. Rows
    with a NULL id take part, but represent a class only if it has no known id.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select(F.col(id).cast("long").alias("id"),
                             F.xxhash64(text).alias("node"), F.col(text).alias("text"))
    signed = stored(_buckets(texts, size, bands, rows))
    wordless = F.array_max("buckets") == F.array_min("buckets")
    nodes = stored(signed.filter(~wordless).groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"),
        F.first("chars").alias("chars"), F.first("buckets").alias("buckets")))
    placed = nodes.select("node", "first_id", "chars", F.explode("buckets").alias("bucket"))
    # The hub is the text with the most company over all its buckets: it lies amid its like.
    shared = placed.groupBy("bucket").agg(F.count("*").alias("held")).filter("held > 1")
    placed = stored(placed.join(shared, "bucket"))
    company = placed.groupBy("node").agg(F.sum("held").alias("company"))
    hubs = placed.join(company, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("company", "node")).alias("hub"))
    members = stored(placed.join(hubs, "bucket"))
    held = stored(_one_text_each(texts, members))

    pairs = members.filter("node != hub").groupBy("node", "hub").agg(F.max("held").alias("held"))
    near = stored(_similarities(pairs, held, size).filter(F.col("similarity") >= similarity))
    labels = _star_labels(near.select("node", "hub"))
    joined = stored(_joined_classes(members.filter("held > 2"), labels, held, similarity, size))
    if not joined.isEmpty():
        moved = components(joined).select(F.col("node").alias("label"), F.col("label").alias("to"))
        labels = nodes.select("node").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")).join(
            small_or_shuffled(stored(moved), F.lit(2)), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label"))

    found = stored(nodes.join(labels, "node").select("node", "label", "first_id", "copies", "chars"))
    first = F.struct(F.col("first_id").isNull().alias("unknown"), "first_id", "node")
    classes = found.groupBy("label").agg(F.min(first).alias("first"), F.count("*").alias("held"))
    classes = small_or_shuffled(stored(classes.filter("held > 1")), F.lit(4))
    found = stored(found.join(classes, "label").select(
        "node", F.col("first.first_id").alias("class_id"), F.col("first.node").alias("hub"), "held",
        "copies", "chars"))
    linked = _link_counts(found, held, similarity, size) if count_links else found.select(
        "node", F.lit(0).cast("long").alias("links"))
    alike = _similarities(found.filter("node != hub").select("node", "hub", "held"), held, size)
    found = found.join(alike.select("node", "similarity"), "node", "left").join(linked, "node").select(
        "node", "class_id", F.col("hub").alias("class_node"), F.coalesce("similarity", F.lit(1.0)).alias(
            "similarity"), "links")
    copied = nodes.join(found.select("node"), "node", "left_anti").filter("copies > 1").select(
        "node", F.col("first_id").alias("class_id"), F.col("node").alias("class_node"),
        F.lit(1.0).alias("similarity"), (F.col("copies") - 1).alias("links"))
    known = small_or_shuffled(stored(found.union(copied)), F.lit(5))
    alone = F.col("class_node").isNull()
    similar = signed.select("id", "node").join(known, "node", "left").select(
        "id", "node", F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_node", "node").alias("class_node"),
        F.coalesce("similarity", F.lit(1.0)).alias("similarity"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
    return similar if count_links else similar.drop("links")


def _star_labels(near: DataFrame) -> DataFrame:
    """``node`` and ``label`` of every text linked with a hub. Each text takes the smallest of its hubs;
    only links between hubs are then followed further, however many texts a hub has."""
    stars = near.union(near.select("hub", "hub")).distinct()
    centres = stored(stars.join(stars.groupBy("node").agg(F.min("hub").alias("centre")), "node"))
    between = components(centres.select(F.col("centre").alias("a"), F.col("hub").alias("b")))
    between = between.select(F.col("node").alias("centre"), "label")
    return centres.select("node", "centre").distinct().join(
        small_or_shuffled(stored(between), F.lit(2)), "centre", "left").select(
        "node", F.coalesce("label", "centre").alias("label"))


def close_texts(runs: np.ndarray, starts: np.ndarray, asked: np.ndarray, others: np.ndarray,
                similarity: float) -> np.ndarray:
    """Which of the texts ``asked`` and ``others`` are at least so similar, as a table."""
    texts = len(starts) - 1
    _, run = np.unique(runs, return_inverse=True)
    run, text = np.divmod(np.unique(run * texts + np.repeat(np.arange(texts), np.diff(starts))), texts)
    sizes = np.bincount(text, minlength=texts)
    shared = np.bincount(run)[run] > 1
    run, text = np.unique(run[shared], return_inverse=True)[1], text[shared]
    common = np.zeros((len(asked), len(others)))
    for first in range(0, int(run.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(run, [first, first + 4096]))
        holds = np.zeros((texts, 4096), np.float32)
        holds[text[part], run[part] - first] = 1
        common += holds[asked] @ holds[others].T
    return common / np.maximum(sizes[asked][:, None] + sizes[others] - common, 1) >= similarity


def _joined_classes(members: DataFrame, labels: DataFrame, held: DataFrame, similarity: float,
                    size: int) -> DataFrame:
    """Pairs (a, b) of labels whose classes are linked by texts of one bucket.

    In buckets that hold several classes, the texts outside the hub's class are compared with all
    texts. Both sides are dealt to blocks; a task compares two of them and returns at most one pair for
    each label that it saw.
    """
    labelled = members.select("bucket", "node", "hub", "chars").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    labelled = stored(labelled)
    amid = labelled.filter("node = hub").select("bucket", F.col("label").alias("hub_label"))
    labelled = labelled.join(small_or_shuffled(stored(amid), F.lit(2)), "bucket")
    labelled = stored(labelled.withColumn("apart", F.expr("label != hub_label")))

    def blocks(texts: Column, chars: Column) -> Column:
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, chars / BLOCK_CHARS, F.lit(1.0)))

    apart = F.col("apart").cast("int")
    mixed = labelled.groupBy("bucket").agg(
        blocks(F.sum(apart), F.sum(apart * F.col("chars"))).alias("asked"),
        blocks(F.count("*"), F.sum("chars")).alias("others"), F.sum(apart).alias("n"))
    mixed = small_or_shuffled(stored(mixed.filter("n > 0")), F.lit(4))
    # A text goes to all blocks of the other side, and a text apart belongs to both sides.
    asked_block, other_block = F.pmod("node", "asked"), F.pmod("node", "others")
    zero = F.lit(0).cast("long")
    among = F.transform(F.sequence(zero, F.col("asked") - 1),
                        lambda i: F.struct(i.alias("i"), other_block.alias("j")))
    asking = F.transform(F.sequence(zero, F.col("others") - 1),
                         lambda j: F.struct(asked_block.alias("i"), j.alias("j")))
    dealt = labelled.join(mixed, "bucket").withColumn("block", F.explode(F.when(
        F.col("apart"), F.array_distinct(F.concat(among, asking))).otherwise(among)))
    dealt = dealt.select("bucket", "node", "label", "block.i", "block.j",
                         (F.col("apart") & (asked_block == F.col("block.i"))).alias("asks"),
                         (other_block == F.col("block.j")).alias("other"))

    def joined(rows: pa.Table) -> pa.Table:
        asks, other = (np.flatnonzero(rows.column(c).to_numpy()) for c in ("asks", "other"))
        runs, starts = shingle_hashes(rows.column("text").combine_chunks(), size)
        close = close_texts(runs, starts, asks, other, similarity)
        labels, label = np.unique(rows.column("label").to_numpy(), return_inverse=True)
        a, b = np.nonzero(close)
        a, b = label[asks[a]], label[other[b]]
        least, before = np.arange(len(labels)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, least[b])
            np.minimum.at(least, b, least[a])
            least = least[least]
        moved = np.flatnonzero(least != np.arange(len(labels)))
        return pa.table({"a": labels[moved], "b": labels[least[moved]]})

    return dealt.join(held, "node").groupBy("bucket", "i", "j").applyInArrow(joined, "a long, b long")


def _link_counts(found: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """``node`` and ``links``: with how many other documents a document of this text is linked.

    ``found`` has the texts of each class, named by its ``hub``, with their ``copies``. The texts of a class
    are dealt to blocks, and a task compares two blocks. The two texts of a class of two are linked.
    """
    sizes = found.groupBy("hub").agg(
        F.sum("copies").alias("documents"),
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).alias("blocks"))
    sized = found.join(small_or_shuffled(stored(sizes), F.lit(3)), "hub")
    two = sized.filter("held = 2").select("node", (F.col("documents") - 1).alias("links"))
    many = sized.filter("held > 2").withColumn("block", F.pmod("node", "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    many = many.select("node", "hub", "copies", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))

    def counted(rows: pa.Table) -> pa.Table:
        block, copies = rows.column("block").to_numpy(), rows.column("copies").to_numpy()
        low, high = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in ("low", "high"))
        runs, starts = shingle_hashes(rows.column("text").combine_chunks(), size)
        close, links = close_texts(runs, starts, low, high, similarity), np.zeros(len(rows), np.int64)
        if rows.column("low")[0] == rows.column("high")[0]:
            np.fill_diagonal(close, False)
            links = close @ copies + copies - 1
        else:
            links[low], links[high] = close @ copies[high], copies[low] @ close
        return pa.table({"node": rows.column("node"), "links": links})

    counts = many.join(texts, "node").groupBy("hub", "low", "high").applyInArrow(
        counted, "node long, links long")
    return two.union(counts.groupBy("node").agg(F.sum("links").alias("links")))


def keep_one_of_each(documents: DataFrame, similar: DataFrame, id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``documents`` with one row of each class in ``similar``, the result of ``similar_texts``.

    The representative stays, once if its row is repeated. Texts without words stay too.
    """
    row = F.struct("id", "node")
    kept = F.col("id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("class_node"))
    gone = similar.filter(~kept).select(row.alias("__row")).distinct()
    held = F.struct(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("node"))
    left = documents.withColumn("__row", held).join(small_or_shuffled(stored(gone), F.lit(2)), "__row",
                                                    "left_anti")
    repeated = stored(similar.filter(kept).groupBy(row.alias("__row")).count().filter(
        "count > 1").select("__row"))
    if not repeated.isEmpty():
        once = left.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
        left = left.join(repeated, "__row", "left_anti").union(once)
    return left.drop("__row")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies, its similarity to the document that stands for it, and with
    how many other documents it is linked."""
    found = similar_texts(read_table(spark, tables_dir, "documents"), count_links=True)
    return found.select(F.col("id").alias("doc_id"), "class_id", "similarity", "links")
