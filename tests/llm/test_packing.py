"""Packing into sequences, checked against the tokenizer called on whole texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from microlake.llm.packing import (
    joined_sequences, pack, packed_documents, plan_packs, token_pieces,
)
from tests.conftest import tables

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", "   ", "one", "One, two.  It's\tthree\n", "naïve café ", "日本語 テキスト",
       "<|endoftext|> a <|startoftext|>", "word " * 9000, "one", "x" * 5000, "éa 12345"]


def whole(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids + [2]


def check_places(rows, capacity):
    """No gaps and no overlaps in any sequence, which are numbered without gaps."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    fills = []
    for held in sequences.values():
        upto = 0
        for offset, length in sorted(held):
            assert offset == upto
            upto += length
        assert upto <= capacity
        fills.append(upto)
    return fills


def test_pieces_join_to_the_ids_of_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for words_apart in (True, False):
        pieces = token_pieces(docs, FILE, capacity=100, words_apart=words_apart)
        packed = pack(pieces, 100).collect()
        check_places(packed, 100)
        for doc, text in enumerate(ODD):
            held = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"])
            ids = np.frombuffer(b"".join(r["ids"] for r in held), "<u4").tolist()
            assert ids == whole(text)
            assert {r["doc_tokens"] for r in held} == {len(ids)}
            assert [r["start"] for r in held] == list(range(0, len(ids), 100))


def test_sequences_hold_their_pieces_in_order(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    packed = pack(token_pieces(docs, FILE, capacity=64, words_apart=True), 64)
    packed = spark.createDataFrame(packed.collect(), packed.schema)
    joined = {r["sequence_id"]: r["ids"] for r in joined_sequences(packed).collect()}
    for r in packed.collect():
        at = 4 * r["offset"]
        assert joined[r["sequence_id"]][at:at + 4 * r["length"]] == r["ids"]


def piece_by_piece(counts, capacity):
    """How full each pack gets if every piece, longest first, goes to the pack with most room."""
    packs = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            least = min(range(len(packs)), key=packs.__getitem__, default=None)
            if least is None or packs[least] + length > capacity:
                packs.append(length)
            else:
                packs[least] += length
    return sorted(packs)


@pytest.mark.parametrize("seed", range(30))
def test_plans_equal_packing_piece_by_piece(seed):
    draw = random.Random(seed)
    capacity = draw.choice([8, 50, 300])
    counts = {n: draw.choice([1, 2, 70]) for n in draw.sample(range(1, capacity + 1), 6)}
    patterns = plan_packs(counts, capacity)
    held, fills = Counter(), []
    for count, pattern in patterns:
        fills += [sum(length * each for length, each in pattern)] * count
        for length, each in pattern:
            held[length] += count * each
    assert held == counts
    assert sorted(fills) == piece_by_piece(counts, capacity)


def test_rows_without_length_clashing_names_and_repeated_rows(spark):
    rows = [(None, 7, "a"), (3, 7, "b"), (3, 7, "b"), (8, 7, "c")]
    table = spark.createDataFrame(rows, "length int, offset int, `other.name` string")
    packed = pack(table, 8)
    assert packed.columns == ["length", "other.name", "sequence_id", "offset"]
    packed = packed.collect()
    assert [r["sequence_id"] for r in packed if r["length"] is None] == [None]
    fills = check_places([r for r in packed if r["length"]], 8)
    assert sorted(fills) == [6, 8]
    with pytest.raises(ValueError, match="1 to 7"):
        pack(table, 7)


def test_an_empty_table_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, FILE)).count() == 0


def test_all_documents_are_packed_with_little_padding(spark):
    rows = packed_documents(spark, tables()).collect()
    fills = check_places(rows, 4096)
    padding = sum(4096 - n for n in fills if n & (n - 1))
    assert padding < 0.01 * sum(fills)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(
        os.path.join(tables(), "documents.parquet")).collect()}
    held = defaultdict(list)
    for r in rows:
        held[r["doc_id"]].append(r)
    assert held.keys() == texts.keys()
    for doc in list(texts)[::25]:
        ids = np.array(whole(texts[doc]), "<u4")
        for r in held[doc]:
            assert r["doc_tokens"] == len(ids)
            part = ids[r["start"]:r["start"] + r["length"]]
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
