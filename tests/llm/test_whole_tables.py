"""Jobs over whole tables and the stages of the corpus pipeline against plain Python."""

import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from microlake.llm.boilerplate import MIN_SITES, documents_without_shared_lines
from microlake.llm.contamination import contaminated_documents
from microlake.llm.sharding import SHARDS, document_shards
from tests.conftest import tables
from tests.llm.test_corpus_operators import word_list


def runs(text, size=5):
    found = word_list(text)
    size = min(size, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()


def read(spark, scale, name):
    return spark.read.parquet(f"{tables(scale)}/{name}.parquet")


def held_items(documents, items):
    """Share of each item that each document holds, where it is 0.8 or more."""
    wanted = [(r.item_id, runs(r.text), min(len(word_list(r.text)), 5)) for r in items]
    found = {}
    for document in documents:
        held = {size: None for _, _, size in wanted}
        for item, shingles, size in wanted:
            if shingles:
                held[size] = held[size] or runs(document.text, size) or {None}
                share = len(shingles & held[size]) / len(shingles)
                if share >= 0.8:
                    key = document.doc_id, item
                    found[key] = max(share, found.get(key, 0))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_with_benchmark_items(spark, scale):
    want = held_items(read(spark, scale, "documents").collect(), read(spark, scale, "benchmark").collect())
    found = contaminated_documents(spark, tables(scale)).collect()
    assert want and {(r.doc_id, r.item_id): r.contained for r in found} == pytest.approx(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lines_of_many_sources(spark, scale):
    rows, sites = read(spark, scale, "documents").collect(), defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            if row.source is not None and line.strip(" \t\r"):
                sites[line.strip(" \t\r")].add(row.source)
    shared = {line for line, found in sites.items() if len(found) >= MIN_SITES}
    want = sorted((r.doc_id, r.text and "\n".join(
        line for line in r.text.split("\n") if line.strip(" \t\r") not in shared)) for r in rows
        if r.text is not None)
    found = documents_without_shared_lines(spark, tables(scale)).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id, r.text) for r in found if r.text is not None) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shards_of_all_documents(spark, scale):
    texts = {r.doc_id: (r.text or "").encode() for r in read(spark, scale, "documents").collect()}
    found, slots = document_shards(spark, tables(scale)).collect(), defaultdict(list)
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        assert 0 <= r.shard < SHARDS and r.grown_shard in (r.shard, SHARDS)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_stages_of_the_pipeline(spark, scratch):
    folder, docs, kept = tables("sf0.001"), read(spark, "sf0.001", "documents"), {}
    columns, before = docs.columns, {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.collect()
        assert name == "sharding" or docs.columns == columns
        assert all(r[:len(columns)] == before[r.doc_id] for r in kept[name])

    def lost(earlier, later):
        return {r.doc_id for r in kept[earlier]} - {r.doc_id for r in kept[later]}

    # No labelled language is foreign, so only texts without letters may go.
    assert all(not any(c.isalpha() for c in before[i].text or "")
               for i in set(before) - {r.doc_id for r in kept["language"]} if before[i].lang)

    shingles = {r.doc_id: runs(r.text) for r in kept["language"]}
    stay = [r.doc_id for r in kept["near copies"]]

    def near(a, b):
        together = len(shingles[a] & shingles[b])
        return together and together / len(shingles[a] | shingles[b]) >= 0.8

    assert not any(near(a, b) for i, a in enumerate(stay) for b in stay[:i])
    assert all(any(near(a, b) for b in shingles if b != a) for a in lost("language", "near copies"))

    items = read(spark, "sf0.001", "benchmark").collect()
    assert lost("near copies", "benchmark") == {i for i, _ in held_items(kept["near copies"], items)}
    assert {r.shard for r in kept["sharding"]} <= set(range(SHARDS))
    assert len(kept["sharding"]) == len(kept["mixing"]) > 0


def test_the_pipeline_runs_all_stages(spark):
    found = corpus_pipeline.run(spark, tables("sf0.001"))
    assert "shard" in found.columns and found.count() > 0
