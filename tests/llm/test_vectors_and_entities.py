"""Nearest vectors against brute force, surrogates of entities, and the operators on whole tables.

All names, addresses, numbers and credentials here are made up for the tests.
"""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from microlake.llm import languages, neighbours, quality, surrogates
from microlake.llm.entities import find_entities, passes_luhn, surrogate
from tests.conftest import tables


def test_search_recall_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1800] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.filter("vec_id % 20 = 0")
    got = neighbours.nearest_vectors(table, asked, shard_rows=1000).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 20))
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits / (20 * got.query_id.nunique()) >= 0.9


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)],
                                  "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(table, table.filter("vec_id = 0")).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [1, 2, 3, 4]
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


TEXT = ("Mrs Anna Smith wrote to JO.7@MAIL.EXAMPLE.COM and jo.7@mail.example.com from 10.1.2.3, "
        "card 4111 1111 1111 1111, phone +1 (988) 555-2485. password=abc123def4. Mrs Smith left.")


def test_surrogates_keep_kind_form_and_reference(spark):
    docs = spark.createDataFrame([(1, TEXT, 0), (2, None, 0), (3, "", 0), (4, "plain 2024", 0)],
                                 "doc_id long, text string, replaced int")
    got = {r.doc_id: r for r in surrogates.replace_entities(docs, b"key").collect()}
    assert got[2].text is None and got[3].text == "" and got[4].text == "plain 2024"
    new = got[1].text
    before, after = list(find_entities(TEXT)), list(find_entities(new))
    assert [e.kind for e in before] == [e.kind for e in after] and got[1].replaced == len(before)
    assert not {e.value for e in before} & {e.value for e in after}
    names = [e.value for e in after if e.kind.endswith("name")]
    assert names[1] == names[2] != names[0]
    emails = [new[e.start:e.end] for e in after if e.kind == "email"]
    assert emails[0] == emails[1].upper()
    card = next(e for e in after if e.kind == "card")
    assert passes_luhn(card.value) and new[card.start:card.end].count(" ") == 3


def test_every_mention_of_a_name_is_replaced(spark):
    text = ("Smith came. Mrs Anna Smith left. Smith's car, SMITH said. Mr J. Smithson, Mr O'Brien's "
            "and Mr McDonald met Mr Kovač; O'Brien, McDonald and Smithsonian stay@smith.example.org")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    new = surrogates.replace_entities(docs, b"key").first().text
    for name in ("Smith ", "Smith'", "SMITH", "Anna", "Smithson,", "Brien", "Donald", "Mc", "Kova", "č"):
        assert name not in new
    words = new.replace("'s", "").split()
    assert words[0] == words[4].strip(".") == words[6] == words[8].capitalize()
    assert "Smithsonian" in new


def test_colliding_surrogates_are_drawn_again(spark):
    # With 90 of 253 private addresses in use, first draws hit each other and real ones.
    rows = [("address", f"192.168.0.{i}") for i in range(90)]
    first = {surrogate("address", v, 0, b"k") for _, v in rows}
    clash = next(iter(first))
    rows.append(("address", clash))
    got = surrogates.assign_surrogates(
        spark.createDataFrame(rows, "kind string, value string"), b"k").collect()
    drawn = [r.surrogate for r in got]
    assert len(set(drawn)) == len(rows) and not set(drawn) & {v for _, v in rows}
    assert max(r.attempt for r in got) >= 1


@pytest.mark.skipif(not os.path.exists(f"{tables()}/documents.parquet"), reason="no documents table")
def test_held_out_accuracy(spark):
    documents = spark.read.parquet(f"{tables()}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, tables()).join(documents, "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    labels = spark.read.parquet(f"{tables()}/labels.parquet")
    scored = quality.document_quality(spark, tables()).join(labels, "doc_id").filter("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


# The passwords and names are made up for these tests.
def test_blank_forms_hold_no_secret_and_names_need_no_title(spark):
    texts = ["Password: ______ or ......, token = ------", "password=__a__b", None,
             "Then Anna Smith wrote to João P. O'Brien; Smith left New York for San Francisco Bay.",
             "Maria went home. Peter, Paul and Mary. Hans im Glück"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_entities(docs, b"key").orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[2] is None and got[4] == texts[4]
    assert "__a__b" not in got[1]
    assert not any(name in got[3] for name in ("Anna", "Smith", "João", "Brien"))
    assert got[3].endswith(" left New York for San Francisco Bay.")
    assert got[3].split()[2] == got[3].split()[8]


def test_values_that_fill_their_whole_range_get_surrogates(spark):
    rows = [("address", f"192.168.{i}.{j}") for i in range(256) for j in range(256)]
    rows += [("secret", "".join(d)) for d in itertools.product("0123456789", repeat=3)]
    got = surrogates.assign_surrogates(
        spark.createDataFrame(rows, "kind string, value string"), b"k").collect()
    drawn = {(r.kind, r.surrogate) for r in got}
    assert len(got) == len(drawn) == len(rows) and not drawn & set(rows)
