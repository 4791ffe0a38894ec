"""Operators on texts, checked on small rows built here and on odd ones: NULL and empty texts, very
long texts, repeated rows, empty tables and columns whose names clash with those added."""

import itertools
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from microlake.llm import (
    boilerplate, contamination, licences, mixing, near_copies, quality, sharding,
)
from microlake.llm.languages import fit_languages, identify_languages
from microlake.llm.shingling import shingle_hashes, word_hashes
from microlake.llm.texts import shingles, words

SCHEMA = "doc_id long, text string, lang string, source string, copy int, shard int, score double"


def sentence(seed, length=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(length))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], 5, 5, 5.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def word_list(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


ODD = [None, "", "!!! ...", "one", "one two three four", sentence(1), sentence(1),
       "Ünï çode " * 4, sentence(2, 30_000)]


def test_words_and_runs_agree_with_plain_python(spark):
    got = table(spark, ODD).select(words(F.col("text")), F.size(shingles(words(F.col("text")))))
    for text, (found, runs) in zip(ODD, got.collect()):
        assert found == word_list(text)
        assert runs == max(len(found) - 4, 0)
    column = pa.array(ODD, pa.string())
    hashes, bounds = word_hashes(column)
    by_word = {}
    for i, text in enumerate(ODD):
        own = hashes[bounds[i]:bounds[i + 1]].tolist()
        assert len(own) == len(word_list(text))
        for word, value in zip(word_list(text), own):
            assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)
    _, starts = shingle_hashes(column, 5)
    assert (starts[1:] - starts[:-1]).tolist() == [
        max(n - 4, 1) if n else 0 for n in (len(word_list(t)) for t in ODD)]


def edited(text, places):
    out = text.split()
    for p in places:
        out[p] = f"edit{p}"
    return " ".join(out)


def test_near_copies_match_brute_force(spark):
    base = [sentence(i, 120) for i in range(6)]
    texts = ODD + base + [edited(b, range(0, k * 9, 9)) for b in base for k in range(1, 7)]
    found = near_copies.similar_texts(table(spark, texts)).collect()
    sets = []
    for text in texts:
        w = word_list(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert {r.id: r.class_id for r in found} == dict(enumerate(label))


def classes(sets, texts):
    """The smallest text number that each text is linked with, directly or not."""
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if texts[a] == texts[b] or sets[a] and sets[b] and jaccard(sets[a], sets[b]) >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def jaccard(a, b):
    return len(a & b) / max(len(a | b), 1)


@pytest.mark.parametrize("block", [1024, 4])
def test_large_classes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_copies, "PART_TEXTS", block)
    base, chain = sentence(90, 200), sentence(91, 2200).split()
    texts = [edited(base, [i * 4]) for i in range(45)]
    # Each of these texts is like its neighbours only, yet all are one class.
    texts += [" ".join(chain[i:i + 200]) for i in range(0, 2000, 10)]
    # These are alike, but most of them not enough to be linked.
    other = sentence(93, 150)
    texts += [edited(other, range(i % 7, 150, 40 - i % 11)) for i in range(60)]
    texts += [texts[0], sentence(92)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(word_list, texts)]
    label = classes(sets, texts)
    assert len(set(label[245:305])) > 5
    found = near_copies.similar_texts(table(spark, texts)).collect()
    assert {r.id: r.class_id for r in found} == dict(enumerate(label))
    for r in found:
        assert r.similarity == pytest.approx(jaccard(sets[r.id], sets[r.class_id]))


@pytest.mark.parametrize("block", [1024, 4])
def test_every_link_is_counted(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    base, other = sentence(90, 200), sentence(93, 150)
    texts = [edited(base, [i * 4]) for i in range(30)] + [base, base, *ODD, None, "", sentence(92)]
    texts += [edited(other, range(i % 7, 150, 40 - i % 11)) for i in range(40)]
    texts += [sentence(97, 50), sentence(97, 50), edited(sentence(97, 50), [49])]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
            for w in map(word_list, texts)]
    links = [sum(a != b and jaccard(sets[a], sets[b]) >= 0.8 for b in range(len(texts)))
             for a in range(len(texts))]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = near_copies.near_copies(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.links for r in found} == dict(enumerate(links))


def test_links_at_the_threshold_are_not_left_to_chance():
    bands, rows = near_copies.choose_bands()
    assert (1 - near_copies.SIMILAR**rows) ** bands < 1e-8


def test_work_grows_with_a_group_not_with_its_pairs(spark, monkeypatch):
    rows = []

    def counting(stored):
        def store(frame):
            kept = stored(frame)
            rows.append(kept.count())
            return kept
        return store

    monkeypatch.setattr(near_copies, "stored", counting(near_copies.stored))
    base, written = sentence(94, 120), []
    for size in (400, 800):
        rows.clear()
        texts = [edited(base, {i % 60, 60 + i // 5 % 60, i * 7 % 120, i * 13 % 120})
                 for i in range(size)]
        near_copies.similar_texts(table(spark, texts)).collect()
        written.append(sum(rows))
    assert written[1] < 2.3 * written[0], written


def test_one_document_stays_where_ids_are_missing_or_repeated(spark):
    rows = [(None, sentence(95)), (None, sentence(95)), (None, edited(sentence(95), [59])),
            (5, sentence(96)), (5, edited(sentence(96), [0])), (5, sentence(96)), (None, sentence(96))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.keep_one_of_each(docs, near_copies.similar_texts(docs)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["5", "None"]


def test_one_of_each_class_stays(spark):
    docs = table(spark, [sentence(3), sentence(3), None, None, sentence(4)])
    docs = docs.union(docs.filter("doc_id = 0"))
    kept = near_copies.keep_one_of_each(docs, near_copies.similar_texts(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert kept.columns == docs.columns


def test_band_choice_reaches_the_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.999, 96)
    assert bands * rows <= 96 and 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        near_copies.choose_bands(0.1, 0.999, 4)


def test_items_are_found_in_long_texts_by_share(spark):
    item = sentence(50, 40)
    part = " ".join(item.split()[:30])
    texts = ODD + [f"{sentence(60, 20_000)} {item} {sentence(61, 500)}", f"x {item}!", part]
    items = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)],
                                  "item_id long, text string")
    found = contamination.find_items(table(spark, texts), items)
    assert sorted((r.item, r.contained) for r in found.collect()) == [(7, 1.0), (7, 1.0)]
    kept = contamination.drop_contaminated(table(spark, texts), found)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(len(ODD)), len(texts) - 1]


def test_only_lines_of_many_sites_go(spark):
    texts = [f"own {i}\n Shared line \nrare" if i < 12 else f"own {i}\nrare" for i in range(14)]
    texts += [None, "", "Shared line"]
    sites = [f"s{i}" for i in range(14)] + ["s1", "s1", None]
    sites[12] = sites[13] = "s0"
    docs = table(spark, [t if i != 3 else t.replace("\nrare", "") for i, t in enumerate(texts)], sites)
    got = {r.doc_id: r for r in boilerplate.remove_shared_lines(docs, min_sites=12).collect()}
    assert len(got) == len(texts)
    assert got[0].text == "own 0\nrare" and got[0].removed_lines == 1
    assert got[12].text == "own 12\nrare"
    assert got[14].text is None and got[15].text == "" and got[16].text == ""


def test_mix_reaches_target_volumes(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"),
        F.lit(9).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)],
                                    "source string, weight double")
    rates = mixing.source_rates(docs, weights=weights)
    mixed = mixing.mix(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert counts[source] == pytest.approx(30_000 * share, rel=0.05)
    copies = Counter(r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count()
                     .collect())
    rate = {r.source: r.rate for r in rates.collect()}["small"]
    assert copies[3] / 5000 == pytest.approx(2.718281828**-rate * rate**3 / 6, rel=0.15)
    assert mixing.mix(docs.limit(0), rates).count() == 0
    assert mixed.columns == ["doc_id", "text", "source", "copy"]


def test_large_rates_are_drawn_in_parts(spark):
    docs = spark.range(400).select("id", F.lit("t").alias("text"), F.lit("a").alias("source"))
    rates = spark.createDataFrame([("a", 1, 100.0)], "source string, held long, rate double")
    assert mixing.mix(docs, rates, key="id").count() == pytest.approx(40_000, rel=0.03)


def test_growth_moves_keys_only_into_the_new_shard(spark):
    tree = sharding.even_tree(8)
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    moved = keys.select(sharding.shard_of(F.col("doc_id"), tree).alias("old"),
                        sharding.shard_of(F.col("doc_id"), sharding.with_region(tree, 8)).alias("new"))
    assert moved.filter("old != new and new != 8").isEmpty()
    sizes = [r["count"] for r in moved.groupBy("new").count().collect()]
    assert len(sizes) == 9 and max(sizes) < 1.12 * min(sizes)


def test_weight_change_stays_within_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = {**tree, "region-0": {**tree["region-0"], "rack-0": {
        "shard-0": (0, 1.5), "shard-1": (1, 0.5)}}}
    keys = spark.range(5_000)
    moved = keys.select(sharding.shard_of(F.col("id"), tree).alias("old"),
                        sharding.shard_of(F.col("id"), heavier).alias("new")).filter("old != new")
    assert {(r.old, r.new) for r in moved.distinct().collect()} == {(1, 0)}


def test_slots_are_gapless_for_any_group(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") > 100, 1).otherwise(2).alias("shard"))
    got = sharding.number_rows(rows, "shard", ["id"], "slot").collect()
    for shard in (1, 2):
        own = sorted((r.id, r.slot) for r in got if r.shard == shard)
        assert [slot for _, slot in own] == list(range(len(own)))


def test_licence_places_match_a_plain_search(spark):
    texts = ODD + [
        "Released under the MIT License.", "cc by nc cc-by-nc CC BY NC",
        "Apache License, Version 2.0. Apache licence version 2",
        "This work is freely licensed under the GNU General Public License, version 3"]
    got = {r.doc_id: r for r in licences.find_licences(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = word_list(text)
        assert got[i].n_words == len(w)
        want = sorted((p, label) for label, phrase in licences.PHRASES for p in range(len(w))
                      if w[p:p + len(phrase.split())] == phrase.split())
        assert sorted((s.first_word, s.label) for s in got[i].licences if s.exact) == want
    assert [s.label for s in got[len(texts) - 1].licences] == ["gpl-3"]


def test_statements_with_changed_words_are_found(spark):
    texts, labels = [], []
    for label, statement, fixed in licences.STATEMENTS:
        count = len(statement.split())
        for places in [[p] for p in range(count)] + [[3, count - 4], [2, 6]]:
            changed = edited(statement, places)
            texts.append(f"before it {changed} and after")
            labels.append({label} if fixed in changed else set())
    texts.append("You may not use this software except in compliance with the License")
    texts.append("this work is licensed under other terms than the gnu tools")
    got = licences.find_licences(table(spark, texts)).orderBy("doc_id").collect()
    assert [{s.label for s in r.licences} for r in got] == [*labels, {"apache-2"}, set()]


def test_relatives_of_a_licence_are_told_apart(spark):
    texts = {f"This work is licensed under the GNU {name}General Public License, version {version}.": label
             for name, version, label in [("", 2, "gpl-2"), ("", 3, "gpl-3"), ("Lesser ", 2, "lgpl-2"),
                                          ("Lesser ", 3, "lgpl-3"), ("Affero ", 3, "agpl-3"), ("", 7, None)]}
    got = licences.find_licences(table(spark, list(texts))).orderBy("doc_id").collect()
    assert [[s.label for s in r.licences] for r in got] == [[x] if x else [] for x in texts.values()]


def test_empty_tables_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "under the MIT license", 7, 8, 9)],
                                 "doc_id long, text string, n_words int, licences int, removed_lines int")
    found = licences.find_licences(rows).first()
    assert found.n_words == 4 and found.licences[0].label == "mit" and found.removed_lines == 9
    rows = rows.withColumn("source", F.lit("a"))
    assert boilerplate.remove_shared_lines(rows).first().removed_lines == 0
    empty = table(spark, [])
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert licences.find_licences(empty).count() == 0
    assert boilerplate.remove_shared_lines(empty).count() == 0
    assert near_copies.similar_texts(empty).count() == 0
    assert contamination.find_items(empty, items).count() == 0
    assert contamination.find_items(table(spark, ODD), items.limit(0)).count() == 0
    assert mixing.mix(empty, mixing.source_rates(empty)).count() == 0
    assert identify_languages(empty, fit_languages({"en": ["some words"]})).count() == 0


def test_short_items_are_found_where_their_words_stand_in_a_row(spark):
    items = ["yes", "one two", "two one", "a b c", "A, b; c d!", "five words are not short", None, "?"]
    table_of = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["well YES", "one-two three", "a b c d", "x a b", "five words are not short", "yesterday", None]
    got = {(texts[r.doc_id], r.item) for r in contamination.find_items(
        table(spark, texts), table_of).join(table(spark, texts).select(
            "doc_id", contamination.text_key(F.col("text")).alias("text_key")), "text_key").collect()}
    want = set()
    for text in texts:
        have = f" {' '.join(word_list(text))} "
        want |= {(text, i) for i, item in enumerate(items)
                 if word_list(item) and f" {' '.join(word_list(item))} " in have}
    assert got == want


def test_a_hundred_languages_are_told_apart(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = {f"l{i:03}": [" ".join(letters[(i * 7 + j * j) % 26] + letters[(i + j * 3) % 26] +
                                 letters[(i * j + 5) % 26] * 2 + letters[i % 26] + letters[i // 26]
                                 for j in range(60))] * 3 for i in range(100)}
    filters = fit_languages(own)
    found = identify_languages(table(spark, [t[0] for t in own.values()]), filters)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == sorted(own)


def test_numbers_are_no_evidence_of_a_language(spark):
    filters = fit_languages({"en": ["page 1 2 3 4 5 of 10 11 12 13 is the one " * 5] * 3})
    texts = [" ".join(map(str, range(1, 20))) + " a", "this is the one"]
    got = identify_languages(table(spark, texts), filters).orderBy("doc_id").collect()
    assert got[0].score == 0 and got[1].score > 0.5


def test_languages_of_small_and_odd_texts(spark):
    filters = fit_languages({
        "en": ["the weather is nice today and the birds are singing in the old tree " * 3] * 2,
        "de": ["das wetter ist heute schön und die vögel singen im alten baum vor dem haus " * 3] * 2})
    texts = [None, "", "123 !!", "a", "the birds are singing", "die vögel singen im baum"]
    got = [r.lang_pred for r in
           identify_languages(table(spark, texts), filters).orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3 and got[3] in ("en", "de") and got[4:] == ["en", "de"]
    nothing = identify_languages(table(spark, texts), fit_languages({})).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_quality_of_small_samples_and_odd_texts(spark):
    good = [sentence(i) for i in range(30)]
    bad = [f"BUY!! NOW!! {i} " * 20 for i in range(30)]
    model = quality.fit_quality(good, bad, 0.5)
    scored = quality.score_quality(table(spark, [None, "", sentence(77), "BUY!! NOW!! 99 " * 30]), model)
    got = [r.score for r in scored.orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[2] > 0.7 > got[3]
    assert quality.fit_quality(good, [], 0.9).score(["x", None]).tolist() == [0.9, 0.9]
