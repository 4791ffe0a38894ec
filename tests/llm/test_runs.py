"""Runs found in texts, checked against trying every start and period."""

import random
import re

import numpy as np
import pytest

from microlake.llm.runs import find_runs, runs_of, split_by_rare_words

SCHEMA = "id long, text string, runs int, `a.b` string"


def every_run(words, rounds=4, least=6):
    found = []
    for q in range(1, len(words) // rounds + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + p] for i in range(start, end + q - p))
                          for p in range(1, q))
            if end > start and length >= max(least, rounds * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_text(draw):
    letters = "abcdefgh"[:draw.randint(1, 8)]
    words = []
    for _ in range(draw.randint(0, 6)):
        block = [draw.choice(letters) for _ in range(draw.randint(1, 5))]
        words += block * draw.randint(1, 7) + block[:draw.randint(0, 3)]
        if draw.random() < 0.3:
            words.append(f"rare{draw.random()}")
    return words


def test_runs_equal_every_start_and_period_tried():
    draw = random.Random(5)
    for case in range(3000):
        words = random_text(draw)
        rounds, least = draw.choice([(4, 6), (4, 6), (3, 3), (5, 8)])
        numbers = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0, int)
        want = every_run(words, rounds, least)
        assert runs_of(numbers, rounds, least) == want, words
        got = []
        for first, last in split_by_rare_words(numbers, np.zeros(len(words), int), rounds, least):
            got += [(first + s, n, q) for s, n, q in runs_of(numbers[first:last], rounds, least)]
        assert sorted(got, key=lambda run: (run[0], run[2])) == want, words


def test_texts_are_collapsed_to_the_first_round_of_each_run(spark):
    draw = random.Random(9)
    texts = [None, "", " \t\n ", "one", "a " * 7, "\x0b a\x0ca\x0da a\ta\na ", "a a " * 6, "a\x1fa " * 6,
             "no no no no no", "x y " * 4000 + "z " + "x y " * 4000, "Ja ja " * 5]
    texts += [draw.choice([" ", "\n", "  "]).join(random_text(draw)) for _ in range(300)]
    rows = [(i, t, 5, "kept") for i, t in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows + rows[:3], SCHEMA))
    assert found.columns == ["id", "text", "a.b", "n_words", "runs", "collapsed"]
    found = found.collect()
    assert len(found) == len(rows) + 3
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["id"]] or "")
        runs = [tuple(run) for run in r["runs"]]
        if len(words) < 1000:
            assert runs == every_run(words)
        else:
            assert runs == [(0, 8000, 2), (8001, 8000, 2)]
        assert r["n_words"] == len(words)
        assert r["collapsed"] == collapsed(words, runs)
        assert r["text"] == texts[r["id"]] and r["a.b"] == "kept"


def test_an_empty_table_and_impossible_settings(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_runs(empty).count() == 0
    with pytest.raises(ValueError, match="three rounds"):
        find_runs(empty, rounds=2)
