"""Comparisons of candidates, deliveries, years and places."""

import itertools
import random

import numpy as np
import pytest

from microlake.plans import exam_comparisons as C
from tests.conftest import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_scores_on_the_scale_of_the_next_year(spark, scale):
    assert_same(C.exam_score_equating(spark, tables(scale)), tables(scale), C.SCORE_EQUATING_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_means_by_region_level(spark, scale):
    assert_same(C.exam_means_by_region_level(spark, tables(scale)), tables(scale),
                C.MEANS_BY_REGION_LEVEL_SQL)


@pytest.mark.parametrize("block", [2048, 3])
def test_copied_answers_match_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_SHEETS", block)
    monkeypatch.setattr(C, "COMPARED_AT_ONCE", 200)
    # Made-up answers of three towns: most are copied from a neighbour with some changes.
    draw, rows, key = random.Random(4), [], "ABCDEXABCDEABCDEABCDE"
    for number in range(120):
        answers = "".join(draw.choice("ABCDE.*") for _ in range(draw.choice([18, 21, 25])))
        if number % 3:
            answers = "".join(a if draw.random() < 0.9 else draw.choice("ABCDE.") for a in rows[-1][3])
        rows.append((number // 2, number % 2 + 1 if number % 7 else None, 7, answers, key))
    rows += rows[:5]
    columns = [f"{name}_{a}" for a in C.AREAS for name in ("co_prova", "tx_respostas", "tx_gabarito")]
    table = spark.createDataFrame(
        [(n, town, *([p, a, k] + [None] * 9)) for n, town, p, a, k in rows],
        "nu_inscricao long, co_municipio_residencia long, " + ", ".join(
            f"{c} {'int' if c.startswith('co') else 'string'}" for c in columns))
    want = {}
    for (n, town, _, a, _), (m, place, _, b, _) in itertools.combinations(set(rows), 2):
        if n == m or town != place or town is None:
            continue
        both = list(zip(a, b, key))
        equal = sum(x == y != k and x in "ABCDE" and k != "X" for x, y, k in both)
        different = sum(x != y for x, y, _ in both)
        if equal >= 6 and equal > different:
            pair = (min(n, m), max(n, m))
            want[pair] = max(want.get(pair, (0, 0)), (equal, -different))
    got = {(r[1], r[2]): (r[3], -r[4]) for r in C.find_copied_answers(table).collect()}
    assert got == want and len(want) > 20
    assert C.find_copied_answers(table.limit(0)).count() == 0


def test_sheets_of_any_length_and_letters_are_compared():
    draw = random.Random(3)
    texts = ["".join(draw.choices("ABCDE*.\u00e9\U0001F600", k=draw.randint(0, 150))) for _ in range(40)]
    key = "".join(draw.choices("ABCDEX", k=140))
    letters = np.pad(C._letters(texts), [(0, 0), (0, 150 - max(map(len, texts)))])
    for start, equal, different in C.equal_wrong_answers(letters, letters, C._letters([key])[0]):
        for i, j in np.ndindex(equal.shape):
            pairs = list(zip(texts[start + i], texts[j], key))
            assert equal[i, j] == sum(a == b != k != "X" and a in "ABCDE" for a, b, k in pairs)
            assert different[i, j] == sum(a != b for a, b, _ in pairs)


def test_versions_of_a_registration_are_compared_as_sets(spark):
    schema = "nu_inscricao long, a double, `b.c` string"
    before = [(1, 1.0, "x"), (1, 1.0, "x"), (2, None, "x"), (3, float("nan"), None), (4, 1.0, "x"), (None, 1.0, "")]
    after = [(1, 1.0, "x"), (2, 2.0, "x"), (2, None, "x"), (3, float("nan"), None), (5, 1.0, "x"), (None, 1.0, None)]
    found = C.delivery_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        2: ("changed", 0, 1, ["a"]), 4: ("removed", 1, 0, []), 5: ("added", 0, 1, []),
        None: ("changed", 1, 1, ["b.c"])}
