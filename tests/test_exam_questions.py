"""Question reports: misprints against SQL, calibration against the likelihood written out."""

import math

import numpy as np
import pytest

from microlake.plans import exam_questions
from microlake.plans.exam_questions import ITEM_DRIFT_SQL, exam_item_calibration, exam_item_drift
from tests.conftest import tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_drifting_questions(spark, scale):
    assert_same(exam_item_drift(spark, tables(scale)), tables(scale), ITEM_DRIFT_SQL)


SHEETS_SQL = """
SELECT nu_inscricao, co_prova, answers, list(co_item ORDER BY co_posicao) AS items,
       list(CAST(answers[co_posicao] = tx_gabarito AS INT) ORDER BY co_posicao) AS marks
FROM (SELECT DISTINCT nu_inscricao, co_prova_{a} AS co_prova, tx_respostas_{a} AS answers
      FROM exam_candidates WHERE nu_inscricao IS NOT NULL AND answers IS NOT NULL)
JOIN (SELECT DISTINCT * FROM exam_items) USING (co_prova)
WHERE length(answers) >= co_posicao GROUP BY ALL
"""


def likelihood(sheets, values, nodes):
    """Log-likelihood per answer and each sheet's expected ability, sheet by sheet."""
    weights = np.exp(-nodes**2 / 2)
    weights /= weights.sum()
    total, answers, abilities = 0.0, 0, []
    for items, marks in zip(sheets["items"], sheets["marks"]):
        known = [(values[i], m) for i, m in zip(items, marks) if i in values]
        chance = np.ones(len(nodes))
        for (difficulty, steep), mark in known:
            right = 1 / (1 + np.exp(-steep * (nodes - difficulty)))
            chance = chance * (right if mark else 1 - right)
        total += math.log(chance @ weights)
        answers += len(known)
        abilities.append(chance * nodes @ weights / (chance @ weights))
    return total / answers, abilities


def test_calibration_is_most_likely(spark, scratch):
    found = exam_item_calibration(spark, tables("sf0.001"), f"{scratch}/abilities").collect()
    stored = spark.read.parquet(f"{scratch}/abilities").toPandas()
    assert len({(r.area, r.co_item) for r in found}) == len(found) > 100
    nodes = np.linspace(-7, 7, 141)
    for area in ("cn", "mt"):
        sheets = duck(tables("sf0.001"), SHEETS_SQL.format(a=area))
        rows = [r for r in found if r.area == area]
        assert sum(r.n for r in rows) == sum(map(len, sheets["marks"]))
        assert sum(r.n_correct for r in rows) == sum(map(sum, sheets["marks"]))
        for r in rows:
            assert (r.difficulty is None) == (r.discrimination is None) == (r.n_correct in (0, r.n))
        values = {r.co_item: (r.difficulty, r.discrimination) for r in rows if r.difficulty is not None}
        best, abilities = likelihood(sheets, values, nodes)
        merged = sheets.assign(expected=abilities).merge(
            stored[stored.area == area], on=["nu_inscricao", "co_prova"])
        assert len(merged) >= len(sheets)
        once = ~merged.duplicated(["nu_inscricao", "co_prova"], keep=False)
        assert np.allclose(merged.expected[once], merged.ability[once], atol=1e-4)
        # No small change of a question's values makes the answers more likely.
        for item in list(values)[::40]:
            for change in ((0.05, 0), (-0.05, 0), (0, 0.03), (0, -0.03)):
                difficulty, steep = values[item]
                moved = values | {item: (difficulty + change[0] / abs(steep), steep + change[1])}
                assert likelihood(sheets, moved, nodes)[0] < best + 1e-7


def test_calibration_may_start_from_some_of_the_sheets(spark, monkeypatch):
    sheets = duck(tables("sf0.01"), SHEETS_SQL.format(a="mt"))
    best = []
    for first in (exam_questions.FIRST_SHEETS, 3000):
        monkeypatch.setattr(exam_questions, "FIRST_SHEETS", first)
        found = exam_item_calibration(spark, tables("sf0.01")).filter("area = 'mt'").collect()
        values = {r.co_item: (r.difficulty, r.discrimination) for r in found if r.difficulty is not None}
        best.append(likelihood(sheets, values, np.linspace(-7, 7, 71))[0])
    assert best[1] == pytest.approx(best[0], abs=1e-5)


def test_calibration_of_an_empty_table(spark, scratch):
    for name in ("exam_candidates", "exam_items"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").limit(0).write.parquet(
            f"{scratch}/{name}.parquet")
    assert exam_item_calibration(spark, scratch).count() == 0
    assert exam_item_drift(spark, scratch).count() == 0
