"""How the questions of the exam work: misprints, difficulty and how sharply they separate candidates.

A sheet is what one candidate answered in one booklet, however often it was delivered. The question
bank names the question and its right answer at each position of a booklet. It has one row for each
position of a printed booklet and doesn't grow with the candidates, so per-question values are
handled on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.plans.exam import EXAM
from microlake.plans.exam_reports import AREAS
from microlake.sources.tables import read_table
from microlake.workspace import join, run_dir

QUESTIONS = "exam_items"
DRIFT_Z = -4.0
# Abilities over which the likelihood of a sheet is summed: normal, in steps of 0.2.
ABILITIES = np.linspace(-6, 6, 61)
# The fit to all sheets starts from the values fitted to about so many, where these have a question
# answered rightly and wrongly at least so often.
FIRST_SHEETS = 400_000
FIRST_ANSWERS = 50
# The fit ends when the log-likelihood per answer grows by less in two rounds running.
LEAST_GAIN = 1e-8
MOST_ROUNDS = 100
REMEMBERED = 5


def marked_sheets(candidates: DataFrame, bank: DataFrame) -> DataFrame:
    """One row per sheet: ``area``, ``nu_inscricao``, ``co_prova``, its ``questions`` and ``marks``.

    ``marks`` has a character for each question of the booklet: 1 right, 0 not, - if the sheet is too
    short. Booklets that the bank doesn't know have no questions. Sheets with a NULL are left out.
    """
    def sheet(area: str) -> Column:
        return F.struct(F.lit(area).alias("area"), F.col(f"co_prova_{area}").cast("long").alias("co_prova"),
                        F.col(f"tx_respostas_{area}").alias("answers"))

    sheets = candidates.select("nu_inscricao", F.explode(F.array(*map(sheet, AREAS))).alias("sheet"))
    sheets = sheets.select("sheet.area", "nu_inscricao", "sheet.co_prova", "sheet.answers").dropna().distinct()
    booklets = bank.select("co_prova", "co_posicao", "co_item", "tx_gabarito").distinct().groupBy(
        F.col("co_prova").cast("long").alias("co_prova")).agg(
        F.array_sort(F.collect_list(F.struct("co_posicao", "co_item", "tx_gabarito"))).alias("printed"))
    mark = F.transform("printed", lambda q: F.when(F.length("answers") < q["co_posicao"], "-").when(
        F.substr("answers", q["co_posicao"], F.lit(1)) == q["tx_gabarito"], "1").otherwise("0"))
    return sheets.join(booklets, "co_prova", "left").select(
        "area", "nu_inscricao", "co_prova",
        F.coalesce(F.transform("printed", lambda q: q["co_item"]), F.array()).alias("questions"),
        F.coalesce(F.array_join(mark, ""), F.lit("")).alias("marks"))


def answer_counts(marked: DataFrame) -> DataFrame:
    """``n`` answers and ``n_correct`` right ones of each question in each booklet."""
    answers = marked.select("area", "co_prova", F.explode(F.arrays_zip(
        F.col("questions").alias("co_item"), F.split("marks", "").alias("mark"))).alias("answer"))
    return answers.filter("answer.co_item is not null and answer.mark != '-'").groupBy(
        "area", "co_prova", "answer.co_item").agg(
        F.count("*").alias("n"), F.count_if(F.col("answer.mark") == "1").alias("n_correct"))


def exam_item_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions answered rightly much less often in one booklet than in the others that use them.

    Such a booklet may have a misprint. The two shares are compared by their z statistic.
    """
    marked = marked_sheets(read_table(spark, tables_dir, EXAM), read_table(spark, tables_dir, QUESTIONS))
    held = answer_counts(marked).groupBy("co_item", "co_prova").agg(
        F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"))
    total = held.groupBy("co_item").agg(F.sum("n").alias("n_all"), F.sum("n_correct").alias("correct_all"))
    part = F.col("correct_all") / F.col("n_all")
    error = F.sqrt(part * (1 - part) * (1 / F.col("n") + 1 / F.col("n_elsewhere")))
    compared = held.join(total, "co_item").withColumn("n_elsewhere", F.col("n_all") - F.col("n")).filter(
        "n_elsewhere > 0 and correct_all > 0 and correct_all < n_all").select(
        "co_item", "co_prova", "n", (F.col("n_correct") / F.col("n")).alias("share"), "n_elsewhere",
        ((F.col("correct_all") - F.col("n_correct")) / F.col("n_elsewhere")).alias("share_elsewhere"),
        error.alias("error"))
    z = (F.col("share") - F.col("share_elsewhere")) / F.col("error")
    return compared.withColumn("z", z).drop("error").filter(F.col("z") <= DRIFT_Z)


class _Model:
    """Steepness and intercept of every question of the fit, looked up by area and question.

    ``printed`` has the questions of each booklet in order."""

    def __init__(self, questions: pd.DataFrame, values: np.ndarray, printed: dict[int, list[int]]) -> None:
        self.at = {key: i for i, key in enumerate(zip(questions.area, questions.co_item))}
        self.values, self.printed = values, printed

    def posteriors(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """For the sheets of each area and booklet: their rows, the numbers of their questions, which
        answers are right, which sheets lack answers and which, the probability of each ability given the
        answers, and the log-likelihood."""
        prior = -ABILITIES**2 / 2
        prior -= np.log(np.exp(prior).sum())
        names = batch.select(["area", "co_prova"]).to_pandas()
        for (area, booklet), rows in names.groupby(["area", "co_prova"]).indices.items():
            printed = self.printed[booklet]
            number = np.array([self.at.get((area, q), -1) for q in printed], int)
            marks = "".join(batch.column("marks").take(pa.array(rows)).to_pylist()).encode()
            marks = np.frombuffer(marks, np.uint8).reshape(len(rows), len(printed))[:, number >= 0]
            number = number[number >= 0]
            right, short = (marks == ord("1")).astype(float), np.flatnonzero((marks == ord("-")).any(1))
            lacking = (marks[short] == ord("-")).astype(float)
            steep, base = self.values[:, number]
            logit = steep[:, None] * ABILITIES + base[:, None]
            cost = np.logaddexp(0, logit)
            joint = right @ logit + (prior - cost.sum(0))
            joint[short] += lacking @ cost
            highest = joint.max(1, keepdims=True)
            weight = np.exp(joint - highest)
            total = weight.sum(1, keepdims=True)
            yield area, rows, number, right, short, lacking, weight / total, (np.log(total) + highest).sum()

    def slopes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each question, the slope and curvature of its part of the likelihood, summed over the
        sheets of the task; under the area's name, the log-likelihood."""
        sums = np.zeros((5, self.values.shape[1]))
        areas = dict.fromkeys(AREAS, 0.0)
        for batch in batches:
            for area, _, number, right, short, lacking, ability, likelihood in self.posteriors(batch):
                areas[area] += likelihood
                steep, base = self.values[:, number]
                part = 1 / (1 + np.exp(-steep[:, None] * ABILITIES - base[:, None]))
                expected = ability.sum(0) - lacking.T @ ability[short]
                off, spread = right.T @ ability - expected * part, expected * part * (1 - part)
                found = (off @ ABILITIES, off.sum(1), spread @ ABILITIES**2, spread @ ABILITIES,
                         spread.sum(1))
                for total, value in zip(sums, found):
                    np.add.at(total, number, value)
        names = [*[str(i) for i in range(sums.shape[1])], *areas]
        columns = [np.concatenate([c, list(areas.values())]) for c in sums]
        yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, columns)],
                                         ["name", "s0", "s1", "s2", "s3", "s4"])

    def expected_abilities(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(len(batch))
            for _, rows, *_, ability, _ in self.posteriors(batch):
                found[rows] = ability @ ABILITIES
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("area", "nu_inscricao", "co_prova")), pa.array(found)],
                ["area", "nu_inscricao", "co_prova", "ability"])


def _next_values(tried: list[np.ndarray], steps: list[np.ndarray]) -> np.ndarray:
    """Where the last rounds point to: the combination of them whose steps cancel out best, one step
    on. With one round, that is its own step."""
    if len(tried) == 1:
        return tried[0] + steps[0]
    moved, turned = np.diff(tried, axis=0).T, np.diff(steps, axis=0).T
    share = np.linalg.lstsq(turned, steps[-1], rcond=1e-8)[0]
    return tried[-1] + steps[-1] - (moved + turned) @ share


def _first_values(marked: DataFrame, counts: pd.DataFrame, printed: dict[int, list[int]],
                  folder: str) -> np.ndarray | None:
    """Values for ``fit_questions`` to start from, fitted to some of very many sheets; else None."""
    parts = marked.count() // FIRST_SHEETS
    if parts < 2:
        return None
    marked.filter(F.pmod(F.xxhash64("nu_inscricao"), F.lit(parts)) == 0).write.parquet(folder)
    some = marked.sparkSession.read.parquet(folder)
    held = answer_counts(some).toPandas().groupby(["area", "co_item"], as_index=False)[["n", "n_correct"]].sum()
    often = np.minimum(held.n_correct, held.n - held.n_correct) >= FIRST_ANSWERS
    held = held[often].merge(counts[["area", "co_item"]])
    model = fit_questions(some, held, printed)
    at = [model.at.get(key, -1) for key in zip(counts.area, counts.co_item)]
    return np.column_stack([model.values, [1.0, 0.0]])[:, at]


def fit_questions(marked: DataFrame, counts: pd.DataFrame, printed: dict[int, list[int]],
                  start: np.ndarray | None = None) -> _Model:
    """Fit the questions in ``counts`` (one row each, with ``area`` and ``co_item``) to all sheets.

    Candidates' abilities are summed over, not estimated. Each round is one pass over ``marked`` that
    returns a few sums per question; each question then takes a Newton step, and the steps of the last rounds
    are combined. If the likelihood of an area
    falls, the area goes back and takes a smaller step from its best values.
    """
    area_of = counts.area.to_numpy()
    values = np.array([np.ones(len(counts)), np.zeros(len(counts))]) if start is None else start
    marked = marked.select("area", "co_prova", "marks")
    answers = counts.groupby("area").n.sum()
    state = {area: {"tried": [], "steps": [], "best": -np.inf, "still": 0, "share": 1.0}
             for area in answers.index}
    for _ in range(MOST_ROUNDS):
        sums = marked.mapInArrow(
            _Model(counts, values, printed).slopes,
            "name string, s0 double, s1 double, s2 double, s3 double, s4 double")
        sums = sums.groupBy("name").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(5)])
        sums = sums.toPandas().set_index("name")
        up_a, up_b, aa, ab, bb = sums.loc[[str(i) for i in range(len(counts))]].to_numpy().T
        room = np.maximum(aa * bb - ab**2, 1e-12)
        steps = np.clip([(bb * up_a - ab * up_b) / room, (aa * up_b - ab * up_a) / room], -1, 1)
        for area, s in state.items():
            own, likelihood = area_of == area, sums.s0[area] / answers[area]
            now = values[:, own].ravel()
            gain = likelihood - s["best"]
            if gain < -1e-12:
                s["share"] /= 2
                values[:, own] = (s["from"] + s["share"] * s["step"]).reshape(2, -1)
                s["tried"], s["steps"] = [], []
                continue
            s["still"] = s["still"] + 1 if gain < LEAST_GAIN else 0
            s |= {"best": likelihood, "from": now, "step": steps[:, own].ravel(), "share": 1.0}
            s["tried"], s["steps"] = ([*s[k], v][-REMEMBERED:] for k, v in (
                ("tried", now), ("steps", s["step"])))
            values[:, own] = _next_values(s["tried"], s["steps"]).reshape(2, -1)
        if all(s["still"] >= 2 for s in state.values()):
            break
    for area, s in state.items():
        values[:, area_of == area] = s["from"].reshape(2, -1)
    return _Model(counts, values, printed)


def _turned(counts: pd.DataFrame, booklets: pd.DataFrame, steep: np.ndarray) -> np.ndarray:
    """-1 for questions whose scale runs backwards, else 1. Booklets that share questions, directly or
    through others, have one scale."""
    held = booklets.merge(counts.assign(steep=steep)[["area", "co_item", "steep"]], on=["area", "co_item"])
    held["scale"] = held.groupby(["area", "co_prova"]).ngroup()
    before = None
    while before is None or (held.scale != before).any():
        before = held.scale.copy()
        for keys in (["area", "co_item"], ["area", "co_prova"]):
            held["scale"] = held.groupby(keys).scale.transform("min")
    held["sign"] = np.where(held.groupby("scale").steep.transform("sum") < 0, -1, 1)
    signs = held.groupby(["area", "co_item"]).sign.first()
    return signs.loc[list(zip(counts.area, counts.co_item))].to_numpy()


def exam_item_calibration(spark: SparkSession, tables_dir: str, abilities: str | None = None) -> DataFrame:
    """Difficulty and discrimination of every question, on one scale for each exam area.

    A candidate of ability t answers rightly with probability 1 / (1 + exp(-discrimination * (t -
    difficulty))); abilities are standard normal. Questions that everyone or no one answered rightly
    have neither value. The expected ability of each sheet is written as Parquet to ``abilities``, by
    default a new folder below the shared one.
    """
    folder = run_dir(spark, "exam_calibration")
    marked_sheets(read_table(spark, tables_dir, EXAM), read_table(spark, tables_dir, QUESTIONS)).write.parquet(
        join(folder, "sheets"))
    marked = spark.read.parquet(join(folder, "sheets"))
    booklets = answer_counts(marked).toPandas()
    counts = booklets.groupby(["area", "co_item"], as_index=False)[["n", "n_correct"]].sum()
    varied = (counts.n_correct > 0) & (counts.n_correct < counts.n)
    fitted = counts[varied].reset_index(drop=True)
    printed = marked.groupBy("co_prova").agg(F.first("questions").alias("questions")).collect()
    printed = {row.co_prova: row.questions for row in printed}
    model = fit_questions(marked, fitted, printed,
                          _first_values(marked, fitted, printed, join(folder, "first_sheets")))
    if len(fitted):
        model.values[0] *= _turned(fitted, booklets, model.values[0])
    marked.drop("questions").mapInArrow(
        model.expected_abilities, "area string, nu_inscricao long, co_prova long, ability double",
    ).write.parquet(abilities or join(folder, "abilities"))
    steep, base = model.values
    values = {(a, q): (float(-b / s), float(s)) for a, q, s, b in zip(fitted.area, fitted.co_item, steep, base)}
    rows = [(c.area, int(c.co_item), int(c.n), int(c.n_correct), *values.get((c.area, c.co_item), (None, None)))
            for c in counts.itertuples()]
    return spark.createDataFrame(rows, "area string, co_item long, n long, n_correct long, "
                                       "difficulty double, discrimination double")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their own names)

ITEM_DRIFT_SQL = """
WITH sheets AS (
""" + "\nUNION\n".join(f"""
  SELECT '{a}' AS area, nu_inscricao, co_prova_{a} AS co_prova, tx_respostas_{a} AS answers
  FROM exam_candidates""" for a in AREAS) + """
), marked AS (
  SELECT co_item, co_prova, CAST(answers[co_posicao] = tx_gabarito AS INT) AS correct
  FROM sheets JOIN (SELECT DISTINCT * FROM exam_items) USING (co_prova)
  WHERE nu_inscricao IS NOT NULL AND answers IS NOT NULL AND length(answers) >= co_posicao
), held AS (
  SELECT co_item, co_prova, count(*) AS n, sum(correct) AS c FROM marked GROUP BY ALL
), compared AS (
  SELECT *, sum(n) OVER q - n AS n_elsewhere, sum(c) OVER q - c AS c_elsewhere,
         sum(c) OVER q / sum(n) OVER q AS p
  FROM held WINDOW q AS (PARTITION BY co_item)
)
SELECT co_item, co_prova, n, c / n AS share, CAST(n_elsewhere AS BIGINT) AS n_elsewhere,
       c_elsewhere / n_elsewhere AS share_elsewhere,
       (share - share_elsewhere) / sqrt(p * (1 - p) * (1 / n + 1 / n_elsewhere)) AS z
FROM compared WHERE n_elsewhere > 0 AND p > 0 AND p < 1 AND z <= -4
"""
