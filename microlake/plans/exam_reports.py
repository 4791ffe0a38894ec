"""Reports on how candidates did in the exam: attendance, ranking and item analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.functions.expressions import nan_to_null
from microlake.plans.exam import (
    CURATED_EXAM_SQL, EXAM, SCORE_MEANS, STATE, YEAR, curated_from_table, staged,
)
from microlake.sources.tables import read_table

TEST_DAYS = {1: ("ch", "lc"), 2: ("cn", "mt")}
AREAS = ("cn", "ch", "lc", "mt")
ANNULLED, BLANK, DOUBLE = "X", ".", "*"


def exam_attendance_by_day(spark: SparkSession, tables_dir: str,
                           curated_zone: str | None = None) -> DataFrame:
    """Curated candidates present, absent or eliminated per year, state and test day.

    Without a booklet in either area of the day a candidate was absent; with one, a score of 0
    in an area means eliminated. Both days are counted in one pass.
    """
    curated = curated_from_table(spark, tables_dir, curated_zone)
    absent, eliminated = {}, {}
    for day, (first, second) in TEST_DAYS.items():
        absent[day] = F.col(f"co_prova_{first}").isNull() & F.col(f"co_prova_{second}").isNull()
        zero = (F.col(f"nu_nota_{first}") == 0) | (F.col(f"nu_nota_{second}") == 0)
        eliminated[day] = ~absent[day] & F.coalesce(zero, F.lit(False))
    counted = curated.groupBy(YEAR, STATE).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(absent[day]).alias(f"absent_{day}") for day in TEST_DAYS],
        *[F.count_if(eliminated[day]).alias(f"eliminated_{day}") for day in TEST_DAYS])
    days = F.explode(F.array(*[
        F.struct(F.lit(day).alias("test_day"), F.col(f"absent_{day}").alias("n_absent"),
                 F.col(f"eliminated_{day}").alias("n_eliminated")) for day in TEST_DAYS]))
    return counted.select(YEAR, STATE, "n", days.alias("day")).select(
        YEAR, STATE, "day.test_day", "n",
        (F.col("n") - F.col("day.n_absent") - F.col("day.n_eliminated")).alias("n_present"),
        "day.n_absent", "day.n_eliminated")


def exam_candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate's position by total score within the exam year; equal totals share one.

    Totals have one decimal, so a year has few different ones however many candidates it has.
    Positions are worked out on the count of candidates per total and joined back; no task has to
    sort a whole year.
    """
    total = F.round(sum((nan_to_null(score) for score in SCORE_MEANS), F.lit(0.0)), 1)
    best = staged(read_table(spark, tables_dir, EXAM)).groupBy(YEAR, "nu_inscricao").agg(
        F.max(total).alias("total")).filter("total is not null")
    held = best.groupBy(YEAR, "total").agg(F.count(F.lit(1)).alias("held"))
    above = Window.partitionBy(YEAR).orderBy(F.desc("total")).rowsBetween(
        Window.unboundedPreceding, -1)
    positions = held.select(
        YEAR, "total", (F.coalesce(F.sum("held").over(above), F.lit(0)) + 1).alias("position"))
    return best.join(positions, [YEAR, "total"]).select(YEAR, "nu_inscricao", "total", "position")


def exam_item_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question of each booklet: answers, right, blank and double ones, and discrimination.

    Discrimination is the correlation between a right answer and the area's score. Repeated
    deliveries of a candidate's answers count once. Answers are combined before the shuffle.
    """
    def sheet(area: str) -> Column:
        return F.struct(
            F.lit(area).alias("area"), F.col(f"co_prova_{area}").cast("int").alias("co_prova"),
            F.col(f"tx_respostas_{area}").alias("answers"),
            F.col(f"tx_gabarito_{area}").alias("key"), F.col(f"nu_nota_{area}").alias("score"))

    sheets = read_table(spark, tables_dir, EXAM).select(
        "nu_inscricao", F.explode(F.array(*map(sheet, AREAS))).alias("sheet"))
    sheets = sheets.select("nu_inscricao", "sheet.*").dropna(
        subset=["co_prova", "answers", "key"]).distinct()
    length = F.least(F.length("answers"), F.length("key"))
    items = sheets.filter(length > 0).withColumn(
        "position", F.explode(F.sequence(F.lit(1), length)))
    items = items.select(
        "area", "co_prova", "position", nan_to_null("score").alias("score"),
        F.substr("key", "position", F.lit(1)).alias("key_letter"),
        F.substr("answers", "position", F.lit(1)).alias("answer"))
    right = (F.col("answer") == F.col("key_letter")) & (F.col("key_letter") != ANNULLED)
    scored = F.when(F.col("score").isNotNull(), right.cast("double"))
    spread = F.stddev_pop(scored) * F.stddev_pop("score")
    varies = (F.min(scored) < F.max(scored)) & (F.min("score") < F.max("score"))
    return items.groupBy("area", "co_prova", "position", "key_letter").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(right).alias("n_correct"),
        F.count_if(F.col("answer") == BLANK).alias("n_blank"),
        F.count_if(F.col("answer") == DOUBLE).alias("n_double"),
        F.when(varies, F.try_divide(F.covar_pop(scored, "score"), spread)).alias("discrimination"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their own names)

ATTENDANCE_BY_DAY_SQL = "\nUNION ALL\n".join(f"""
SELECT nu_ano, sg_uf_residencia, {day} AS test_day, count(*) AS n,
       count(*) FILTER (kind = 'present') AS n_present,
       count(*) FILTER (kind = 'absent') AS n_absent,
       count(*) FILTER (kind = 'eliminated') AS n_eliminated
FROM (SELECT *, CASE WHEN co_prova_{a} IS NULL AND co_prova_{b} IS NULL THEN 'absent'
                     WHEN nu_nota_{a} = 0 OR nu_nota_{b} = 0 THEN 'eliminated'
                     ELSE 'present' END AS kind FROM ({CURATED_EXAM_SQL}))
GROUP BY ALL""" for day, (a, b) in TEST_DAYS.items())

CANDIDATE_RANKING_SQL = """
WITH best AS (
  SELECT nu_ano, nu_inscricao, max(total) AS total
  FROM (SELECT *, round(nu_nota_cn + nu_nota_ch + nu_nota_lc + nu_nota_mt + nu_nota_redacao, 1)
               AS total FROM exam_candidates WHERE nu_ano <> -3)
  WHERE total IS NOT NULL AND NOT isnan(total) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY nu_ano ORDER BY total DESC) AS position FROM best
"""

ITEM_ANALYSIS_SQL = """
WITH sheets AS (
""" + "\nUNION\n".join(f"""
  SELECT '{a}' AS area, nu_inscricao, co_prova_{a} AS co_prova, tx_respostas_{a} AS answers,
         tx_gabarito_{a} AS key, nu_nota_{a} AS score FROM exam_candidates""" for a in AREAS) + """
), items AS (
  SELECT area, co_prova, position, key[position] AS key_letter, answers[position] AS answer,
         CASE WHEN NOT isnan(score) THEN score END AS score,
         CAST(answers[position] = key[position] AND key[position] <> 'X' AS INT) AS correct
  FROM (SELECT *, unnest(range(1, least(length(answers), length(key)) + 1)) AS position
        FROM sheets WHERE co_prova IS NOT NULL AND answers IS NOT NULL AND key IS NOT NULL)
)
SELECT area, co_prova, position, key_letter, count(*) AS n, sum(correct) AS n_correct,
       count(*) FILTER (answer = '.') AS n_blank, count(*) FILTER (answer = '*') AS n_double,
       CASE WHEN min(correct) FILTER (score IS NOT NULL) < max(correct) FILTER (score IS NOT NULL)
             AND min(score) < max(score) THEN corr(correct, score) END AS discrimination
FROM items GROUP BY ALL
"""
