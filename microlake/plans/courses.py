"""Compare courses by what their students score beyond what their background lets expect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.expressions import parse_decimal
from microlake.operators.features import recode_values
from microlake.plans.student import KEY, RECODES, SURVEY, feature_filter
from microlake.sources.tables import read_table
from microlake.workspace import join, run_dir

BACKGROUND = ["tp_sexo", "estcivil", "cor"]
# Ages count in tens of years from the mean, so that their squares stay near 1.
AGE_UNIT = 10.0


def fit_sums(rows: DataFrame, terms: str = "terms", n: str = "n", total: str = "score_sum") -> dict[str, float]:
    """Least-squares coefficients of a regression, from sums that Spark makes over ``rows``.

    A row stands for ``n`` observations with the sum ``total`` and the same ``terms``, a map from the name
    of a term to its value; terms left out are 0. The driver gets one number for each two terms that occur
    together, however many rows there are.
    """
    term = F.explode(terms).alias("a", "x")
    own = rows.select(n, total, terms, term)
    pairs = own.select("a", "x", n, F.explode(terms).alias("b", "y")).groupBy("a", "b").agg(
        F.sum(F.col(n) * F.col("x") * F.col("y")).alias("together")).collect()
    sums = own.groupBy("a").agg(F.sum(F.col(total) * F.col("x")).alias("together")).collect()
    names = {row.a: i for i, row in enumerate(sums)}
    left, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for row in pairs:
        left[names[row.a], names[row.b]] = row.together
    for row in sums:
        right[names[row.a]] = row.together
    fitted = np.linalg.lstsq(left, right, rcond=1e-12)[0] if names else []
    return {name: float(fitted[i]) for name, i in names.items()}


def student_course_value_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's mean general score against the mean expected from age, sex, marital status
    and colour of its students.

    Students of one age and background have one expected score, so Spark sums them up by course and
    profile first. The expected score comes from one regression over all students on centred age, its
    square and one indicator for each background value; NULL is a value like any other.
    """
    rows = read_table(spark, tables_dir, SURVEY).select(
        *KEY, "co_curso", "tp_sexo", "nu_idade", "nt_ger", "qe_i01", "qe_i02").distinct()
    kept = recode_values(feature_filter(rows), RECODES)
    sums = kept.groupBy("co_curso", "nu_idade", *BACKGROUND).agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse_decimal("nt_ger")).alias("score_sum"))
    folder = join(run_dir(spark, "course_value_added"), "profiles")
    sums.write.parquet(folder)
    sums = spark.read.parquet(folder)

    mean_age = sums.agg(F.sum(F.col("nu_idade") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    age = (F.col("nu_idade") - mean_age) / AGE_UNIT

    def has(name: str) -> Column:
        return F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("")))

    one = F.lit(1.0)
    sums = sums.withColumn("terms", F.create_map(
        F.lit("constant"), one, F.lit("age"), age, F.lit("age squared"), age * age,
        *[part for name in BACKGROUND for part in (has(name), one)]))
    fitted = spark.createDataFrame([(fit_sums(sums),)], "fitted map<string, double>")
    expected = F.aggregate(F.map_entries("terms"), F.lit(0.0),
                           lambda upto, term: upto + term["value"] * F.col("fitted")[term["key"]])
    by_course = sums.crossJoin(F.broadcast(fitted)).withColumn("expected", expected).groupBy("co_curso").agg(
        F.sum("n").alias("n"), (F.sum("score_sum") / F.sum("n")).alias("mean_score"),
        (F.sum(F.col("expected") * F.col("n")) / F.sum("n")).alias("mean_expected"))
    return by_course.withColumn("value_added", F.col("mean_score") - F.col("mean_expected"))
