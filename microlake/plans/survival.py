"""Chance of survival from a passenger's class, sex, age and relatives aboard."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.expressions import nan_to_null
from microlake.plans.passenger import PASSENGERS
from microlake.sources.tables import read_table

# Weight of the squared coefficients against the mean log-likelihood; the constant is free.
PENALTY = 0.001
TRAITS = ["class", "female", "decades", "relatives"]


def survival_odds(passengers: DataFrame) -> DataFrame:
    """Add ``chance``, fitted to all passengers by logistic regression.

    An unknown age counts as the mean age; a sex other than 'female', ignoring case and surrounding
    spaces, as male. Passengers of equal traits are summed up before the fit, whose rounds then read one
    row for each combination. If all or none survived, every chance is 1 or 0.
    """
    age = nan_to_null(F.col("age"))
    mean_age = passengers.agg(F.avg(age)).first()[0] or 0.0
    traits = {
        "class": F.col("pclass").cast("double"),
        "female": F.coalesce(F.lower(F.trim("sex")) == "female", F.lit(False)).cast("double"),
        "decades": F.coalesce(age, F.lit(mean_age)) / 10,
        "relatives": (F.col("sibsp") + F.col("parch")).cast("double"),
    }
    survived = F.coalesce(F.col("survived") == 1, F.lit(False)).cast("double")
    profiles = passengers.select(survived.alias("label"), *[c.alias(n) for n, c in traits.items()]) \
        .dropna().groupBy("label", *TRAITS).agg(F.count(F.lit(1)).cast("double").alias("n"))
    if profiles.isEmpty():
        return passengers.withColumn("chance", F.lit(None).cast("double"))
    # Spark's penalty is half of regParam times the squares.
    model = LogisticRegression(family="binomial", weightCol="n", regParam=2 * PENALTY,
                               standardization=False, tol=1e-12, maxIter=500).fit(
        VectorAssembler(inputCols=TRAITS, outputCol="features").transform(profiles))
    log_odds = F.lit(float(model.intercept))
    for name, coefficient in zip(TRAITS, model.coefficients):
        log_odds = log_odds + F.lit(float(coefficient)) * traits[name]
    return passengers.withColumn("chance", 1 / (1 + F.exp(-log_odds)))


def passenger_survival_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passenger's fitted chance of survival beside what happened."""
    return survival_odds(read_table(spark, tables_dir, PASSENGERS)).select(
        "passenger_id", "survived", "chance")
