"""Chances of survival against Newton's method over single passengers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from microlake.plans.survival import passenger_survival_odds, survival_odds
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_newtons_method(spark, scale):
    rows = pd.read_parquet(f"{tables(scale)}/passengers.parquet").sort_values("passenger_id")
    female = rows["sex"].str.strip().str.lower().eq("female").to_numpy(float)
    traits = np.column_stack([np.ones(len(rows)), rows["pclass"], female,
                              rows["age"].fillna(rows["age"].mean()) / 10, rows["sibsp"] + rows["parch"]])
    survived, fitted = (rows["survived"] == 1).to_numpy(float), np.zeros(5)
    penalty = 0.002 * np.diag([0, 1, 1, 1, 1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-traits @ fitted))
        slope = traits.T @ (survived - chance) / len(rows) - penalty @ fitted
        bend = (traits.T * (chance * (1 - chance))) @ traits / len(rows) + penalty
        fitted += np.linalg.solve(bend, slope)

    found = passenger_survival_odds(spark, tables(scale)).toPandas().sort_values("passenger_id")
    assert found["passenger_id"].tolist() == rows["passenger_id"].tolist()
    assert np.allclose(found["chance"], chance, atol=1e-5)
    assert abs(found["chance"].sum() - survived.sum()) < 1e-5 * len(rows)


def test_all_none_or_nobody(spark):
    rows = spark.read.parquet(f"{tables('sf0.001')}/passengers.parquet")
    for survived in (0, 1):
        found = survival_odds(rows.withColumn("survived", F.lit(survived))).select("chance").distinct()
        assert [r.chance for r in found.collect()] == [survived]
    assert survival_odds(rows.limit(0)).count() == 0
