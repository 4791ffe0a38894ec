"""Value added per course against a regression over single students."""

import numpy as np
import pandas as pd
import pytest

from microlake.plans.courses import student_course_value_added
from microlake.plans.student import student_attach_columns
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_regression_over_students(spark, scale):
    survey = pd.read_parquet(f"{tables(scale)}/student_survey.parquet").drop_duplicates(
        ["arquivo", "nu_linha"])
    rows = student_attach_columns(spark, tables(scale)).toPandas().merge(
        survey[["arquivo", "nu_linha", "co_curso", "tp_sexo", "nt_ger"]], on=["arquivo", "nu_linha"])
    score = rows["nt_ger"].str.strip().str.replace(",", ".").astype(float)
    codes = [pd.get_dummies(rows[c].fillna("missing value")).to_numpy(float)
             for c in ("tp_sexo", "estcivil", "cor")]
    design = np.column_stack([np.ones(len(rows)), rows["idadecent"], rows["idade2"], *codes])
    rows["value_added"] = score - design @ np.linalg.lstsq(design, score, rcond=None)[0]
    want = rows.groupby("co_curso")["value_added"].agg(["size", "mean"])

    got = student_course_value_added(spark, tables(scale)).toPandas().set_index("co_curso")
    assert got["n"].sort_index().tolist() == want["size"].sort_index().tolist()
    assert np.allclose(got["value_added"].sort_index(), want["mean"].sort_index(), atol=1e-6)
    assert abs((got["n"] * got["value_added"]).sum()) < 1e-4
