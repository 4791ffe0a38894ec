"""File-based jobs on small made-up archives and manifests (invented rows, not real people)."""

import json
import os
import zipfile

import pytest

from microlake.plans import passenger as PA
from microlake.plans import student as S

STUDENT_HEADER = "nu_ano;co_curso;co_grupo;tp_sexo;nu_idade;nt_ger;nt_fg;nt_ce;qe_i01;qe_i02;qe_i04;qe_i05;qe_i08"
STUDENT_LINES = [
    "2019;10;1;F;21;45,5;40,0;47,3;A;A;A;B;C",
    "2019;10;2;M;20;50,0;50,0;50,0;B;B;A;B;C",
    "2019;10;3;F;39;0,1;0,4;0,0;B;F;A;B;C",
    "2019;10;4;M;40;70,0;70,0;70,0;C;C;A;B;C",
]
MORE_LINES = [
    "2018;11;5;F;30;0,0;0,0;0,0;D;D;A;B;C",
    "2018;11;6;M;30;;;;E;E;A;B;C",
    "2018;11;7;F;24;88,8;90,0;88,4; ; ;A;B;C",
    "2018;11;8;M;28; 60,0;NA;60.0;;D;A;B;C",
]


MANIFEST = '''passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked
1,1,3,"Norzim, Mrs. Mol (""Molly"")",female,53.0,0,0,143,75.04,,S
2,0,3,"Fenbel, Master. Ropa",male,,0,1,PC 13,1.67,,S
3,1,1,"Vanor, Ms. Cas",Female,7.0,0,1,118,16.16,G43,
4,0,1,"Drika, Dr. Bel", female,NaN,4,0,176,23.33,G106,C
5,0,2,"Tares, Mr. Pab",male,23.5,0,0,PC 65,,,Q
'''


def test_manifest_reading_and_means(spark, scratch):
    path = os.path.join(scratch, "train.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(MANIFEST)
    manifest = PA.read_manifest(spark, path)
    rows = {r["passenger_id"]: r for r in manifest.collect()}
    assert rows[1]["name"] == 'Norzim, Mrs. Mol ("Molly")'
    assert rows[4]["sex"] == " female" and rows[4]["age"] is None
    assert rows[3]["embarked"] is None and rows[5]["fare"] is None
    run = PA.mean_age_with_export(spark, manifest, os.path.join(scratch, "json"))
    assert run.mean_age.first()["mean_age"] == pytest.approx((53.0 + 7.0 + 23.5) / 3)
    exported = [json.loads(line) for f in os.listdir(run.export_path) if f.endswith(".json")
                for line in open(os.path.join(run.export_path, f))]
    assert len(exported) == 5 and all(len(o) == 12 for o in exported)
    by_sex = {r["sex"]: (r["n"], r["mean_age"]) for r in PA.sex_mean_age(manifest).collect()}
    assert by_sex == {"male": (2, pytest.approx(23.5)), "female": (1, pytest.approx(53.0))}
