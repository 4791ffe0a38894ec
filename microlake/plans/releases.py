"""Student answers for research, published so that nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microlake.operators.features import parse_decimals
from microlake.operators.release import publishable_rows
from microlake.plans.student import KEY, SURVEY, feature_filter
from microlake.sources.tables import read_table
from microlake.workspace import run_dir

ANSWERS = ["qe_i04", "qe_i05", "qe_i08"]


def student_publishable_rows(spark: SparkSession, tables_dir: str, least: int = 10,
                             task_rows: int = 200_000) -> DataFrame:
    """Answers of the students that the feature filter keeps, with age and both partial scores as ranges.
    At least ``least`` students share each profile of subject area, sex and ranges. A source line counts
    once; students without readable partial scores are left out."""
    columns = ["co_grupo", "tp_sexo", "nu_idade", "nt_ger", "nt_fg", "nt_ce", *ANSWERS]
    rows = read_table(spark, tables_dir, SURVEY).select(*KEY, *columns).dropDuplicates(KEY)
    scored = parse_decimals(feature_filter(rows), ["nt_fg", "nt_ce"]).drop(*KEY, "nt_ger")
    released = publishable_rows(scored, ["co_grupo", "tp_sexo"], ["nu_idade", "nt_fg", "nt_ce"],
                                run_dir(spark, "student_publishable_rows"), least, task_rows)
    names = {"nu_idade": "idade", "nt_fg": "fg", "nt_ce": "ce"}
    renamed = released.withColumnsRenamed(
        {f"{old}_{end}": f"{new}_{end}" for old, new in names.items() for end in ("from", "to")})
    return renamed.select("co_grupo", "tp_sexo", "idade_from", "idade_to", "fg_from", "fg_to", "ce_from",
                          "ce_to", *ANSWERS)
