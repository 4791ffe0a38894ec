"""The exam lake end to end on small Latin-1 files made up for the test."""

import os

from pyspark.sql import functions as F

from microlake.functions.codebooks import EXAM_DROP_LIST
from microlake.plans import exam as E
from microlake.plans.common import warehouse_connection
from microlake.sources.zones import read_zone

HEADER = ("nu_inscricao;nu_ano;sg_uf_residencia;no_municipio_residencia;tp_cor_raca;"
          "tp_estado_civil;tp_nacionalidade;tp_st_conclusao;tp_ano_concluiu;"
          "tp_dependencia_adm_esc;tp_localizacao_esc;in_tempo_adicional;q004")
LINES_A = [
    "190000000001;2019;MG;São João;1;1;1;1;1;2;1;0;A",
    "190000000001;2019;MG;São João;1;1;1;1;1;2;1;0;A",
    "180000000002;2018; SP;Santos;0;4;3;4;13;;;1;B",
]
LINES_B = [
    "190000000003;2019;mg;Uberlândia;9;;4;2;0;4;2;0;C",
    "180000000004;-3;MG;Contagem;2;2;2;3;12;1;1;0;D",
    "190000000005;;RJ;Niterói;3;3;0;1;5;3;2;0;E",
    "190000000001;2019;MG;São João;5;1;1;1;1;2;1;0;A",
]
SCHEMA = ("nu_inscricao bigint, nu_ano int, sg_uf_residencia string, "
          "no_municipio_residencia string, tp_cor_raca int, tp_estado_civil int, "
          "tp_nacionalidade int, tp_st_conclusao int, tp_ano_concluiu int, "
          "tp_dependencia_adm_esc int, tp_localizacao_esc int, in_tempo_adicional bigint, "
          "q004 string")
CATALOG = ["coluna,tipo", "nu_inscricao,Long", "nu_ano,Long", "sg_uf_residencia,String",
           "in_tempo_adicional,Long", "no_municipio_residencia,String", "tp_cor_raca,Long",
           "tp_localizacao_esc,Long", "q004,String", "nu_ano,Long", "missing_column,Long"]


def _write(folder, name, lines, encoding="latin-1"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")


def _rows(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=str)


def test_conformed_lake(spark, scratch):
    raw = os.path.join(scratch, "landing")
    _write(raw, "MICRODADOS_A.csv", [HEADER] + LINES_A + LINES_B)
    catalog = os.path.join(scratch, "raw")
    _write(catalog, "tipos.csv", CATALOG)
    run = E.exam_lake(spark, os.path.join(raw, "*.csv"), os.path.join(scratch, "lake"),
                      warehouse_connection(spark), table="lake_conformed_test", schema=SCHEMA,
                      catalog_file=os.path.join(catalog, "tipos.csv"), drop_columns=EXAM_DROP_LIST)
    assert run.curated.columns == [
        "nu_inscricao", "nu_ano", "sg_uf_residencia", "no_municipio_residencia", "tp_cor_raca",
        "tp_localizacao_esc"] + E.LABEL_COLUMNS
    as_delivered = sum(line.split(";")[HEADER.split(";").index("sg_uf_residencia")] == "MG"
                       for line in LINES_A + LINES_B)
    assert run.state_rows == as_delivered
    got = {(r["nu_inscricao"], r["tp_cor_raca"]): r for r in run.curated.collect()}
    assert len(got) == 4
    assert got[(190000000003, 9)]["sg_uf_residencia"] == "MG"
    assert got[(190000000003, 9)]["no_municipio_residencia"] == "UBERLÂNDIA"
    assert got[(180000000002, 0)]["nm_localizacao_esc"] == "N/A"
    assert run.curated.where(F.col("nu_ano") == -3).count() == 0


def test_fixed_partitions_give_the_same_lake(spark, scratch):
    raw = os.path.join(scratch, "landing")
    _write(raw, "MICRODADOS_A.csv", [HEADER] + LINES_A + LINES_B)
    connection = warehouse_connection(spark)
    default = E.exam_lake(spark, os.path.join(raw, "*.csv"), os.path.join(scratch, "a"),
                          connection, table="lake_default", schema=SCHEMA)
    fixed = E.exam_lake(spark, os.path.join(raw, "*.csv"), os.path.join(scratch, "b"),
                        connection, table="lake_fixed", schema=SCHEMA, partitions=7)
    assert default.state_rows == fixed.state_rows == 4
    assert _rows(default.curated) == _rows(fixed.curated)


def test_lake_without_warehouse(spark, scratch):
    raw = os.path.join(scratch, "landing")
    _write(raw, "MICRODADOS_A.csv", [HEADER] + LINES_A)
    run = E.exam_lake(spark, os.path.join(raw, "*.csv"), os.path.join(scratch, "lake"), None,
                      schema=SCHEMA)
    assert run.state_rows == 2 and run.curated.count() == 2


def test_lake_without_state_report(spark, scratch):
    raw = os.path.join(scratch, "landing")
    _write(raw, "MICRODADOS_A.csv", [HEADER] + LINES_A)
    run = E.exam_lake(spark, os.path.join(raw, "*.csv"), os.path.join(scratch, "lake"), None,
                      schema=SCHEMA, report_state=None)
    assert run.state_rows is None and run.curated.count() == 2
