"""Readers and writers on small hand-built inputs. All rows and files here are made up for
the tests."""

import json
import os
import zipfile

import pytest

from microlake.plans import student as S
from microlake.sources import zones as Z

ROWS_DDL = "id bigint, name string, uf string, score double"
ROWS = [
    (1, "São Paulo", " SP", 45.5),
    (2, "Belo Horizonte", "mg", None),
    (3, None, "MG", 0.0),
    (4, 'Quote "q", comma', "RJ", 1e-7),
]


def test_partitioned_overwrite_drops_absent_years(spark, scratch):
    zone = os.path.join(scratch, "staged")
    df = spark.createDataFrame([(1, 2018), (2, 2019), (3, 2019), (4, -3), (5, None)], "id int, year int")
    Z.write_zone(df, zone, partition_by=["year"])
    folders = sorted(f for f in os.listdir(zone) if f.startswith("year="))
    assert folders == ["year=-3", "year=2018", "year=2019", "year=__HIVE_DEFAULT_PARTITION__"]
    Z.write_zone(df.where("year = 2019"), zone, partition_by=["year"])
    back = Z.read_zone(spark, zone, schema=df.schema)
    assert back.columns == ["id", "year"]
    assert sorted(map(tuple, back.collect())) == [(2, 2019), (3, 2019)]


def test_partition_read_prunes_and_tolerates_missing_years(spark, scratch):
    zone = os.path.join(scratch, "raw")
    df = spark.createDataFrame([(1, 2018), (2, 2019), (4, -3), (5, None)], "id int, year int")
    Z.write_zone(df, zone, partition_by=["year"])
    picked = Z.read_zone(spark, zone, schema=df.schema, partitions={"year": [2018, 2019, 2020]})
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [year" in plan and "IN (2018,2019,2020)" in plan
    assert sorted(map(tuple, picked.collect())) == [(1, 2018), (2, 2019)]
    assert dict(picked.dtypes)["year"] == "int"


def test_zone_overwrite_twice_equals_once(spark, scratch):
    zone = os.path.join(scratch, "curated")
    df = spark.createDataFrame(ROWS, ROWS_DDL)
    Z.write_zone(df, zone)
    Z.write_zone(df, zone)
    assert Z.read_zone(spark, zone).count() == len(ROWS)


def _write_archive(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_archive_members_read_in_parallel_by_header(spark, scratch):
    folder = os.path.join(scratch, "zips")
    os.makedirs(os.path.join(folder, "nested"))
    _write_archive(os.path.join(folder, "a.zip"), {
        "lote_a/2018.txt": "nu_ano;nu_idade;qe_i01\n2018;21;A\n2018;;\n",
        "lote_a/readme.md": "not data\n",
    })
    _write_archive(os.path.join(folder, "nested", "b.zip"), {
        "lote_b/2019.txt": "qe_i01;nu_ano;nu_idade\r\n ;2019;30\r\nB;2019;31\r\n",
    })
    df = S.read_student_archives(spark, folder, "*.txt", columns=["nu_ano", "nu_idade", "qe_i01"])
    got = sorted(map(tuple, df.collect()))
    assert got == [
        ("lote_a/2018.txt", 2, 2018, 21, "A"),
        ("lote_a/2018.txt", 3, 2018, None, None),
        ("lote_b/2019.txt", 2, 2019, 30, " "),
        ("lote_b/2019.txt", 3, 2019, 31, "B"),
    ]
