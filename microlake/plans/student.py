"""Student survey jobs.

The feature job keeps students aged strictly between 20 and 40 with a positive general
score, centres age on the mean of the kept rows, squares the centred age and turns the
marital-status and colour answers into labels. Scores arrive as text with a decimal comma
and are parsed once. Each ``student_*`` function takes a session and the tables folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from microlake.functions.codebooks import (
    COLOUR_RECODE,
    MARITAL_STATUS_RECODE,
    STUDENT_ANALYSIS_COLUMNS,
    STUDENT_SCORE_COLUMNS,
)
from microlake.functions.expressions import parse_decimal
from microlake.operators import profiles as P
from microlake.operators import relational as R
from microlake.operators.features import center, parse_decimals, power, recode_values
from microlake.plans.common import warehouse_connection
from microlake.sources.archives import read_archive_columns
from microlake.sources.delimited import read_decimal_comma, read_delimited, write_delimited
from microlake.sources.sinks import preview_json, write_json
from microlake.sources.tables import read_table
from microlake.sources.warehouse import even_ranges, read_ranges, write_table
from microlake.sources.zones import read_zone, write_zone
from microlake.workspace import join, run_dir

SURVEY = "student_survey"
KEY = ["arquivo", "nu_linha"]
RECODES = [("qe_i01", "estcivil", MARITAL_STATUS_RECODE), ("qe_i02", "cor", COLOUR_RECODE)]
NARROW_COLUMNS = ["co_grupo", "tp_sexo", "cor", "estcivil", "idadecent", "idade2"]
WIDE_COLUMNS = STUDENT_ANALYSIS_COLUMNS + ["idadecent", "idade2", "estcivil", "cor"]
SURVEY_COLUMNS = [
    "arquivo", "nu_linha", "nu_ano", "co_curso", "co_grupo", "tp_sexo", "nu_idade",
    "nt_ger", "nt_fg", "nt_ce", "qe_i01", "qe_i02", "qe_i04", "qe_i05", "qe_i08",
]
SURVEY_TYPES = {"nu_linha": "bigint", "nu_ano": "int", "co_curso": "bigint", "co_grupo": "int",
                "nu_idade": "int"}
LOADED_ROWS = ("arquivo string, nu_linha bigint, co_grupo int, tp_sexo string, nu_idade int, "
               "qe_i01 string, qe_i02 string, archive_id string")
NARROW_SCHEMA = StructType([
    StructField("co_grupo", IntegerType()), StructField("tp_sexo", StringType()),
    StructField("cor", StringType()), StructField("estcivil", StringType()),
    StructField("idadecent", DoubleType()), StructField("idade2", DoubleType()),
])


# ---------------------------------------------------------------------------------------------
# Building blocks


def feature_filter(rows: DataFrame, score: str = "nt_ger") -> DataFrame:
    """Rows with 20 < nu_idade < 40 and a positive score; NULL or unreadable values fail. The
    score may be decimal-comma text or a number; the rows keep their own columns."""
    value = parse_decimal(score) if dict(rows.dtypes)[score] == "string" else F.col(score)
    tagged = rows.withColumn("__score", value)
    return R.where_between(tagged, {"nu_idade": (20, 40), "__score": (0, None)}).drop("__score")


def derive_features(kept: DataFrame) -> DataFrame:
    """Centred age (mean over ``kept``), its square and the two recoded answers."""
    centred = center(kept, "nu_idade", "idadecent")
    squared = power(centred, "idadecent", 2, "idade2")
    return recode_values(squared, RECODES)


def wide_features(rows: DataFrame) -> DataFrame:
    """The eleven analysis columns (scores as numbers), then idadecent, idade2, estcivil and
    cor, with an empty cor turned into NULL."""
    parsed = parse_decimals(rows.select(*STUDENT_ANALYSIS_COLUMNS), STUDENT_SCORE_COLUMNS)
    features = derive_features(feature_filter(parsed))
    return features.withColumn("cor", F.nullif(F.col("cor"), F.lit(""))).select(*WIDE_COLUMNS)


def narrow_features(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """co_grupo, tp_sexo, cor, estcivil, idadecent and idade2 of the kept rows (an empty cor
    stays ''), plus any ``keep`` columns in front."""
    features = derive_features(feature_filter(rows))
    return features.select(*keep, *NARROW_COLUMNS)


def read_student_text(spark: SparkSession, files: str | Sequence[str]) -> DataFrame:
    """The eleven analysis columns of ';'-separated student files, bound by header name, with
    scores read from decimal-comma text."""
    return read_decimal_comma(spark, files, STUDENT_ANALYSIS_COLUMNS, STUDENT_SCORE_COLUMNS,
                              types={"co_grupo": "int", "nu_idade": "int"})


def read_student_archives(spark: SparkSession, archives: str | Sequence[str],
                          member_glob: str = "*", columns: Sequence[str] = SURVEY_COLUMNS[2:],
                          skip: DataFrame | None = None) -> DataFrame:
    """Student rows from text members inside ZIP archives: arquivo is the member path,
    nu_linha the line number (the header is line 1), other columns as written with numeric
    codes typed. Rows are spread over the cluster after each member is read. With ``skip``, a
    table of ``archive_id``, those archives are left out and each row names its own."""
    bound = read_archive_columns(spark, archives, columns, member_glob, sep=";",
                                 keep=["archive", "member", "line_number"], skip=skip)
    typed = bound.select(
        F.col("member").alias("arquivo"),
        F.col("line_number").alias("nu_linha"),
        *[F.col(c).try_cast(SURVEY_TYPES[c]).alias(c) if c in SURVEY_TYPES else F.col(c)
          for c in columns],
        *([] if skip is None else [F.md5("archive").alias("archive_id")]),
    )
    return R.rebalance(typed)


@dataclass
class FeatureRun:
    """Outcome of one feature run: the feature table, its JSON preview and output folders."""

    features: DataFrame
    preview: DataFrame
    text_path: str
    staged_path: str


def publish_features(
    spark: SparkSession,
    features: DataFrame,
    root: str,
    connection: Mapping[str, str] | None,
    table: str,
    columns: Sequence[str],
    preview_order: Sequence[str] = (),
    max_connections: int | None = 16,
) -> FeatureRun:
    """Stage the features once in ``root`` (their mean needs two passes over the input, and
    three outputs read them), then write the JSON preview, the comma-separated text (replaced)
    and the warehouse append (a rerun appends again), which is left out if ``connection`` is None."""
    staged_path = join(root, "features")
    write_zone(features, staged_path)
    staged = read_zone(spark, staged_path)
    preview = None
    if preview_order:
        first = [F.col(c).asc_nulls_first() for c in preview_order]
        preview = staged.orderBy(*first).limit(5).select(*columns)
        write_json(preview, join(root, "preview"))
    result = staged.select(*columns)
    text_path = join(root, "text")
    write_delimited(result, text_path)
    if connection is not None:
        write_table(result, connection, table, mode="append", max_connections=max_connections)
    return FeatureRun(result, preview, text_path, staged_path)


def features_from_archives(
    spark: SparkSession,
    archives: str,
    root: str,
    connection: Mapping[str, str] | None,
    member_glob: str = "*",
    table: str = "student_features_wide",
) -> FeatureRun:
    """Wide feature job over zipped student microdata: the analysis columns of every
    matching member are staged once as Parquet (archives are read by Python workers, and the
    age mean needs a second pass), then derived, written as text and appended."""
    rows_path = join(root, "rows")
    write_zone(read_student_archives(spark, archives, member_glob, STUDENT_ANALYSIS_COLUMNS),
               rows_path)
    features = wide_features(read_zone(spark, rows_path))
    return publish_features(spark, features, root, connection, table, WIDE_COLUMNS)


def load_new_archives(spark: SparkSession, archives: str | Sequence[str], root: str,
                      connection: Mapping[str, str], table: str = "student_features_loaded",
                      member_glob: str = "*", max_connections: int | None = 16) -> DataFrame:
    """Add the students of archives that earlier runs with the same ``root`` did not load.

    The kept rows of each archive are one partition of a zone below ``root``, which appears whole
    or, after a stop, is written again; archives with a partition are not opened again. The mean
    age moves with every new archive, so the warehouse table is derived anew from all loaded rows
    and replaced. A source line found in several archives counts once. Returns the features that
    the table has.
    """
    zone, features_path = join(root, "loaded"), join(root, "features")
    schema = StructType.fromDDL(LOADED_ROWS)
    write_zone(spark.createDataFrame([], schema), zone, ["archive_id"], mode="append")
    loaded = read_zone(spark, zone, schema).select("archive_id").distinct()
    columns = ["co_grupo", "tp_sexo", "nu_idade", "nt_ger", "qe_i01", "qe_i02"]
    new = feature_filter(read_student_archives(spark, archives, member_glob, columns, loaded))
    write_zone(new.select(*schema.names), zone, ["archive_id"], keep_others=True)

    features = derive_features(read_zone(spark, zone, schema).dropDuplicates(KEY)).select(
        *KEY, "co_grupo", "tp_sexo", F.nullif("cor", F.lit("")).alias("cor"), "estcivil",
        "idadecent", "idade2")
    write_zone(features, features_path)
    published = read_zone(spark, features_path, features.schema)
    write_table(published, connection, table, mode="overwrite", max_connections=max_connections)
    return published


# ---------------------------------------------------------------------------------------------
# Jobs over the student table


def student_features_narrow(spark: SparkSession, tables_dir: str,
                            table: str = "student_features") -> DataFrame:
    """Six-column feature table, with a JSON preview, a text copy and a warehouse append."""
    features = narrow_features(read_table(spark, tables_dir, SURVEY), keep=KEY)
    run = publish_features(spark, features, run_dir(spark, "student_features_narrow"),
                           warehouse_connection(spark), table, NARROW_COLUMNS, KEY)
    return run.features


def student_open_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student rows kept by the age and score filter, columns unchanged."""
    return feature_filter(read_table(spark, tables_dir, SURVEY))


def student_age_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred age of every kept row."""
    kept = feature_filter(read_table(spark, tables_dir, SURVEY))
    return center(kept, "nu_idade", "idadecent").select("arquivo", "nu_linha", "nu_idade",
                                                        "idadecent")


def student_age_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square of the centred age of every kept row."""
    kept = feature_filter(read_table(spark, tables_dir, SURVEY))
    centred = center(kept, "nu_idade", "idadecent")
    return power(centred, "idadecent", 2, "idade2").select("arquivo", "nu_linha", "idadecent",
                                                           "idade2")


def student_recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marital-status and colour labels beside their answer codes, for every row."""
    rows = read_table(spark, tables_dir, SURVEY)
    return recode_values(rows, RECODES).select("arquivo", "nu_linha", "qe_i01", "qe_i02",
                                               "estcivil", "cor")


def student_select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven analysis columns, in order."""
    return R.keep(read_table(spark, tables_dir, SURVEY), STUDENT_ANALYSIS_COLUMNS)


def student_attach_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns derived separately and attached to the base rows by source line.

    Under the table's promise, rows sharing (arquivo, nu_linha) are copies, so one of them is kept.
    That shuffles the rows by key, copies merged first. The parts, the age mean and the join all read this
    one shuffle: the columns travel as a struct, so that every use asks for the same ones. Rows without a
    source line, which nothing can be attached to, are left out.
    """
    rows = read_table(spark, tables_dir, SURVEY)
    used = ["nu_idade", "nt_ger", "qe_i01", "qe_i02"]
    known = F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()
    base = feature_filter(rows.filter(known).groupBy(*KEY).agg(F.max(F.struct(*used)).alias("row")).select(
        *KEY, "row.*"))
    centred = power(center(base, "nu_idade", "idadecent"), "idadecent", 2, "idade2")
    age_part = centred.select(*KEY, "idadecent", "idade2")
    answer_part = recode_values(base, RECODES).select(*KEY, "estcivil", "cor")
    attached = R.attach_columns(base.select(*KEY, "nu_idade"), [age_part, answer_part], KEY)
    return attached.select(*KEY, "nu_idade", "idadecent", "idade2", "estcivil", "cor")


def student_features_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column feature table with age centred within each survey year, so that the
    two yearly cohorts are not pooled; the year leads the columns."""
    kept = feature_filter(read_table(spark, tables_dir, SURVEY))
    centred = center(kept, "nu_idade", "idadecent", by=["nu_ano"], few_groups=True)
    squared = power(centred, "idadecent", 2, "idade2")
    return recode_values(squared, RECODES).select("nu_ano", *NARROW_COLUMNS)


def student_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six-column feature table as comma-separated text and read it back."""
    features = narrow_features(read_table(spark, tables_dir, SURVEY))
    path = join(run_dir(spark, "student_csv_sink"), "text")
    write_delimited(features, path)
    # Quoted fields may hold line breaks, so records are read across lines (each written file
    # is then one read task, which is bounded by how the rows were written).
    return read_delimited(spark, path, schema=NARROW_SCHEMA, multiline=True)


def student_warehouse_append(spark: SparkSession, tables_dir: str,
                             table: str | None = None, read_partitions: int = 8) -> DataFrame:
    """Append the six-column feature table twice to a warehouse table and read it back.

    Rows go to exactly the ``table`` named, on top of what it holds; without a name, to a new one.
    """
    connection = warehouse_connection(spark)
    root = run_dir(spark, "student_warehouse_append")
    target = table or f"student_features_appended_{root.rsplit('-', 1)[-1]}"
    staged_path = join(root, "features")
    write_zone(narrow_features(read_table(spark, tables_dir, SURVEY)), staged_path)
    features = read_zone(spark, staged_path)
    write_table(features, connection, target, mode="append")
    write_table(features, connection, target, mode="append")
    # The ranges cover every row, those of earlier runs included.
    return read_ranges(spark, connection, target, even_ranges(features, "idadecent", read_partitions))


def student_preview_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows by (arquivo, nu_linha) as JSON objects of all fifteen columns."""
    return preview_json(read_table(spark, tables_dir, SURVEY), KEY, 5, keep=KEY)


def student_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of the readable general scores over all rows."""
    score = parse_decimal("nt_ger")
    return read_table(spark, tables_dir, SURVEY).agg(
        F.count(score).alias("n"), F.avg(score).alias("mean_nt_ger")
    )


def student_mean_score_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, readable scores and mean general score per subject-area group."""
    score = parse_decimal("nt_ger")
    return read_table(spark, tables_dir, SURVEY).groupBy("co_grupo").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(score).alias("n"),
        F.avg(score).alias("mean_nt_ger"),
    )


def student_mean_score_by_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean general score per colour label among the kept students."""
    kept = feature_filter(read_table(spark, tables_dir, SURVEY))
    labelled = recode_values(kept, RECODES[1:]).withColumn("__score", parse_decimal("nt_ger"))
    return labelled.groupBy("cor").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("__score").alias("mean_nt_ger"))


def student_filter_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why rows leave the feature filter, per subject-area group: rows, rows whose age is
    missing or outside 20 < age < 40, rows (with a valid age) whose score is missing or
    unreadable, or not positive, and rows kept. The last four add up to the rows."""
    rows = read_table(spark, tables_dir, SURVEY)
    age, score = F.col("nu_idade"), parse_decimal("nt_ger")
    age_ok = age.isNotNull() & (age > 20) & (age < 40)
    return rows.groupBy("co_grupo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.coalesce(age_ok, F.lit(False))).alias("n_age_out"),
        F.count_if(age_ok & score.isNull()).alias("n_score_missing"),
        F.count_if(age_ok & (score <= 0)).alias("n_score_not_positive"),
        F.count_if(age_ok & (score > 0)).alias("n_kept"),
    )


def student_score_quartiles_by_group(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the readable general score per subject-area group, with the
    exact count and mean. A few groups hold most rows, so the quartiles come from mergeable
    quantile sketches rather than from gathering each group's scores into one task."""
    score = parse_decimal("nt_ger")
    quartiles = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    return (
        read_table(spark, tables_dir, SURVEY)
        .where(score.isNotNull())
        .groupBy("co_grupo")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_nt_ger"),
             quartiles.alias("__q"))
        .select("co_grupo", "n", "mean_nt_ger",
                F.col("__q")[0].alias("q1_nt_ger"), F.col("__q")[1].alias("median_nt_ger"),
                F.col("__q")[2].alias("q3_nt_ger"))
    )


def student_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and unreadable values per column."""
    rows = read_table(spark, tables_dir, SURVEY)
    columns = [c for c in rows.columns if c not in KEY]
    return P.missing_profile(rows, columns, STUDENT_SCORE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

SCORE_SQL = (
    "CASE WHEN regexp_matches({c}, '^ *[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+) *$') "
    "THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END"
)

KEPT_STUDENTS_SQL = f"""
SELECT * FROM student_survey
WHERE nu_idade > 20 AND nu_idade < 40 AND {SCORE_SQL.format(c='nt_ger')} > 0
"""

RECODED_ANSWERS_SQL = """
CASE qe_i01 WHEN 'A' THEN 'Solteiro' WHEN 'B' THEN 'Casado' WHEN 'C' THEN 'Separado'
  WHEN 'D' THEN 'Viuvo' WHEN 'E' THEN 'Outro' ELSE qe_i01 END AS estcivil,
CASE qe_i02 WHEN 'A' THEN 'Branca' WHEN 'B' THEN 'Preta' WHEN 'C' THEN 'Amarela'
  WHEN 'D' THEN 'Parda' WHEN 'E' THEN 'Indigena' WHEN 'F' THEN '' WHEN ' ' THEN ''
  ELSE qe_i02 END AS cor
"""

CENTRED_STUDENTS_SQL = f"""
WITH kept AS ({KEPT_STUDENTS_SQL}), m AS (SELECT avg(nu_idade) AS m FROM kept)
SELECT kept.*, nu_idade - m AS idadecent, (nu_idade - m) * (nu_idade - m) AS idade2,
       {RECODED_ANSWERS_SQL}
FROM kept, m
"""

NARROW_FEATURES_SQL = f"""
SELECT co_grupo, tp_sexo, cor, estcivil, idadecent, idade2 FROM ({CENTRED_STUDENTS_SQL})
"""

NARROW_FEATURES_TEXT_SQL = f"""
SELECT co_grupo, tp_sexo, nullif(cor, '') AS cor, nullif(estcivil, '') AS estcivil,
       idadecent, idade2
FROM ({CENTRED_STUDENTS_SQL})
"""

NARROW_FEATURES_TWICE_SQL = f"{NARROW_FEATURES_SQL} UNION ALL {NARROW_FEATURES_SQL}"

AGE_CENTRE_SQL = f"SELECT arquivo, nu_linha, nu_idade, idadecent FROM ({CENTRED_STUDENTS_SQL})"

AGE_SQUARE_SQL = f"SELECT arquivo, nu_linha, idadecent, idade2 FROM ({CENTRED_STUDENTS_SQL})"

RECODE_SQL = f"""
SELECT arquivo, nu_linha, qe_i01, qe_i02, {RECODED_ANSWERS_SQL} FROM student_survey
"""

ANALYSIS_COLUMNS_SQL = """
SELECT co_grupo, tp_sexo, nu_idade, nt_ger, nt_fg, nt_ce, qe_i01, qe_i02, qe_i04, qe_i05, qe_i08
FROM student_survey
"""

ATTACHED_FEATURES_SQL = f"""
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM student_survey)
  WHERE nu_idade > 20 AND nu_idade < 40 AND {SCORE_SQL.format(c='nt_ger')} > 0
), m AS (SELECT avg(nu_idade) AS m FROM kept)
SELECT arquivo, nu_linha, nu_idade, nu_idade - m AS idadecent,
       (nu_idade - m) * (nu_idade - m) AS idade2, {RECODED_ANSWERS_SQL}
FROM kept, m
"""

MEAN_SCORE_SQL = f"""
SELECT count({SCORE_SQL.format(c='nt_ger')}) AS n, avg({SCORE_SQL.format(c='nt_ger')}) AS mean_nt_ger
FROM student_survey
"""

MEAN_SCORE_BY_GROUP_SQL = f"""
SELECT co_grupo, count(*) AS n_rows, count({SCORE_SQL.format(c='nt_ger')}) AS n,
       avg({SCORE_SQL.format(c='nt_ger')}) AS mean_nt_ger
FROM student_survey GROUP BY co_grupo
"""

MEAN_SCORE_BY_COLOUR_SQL = f"""
SELECT cor, count(*) AS n, avg({SCORE_SQL.format(c='nt_ger')}) AS mean_nt_ger
FROM (SELECT *, {RECODED_ANSWERS_SQL} FROM ({KEPT_STUDENTS_SQL}))
GROUP BY cor
"""

KEPT_STUDENT_ROWS_SQL = KEPT_STUDENTS_SQL


def _profile_sql(column: str, text: bool, parsed: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({column}) = '')" if text else "0"
    unparsable = (
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}) <> '' "
        f"AND {SCORE_SQL.format(c=column)} IS NULL)" if parsed else "0"
    )
    return (f"SELECT '{column}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, CAST({blank} AS BIGINT) AS n_blank, "
            f"CAST({unparsable} AS BIGINT) AS n_unparsable FROM student_survey")


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(c, c not in ("nu_ano", "co_curso", "co_grupo", "nu_idade"),
                 c in ("nt_ger", "nt_fg", "nt_ce"))
    for c in ["nu_ano", "co_curso", "co_grupo", "tp_sexo", "nu_idade", "nt_ger", "nt_fg", "nt_ce",
              "qe_i01", "qe_i02", "qe_i04", "qe_i05", "qe_i08"]
)

FILTER_PROFILE_SQL = f"""
SELECT co_grupo, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT coalesce(nu_idade > 20 AND nu_idade < 40, false)) AS n_age_out,
  count(*) FILTER (WHERE nu_idade > 20 AND nu_idade < 40 AND {SCORE_SQL.format(c='nt_ger')} IS NULL)
    AS n_score_missing,
  count(*) FILTER (WHERE nu_idade > 20 AND nu_idade < 40 AND {SCORE_SQL.format(c='nt_ger')} <= 0)
    AS n_score_not_positive,
  count(*) FILTER (WHERE nu_idade > 20 AND nu_idade < 40 AND {SCORE_SQL.format(c='nt_ger')} > 0)
    AS n_kept
FROM student_survey GROUP BY co_grupo
"""

FEATURES_BY_YEAR_SQL = f"""
WITH kept AS ({KEPT_STUDENTS_SQL}),
m AS (SELECT nu_ano, avg(nu_idade) AS m FROM kept GROUP BY nu_ano)
SELECT kept.nu_ano, co_grupo, tp_sexo,
       CASE qe_i02 WHEN 'A' THEN 'Branca' WHEN 'B' THEN 'Preta' WHEN 'C' THEN 'Amarela'
         WHEN 'D' THEN 'Parda' WHEN 'E' THEN 'Indigena' WHEN 'F' THEN '' WHEN ' ' THEN ''
         ELSE qe_i02 END AS cor,
       CASE qe_i01 WHEN 'A' THEN 'Solteiro' WHEN 'B' THEN 'Casado' WHEN 'C' THEN 'Separado'
         WHEN 'D' THEN 'Viuvo' WHEN 'E' THEN 'Outro' ELSE qe_i01 END AS estcivil,
       nu_idade - m AS idadecent, (nu_idade - m) * (nu_idade - m) AS idade2
FROM kept JOIN m ON kept.nu_ano IS NOT DISTINCT FROM m.nu_ano
"""

SCORE_QUARTILES_BY_GROUP_SQL = f"""
SELECT co_grupo, count(*) AS n, avg(s) AS mean_nt_ger, quantile_disc(s, 0.25) AS q1_nt_ger,
       quantile_disc(s, 0.5) AS median_nt_ger, quantile_disc(s, 0.75) AS q3_nt_ger
FROM (SELECT co_grupo, {SCORE_SQL.format(c='nt_ger')} AS s FROM student_survey)
WHERE s IS NOT NULL
GROUP BY co_grupo
"""
