"""Exam microdata jobs.

The exam lake lands yearly raw files into a staged zone (known years only, one folder per
year), adds seven decoded labels, keeps one copy of each distinct row in a curated zone and
publishes the curated rows to a warehouse table. The reports below profile and summarise the
same rows. Each ``exam_*`` function takes a session and the folder holding the tables.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microlake.functions.codebooks import EXAM_DROP_LIST, EXAM_LABELS
from microlake.functions.expressions import nan_to_null
from microlake.operators import aggregates as A
from microlake.operators import profiles as P
from microlake.operators import relational as R
from microlake.operators.features import catalog_entries, conform, decode_labels
from microlake.plans.common import warehouse_connection
from microlake.sources.delimited import read_delimited, read_type_catalog, unreadable_columns
from microlake.sources.tables import read_table
from microlake.sources.views import rebind, register
from microlake.sources.warehouse import delete_rows, even_ranges, read_ranges, write_table
from microlake.sources.zones import read_zone, write_zone
from microlake.workspace import join, run_dir

EXAM = "exam_candidates"
TYPES = "exam_types"
YEAR = "nu_ano"
YEAR_SENTINEL = -3
STATE = "sg_uf_residencia"
CONFORM_EXCLUDE = ("in_tempo_adicional",)
SCORE_MEANS = {
    "nu_nota_cn": "mean_cn", "nu_nota_ch": "mean_ch", "nu_nota_lc": "mean_lc",
    "nu_nota_mt": "mean_mt", "nu_nota_redacao": "mean_redacao",
}
RAW_LINE, FAULTS = "__line", "__faults"
LABEL_COLUMNS = [out for _, out, _, _ in EXAM_LABELS]

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------------------------
# Building blocks of the lake


def staged(raw: DataFrame) -> DataFrame:
    """Rows with a known year: neither NULL nor the -3 sentinel."""
    return R.where_known(raw, YEAR, YEAR_SENTINEL)


def curate(rows: DataFrame) -> DataFrame:
    """One copy of each distinct row, with the seven labels appended.

    Labels depend only on the row's own codes, so deduplicating before decoding gives the
    same rows while shuffling narrower rows.
    """
    return decode_labels(R.distinct_rows(rows), EXAM_LABELS)


def curated_from_table(spark: SparkSession, tables_dir: str,
                       curated_zone: str | None = None) -> DataFrame:
    """Curated exam rows: read from a curated zone an exam lake run already wrote, or else
    derived from the exam table (known years, distinct rows, labels)."""
    if curated_zone:
        return read_zone(spark, curated_zone)
    return curate(staged(read_table(spark, tables_dir, EXAM)))


def read_raw_exam_files(spark: SparkSession, files: str | Sequence[str],
                        schema: StructType | str | None = None,
                        unreadable: str | None = None) -> DataFrame:
    """Yearly raw files: ISO-8859-1, ';'-separated, one header line each. Files whose header
    differs from the schema fail the read instead of being bound by position. ``unreadable`` is
    that of ``read_delimited``."""
    return read_delimited(spark, files, sep=";", encoding="ISO-8859-1", schema=schema,
                          unreadable=unreadable)


@dataclass
class ExamLakeRun:
    """Outcome of one lake run: curated rows (read back from the curated zone), the count of
    raw rows of the reported state, where the zones and this delivery's part of the quarantine are, and
    how many lines were read and how many of them were unreadable."""

    curated: DataFrame
    state_rows: int | None
    staged_path: str
    curated_path: str
    quarantine_path: str
    lines: int
    unreadable_lines: int


def exam_lake(
    spark: SparkSession,
    raw_files: str | Sequence[str],
    root: str,
    connection: Mapping[str, str] | None,
    table: str = "exam_curated",
    schema: StructType | str | None = None,
    catalog_file: str | None = None,
    exclude: Sequence[str] = CONFORM_EXCLUDE,
    drop_columns: Sequence[str] = (),
    partitions: int | None = None,
    report_state: str | None = "MG",
    max_connections: int | None = 16,
    keep_other_years: bool = False,
) -> ExamLakeRun:
    """Raw files → staged zone → curated zone → warehouse table, all replaced on each run.

    With ``keep_other_years`` the raw files are a delivery for a lake that exists already: both
    zones and the table get the years in the files anew and keep all other years. Stopped halfway,
    the same call again completes it. The run's ``curated`` has all years.

    ``catalog_file`` switches on type-catalog conformance right after reading; ``drop_columns``
    are removed before labels are added. By default the raw files are read once: every input
    split writes its rows straight into the year folders, with no shuffle. ``partitions``
    instead deals rows round-robin into that many partitions before the staged write (one
    extra shuffle, and the state count becomes a separate pass). Without a shuffle the staged
    files per year follow the input splits, so raise ``spark.sql.files.maxPartitionBytes``
    (for example to 1g) for fewer, larger files on very large inputs. Rerunning on the same
    input leaves the same zones and table. With ``connection`` None the warehouse step is left
    out, for warehouses that bulk-load the curated zone themselves; with ``report_state`` None
    no state is counted. ``max_connections`` caps the tasks that write to the warehouse at once.

    A line with a value that its column's type can't hold goes to the quarantine zone, with its
    registration number and the names of the faulty columns, and to no other zone. So does a line with
    too few or too many fields. The quarantine has a part for each delivery, named by its ``raw_files``;
    with ``keep_other_years`` only the part of this delivery is replaced.
    """
    schema = schema or read_raw_exam_files(spark, raw_files).schema
    raw = read_raw_exam_files(spark, raw_files, schema, unreadable=RAW_LINE)
    raw = raw.withColumn(FAULTS, unreadable_columns(raw, RAW_LINE, ";"))
    faulty = F.coalesce(F.size(FAULTS) > 0, F.lit(False))
    entries = catalog_entries(read_type_catalog(spark, catalog_file)) if catalog_file else None

    def conformed(rows: DataFrame) -> DataFrame:
        readable = rows.filter(~faulty).drop(RAW_LINE, FAULTS)
        return readable if entries is None else conform(readable, entries, exclude)

    counts = [F.count(F.lit(1)).alias("lines"), F.count_if(faulty).alias("unreadable")]
    if report_state is not None:
        counts.append(F.count_if(F.col(STATE) == F.lit(report_state)).alias("state_rows"))

    staged_path = join(root, "staged")
    if partitions is None:
        # One pass over the raw files: each input split writes its own file per year, and the
        # counts are observed while writing, on the rows as delivered. The observation sits
        # in the final stage of the write, where Spark applies each task's metrics once, so
        # retried tasks do not count twice.
        observation = Observation("raw_exam_rows")
        known = staged(conformed(raw.observe(observation, *counts)))
        write_zone(known, staged_path, partition_by=[YEAR], keep_others=keep_other_years)
        counted = observation.get
    else:
        counted = raw.agg(*counts).first().asDict()
        known = staged(conformed(raw))
        write_zone(R.rebalance(known, n=partitions), staged_path, partition_by=[YEAR],
                   keep_others=keep_other_years)
    state_rows = counted.get("state_rows")
    if state_rows is not None:
        log.info("raw exam rows of state %s: %d", report_state, state_rows)

    bad = raw.filter(faulty).select(
        "nu_inscricao", F.col(FAULTS).alias("bad_columns"), F.col(RAW_LINE).alias("line"))
    files = [raw_files] if isinstance(raw_files, str) else sorted(raw_files)
    delivery = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    quarantine_path = join(root, "quarantine", f"delivery={delivery}")
    bad = bad if counted["unreadable"] else bad.limit(0)
    if not keep_other_years:
        write_zone(bad.withColumn("delivery", F.lit(delivery)), join(root, "quarantine"),
                   partition_by=["delivery"])
    if keep_other_years or not counted["unreadable"]:
        write_zone(bad, quarantine_path)
    log.info("raw exam lines: %d, unreadable: %d", counted["lines"], counted["unreadable"])

    curated_path = join(root, "curated")
    years = None
    if keep_other_years:
        years = {YEAR: [row[0] for row in known.select(YEAR).distinct().collect()]}
    rows = R.drop(read_zone(spark, staged_path, known.schema, years), drop_columns)
    curated = curate(rows)
    write_zone(curated, curated_path, partition_by=[YEAR], keep_others=keep_other_years)

    published = read_zone(spark, curated_path, curated.schema)
    if connection is not None:
        if keep_other_years:
            delete_rows(spark, connection, table, YEAR, years[YEAR])
        write_table(read_zone(spark, curated_path, curated.schema, years), connection, table,
                    mode="append" if keep_other_years else "overwrite",
                    max_connections=max_connections)
    return ExamLakeRun(published, state_rows, staged_path, curated_path, quarantine_path,
                       counted["lines"], counted["unreadable"])


# ---------------------------------------------------------------------------------------------
# Jobs over the exam table


def exam_decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exam row with its seven decoded labels appended."""
    return decode_labels(read_table(spark, tables_dir, EXAM), EXAM_LABELS)


def exam_conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam rows projected onto the type catalog, with sentinels for missing values."""
    entries = catalog_entries(read_table(spark, tables_dir, TYPES))
    return conform(read_table(spark, tables_dir, EXAM), entries, CONFORM_EXCLUDE)


def exam_drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam rows without answer strings, answer keys, booklet codes and q004."""
    return R.drop(read_table(spark, tables_dir, EXAM), EXAM_DROP_LIST)


def exam_known_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam rows with a known year."""
    return staged(read_table(spark, tables_dir, EXAM))


def exam_state_filter(spark: SparkSession, tables_dir: str, state: str = "MG") -> DataFrame:
    """Exam rows of one state of residence, compared exactly."""
    return R.where_equals(read_table(spark, tables_dir, EXAM), STATE, state)


def exam_state_count(spark: SparkSession, tables_dir: str, state: str = "MG") -> DataFrame:
    """Number of exam rows of one state of residence."""
    return R.count_rows(exam_state_filter(spark, tables_dir, state))


def exam_sql_view(spark: SparkSession, tables_dir: str, name: str = "exam_raw") -> DataFrame:
    """Register the exam table under ``name``, rebind the name to a query over itself, and
    select known-year rows with SQL. The name stays queryable afterwards."""
    register(read_table(spark, tables_dir, EXAM), name)
    rebind(spark, name, f"SELECT * FROM {name}")
    return spark.sql(f"SELECT * FROM {name} WHERE {YEAR} <> {YEAR_SENTINEL}")


def exam_rebalance(spark: SparkSession, tables_dir: str, partitions: int = 3000) -> DataFrame:
    """Exam rows dealt round-robin over ``partitions`` partitions."""
    return R.rebalance(read_table(spark, tables_dir, EXAM), n=partitions)


def exam_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct exam row."""
    return R.distinct_rows(read_table(spark, tables_dir, EXAM))


def exam_conflicting_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers delivered with conflicting contents."""
    return P.conflicting_keys(read_table(spark, tables_dir, EXAM), "nu_inscricao")


def exam_mean_score_by_school_type(spark: SparkSession, tables_dir: str,
                                   curated_zone: str | None = None) -> DataFrame:
    """Curated candidates and mean scores per decoded school administration type."""
    curated = curated_from_table(spark, tables_dir, curated_zone)
    return A.grouped_means(curated, ["nm_dependencia_adm_esc"], SCORE_MEANS)


def exam_mean_score_by_state(spark: SparkSession, tables_dir: str,
                             curated_zone: str | None = None) -> DataFrame:
    """Curated candidates and mean scores per state of residence as stored."""
    curated = curated_from_table(spark, tables_dir, curated_zone)
    return A.grouped_means(curated, [STATE], SCORE_MEANS)


def exam_score_change_by_state(spark: SparkSession, tables_dir: str,
                               curated_zone: str | None = None) -> DataFrame:
    """Change in mean scores from 2018 to 2019 per state of residence, with both years' counts.

    One grouped pass; a change is NULL where either year has no score.
    """
    curated = curated_from_table(spark, tables_dir, curated_zone).filter(F.col(YEAR).isin(2018, 2019))

    def mean(score: str, year: int) -> Column:
        return F.avg(F.when(F.col(YEAR) == year, nan_to_null(score)))

    return curated.groupBy(STATE).agg(
        *[F.count_if(F.col(YEAR) == year).alias(f"n_{year}") for year in (2018, 2019)],
        *[(mean(score, 2019) - mean(score, 2018)).alias(f"change_{score.removeprefix('nu_nota_')}")
          for score in ("nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao")])


def exam_distinct_registrations_by_state_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct registration numbers per state of residence, in one pass."""
    return A.approx_distinct_by(read_table(spark, tables_dir, EXAM), [STATE], "nu_inscricao",
                                "n_registrations")


def exam_median_math_by_state_approx(spark: SparkSession, tables_dir: str,
                                     curated_zone: str | None = None) -> DataFrame:
    """Approximate median mathematics score per state over the curated rows."""
    curated = curated_from_table(spark, tables_dir, curated_zone)
    return A.approx_median_by(curated, [STATE], "nu_nota_mt", "median_mt")


def exam_score_bands_by_state(spark: SparkSession, tables_dir: str, band: int = 100,
                              curated_zone: str | None = None) -> DataFrame:
    """Distribution of the mathematics score per state of residence: curated candidates with
    a score, per ``band``-point band (the band's lower bound), and their share of the state.

    Rows are counted per (state, band) with map-side combining; the shares are then a window
    over that small aggregate, partitioned by state.
    """
    curated = curated_from_table(spark, tables_dir, curated_zone)
    score = F.col("nu_nota_mt")
    counted = (
        curated.where(score.isNotNull() & ~F.isnan(score))
        .groupBy(STATE, (F.floor(score / band) * band).cast("int").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_state = Window.partitionBy(STATE)
    return counted.withColumn("share", F.col("n") / F.sum("n").over(per_state))


def exam_label_counts(spark: SparkSession, tables_dir: str,
                      curated_zone: str | None = None) -> DataFrame:
    """Curated rows per year, label column and label value."""
    curated = curated_from_table(spark, tables_dir, curated_zone)
    return P.value_counts(curated, [YEAR], LABEL_COLUMNS)


def exam_code_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, known and unknown codes in each of the seven code columns."""
    codebooks = {source: codebook for source, _, codebook, _ in EXAM_LABELS}
    return P.code_quality(read_table(spark, tables_dir, EXAM), codebooks)


def exam_state_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per year and state of residence as stored."""
    return (
        staged(read_table(spark, tables_dir, EXAM))
        .groupBy(YEAR, STATE)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exam_year_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write known-year rows as a zone with one folder per year and read the zone back."""
    known = staged(read_table(spark, tables_dir, EXAM))
    path = join(run_dir(spark, "exam_year_partitioned_write"), "staged")
    write_zone(R.rebalance(known, by=[YEAR]), path, partition_by=[YEAR])
    return read_zone(spark, path, schema=known.schema)


def exam_warehouse_overwrite(spark: SparkSession, tables_dir: str,
                             table: str = "exam_candidates_published",
                             read_partitions: int = 8,
                             max_connections: int | None = 16) -> DataFrame:
    """Publish all exam rows to a warehouse table, replacing it, and read the table back as
    ``read_partitions`` parallel queries over ranges of the registration number with about equally
    many rows."""
    connection = warehouse_connection(spark)
    rows = read_table(spark, tables_dir, EXAM)
    write_table(rows, connection, table, mode="overwrite", max_connections=max_connections)
    return read_ranges(spark, connection, table, even_ranges(rows, "nu_inscricao", read_partitions))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their own names)

EXAM_LABELS_SQL = """
CASE tp_cor_raca WHEN 0 THEN 'N DECLARADO' WHEN 1 THEN 'BRANCA' WHEN 2 THEN 'PRETA'
  WHEN 3 THEN 'PARDA' WHEN 4 THEN 'AMARELA' WHEN 5 THEN 'INDIGENA' END AS nm_cor_raca,
CASE tp_estado_civil WHEN 0 THEN 'N INFORMADO' WHEN 1 THEN 'SOLTEIRA(O)' WHEN 2 THEN 'CASADO'
  WHEN 3 THEN 'DIVORCIADO' WHEN 4 THEN 'VIÚVA(O)' END AS nm_estado_civil,
CASE tp_nacionalidade WHEN 0 THEN 'N INFORMADO' WHEN 1 THEN 'BRASILEIRA(O)'
  WHEN 2 THEN 'BRASILEIRA(O) NATURALIZADO' WHEN 3 THEN 'ESTRAGEIRA(O)'
  WHEN 4 THEN 'BRASILEIRA(O) NATA(O), NASCIDA(O) NO EXTERIOR' END AS nm_nacionalidade,
CASE tp_st_conclusao WHEN 1 THEN 'CONCLUIU ENS. MEDIO'
  WHEN 2 THEN 'CURSANDO ENS. MEDIO E CONCLUSÃO EM 2019'
  WHEN 3 THEN 'CURSANDO ENS. MEDIO E CONCLUSÃO APÓS 2019'
  WHEN 4 THEN 'NÃO CONCLUI E NÃO ESTOU CURSANDO ENS. MEDIO' END AS nm_situacao_ens_medio,
CASE WHEN tp_ano_concluiu = 0 THEN 'NÃO INFORMADO'
  WHEN tp_ano_concluiu BETWEEN 1 AND 12 THEN CAST(2019 - tp_ano_concluiu AS VARCHAR)
  WHEN tp_ano_concluiu = 13 THEN 'Antes de 2006' END AS nm_ano_conclusao,
CASE tp_dependencia_adm_esc WHEN 1 THEN 'FEDERAL' WHEN 2 THEN 'ESTADUAL' WHEN 3 THEN 'MUNICIPAL'
  WHEN 4 THEN 'PRIVADA' END AS nm_dependencia_adm_esc,
CASE tp_localizacao_esc WHEN 1 THEN 'URBANA' WHEN 2 THEN 'RURAL' ELSE 'N/A' END
  AS nm_localizacao_esc
"""

CURATED_EXAM_SQL = f"""
SELECT *, {EXAM_LABELS_SQL}
FROM (SELECT DISTINCT * FROM exam_candidates WHERE nu_ano <> -3)
"""

DECODED_EXAM_SQL = f"SELECT *, {EXAM_LABELS_SQL} FROM exam_candidates"

CONFORMED_EXAM_SQL = """
SELECT
  coalesce(CAST(nu_inscricao AS BIGINT), -3) AS nu_inscricao,
  coalesce(CAST(nu_ano AS BIGINT), -3) AS nu_ano,
  coalesce(CAST(co_municipio_residencia AS BIGINT), -3) AS co_municipio_residencia,
  coalesce(upper(sg_uf_residencia), 'N/A') AS sg_uf_residencia,
  coalesce(CAST(nu_idade AS BIGINT), -3) AS nu_idade,
  coalesce(upper(tp_sexo), 'N/A') AS tp_sexo,
  coalesce(CAST(tp_cor_raca AS BIGINT), -3) AS tp_cor_raca,
  coalesce(CAST(tp_estado_civil AS BIGINT), -3) AS tp_estado_civil,
  coalesce(CAST(tp_nacionalidade AS BIGINT), -3) AS tp_nacionalidade,
  coalesce(CAST(tp_st_conclusao AS BIGINT), -3) AS tp_st_conclusao,
  coalesce(CAST(tp_ano_concluiu AS BIGINT), -3) AS tp_ano_concluiu,
  coalesce(CAST(tp_dependencia_adm_esc AS BIGINT), -3) AS tp_dependencia_adm_esc,
  coalesce(CAST(tp_localizacao_esc AS BIGINT), -3) AS tp_localizacao_esc,
  coalesce(upper(no_municipio_residencia), 'N/A') AS no_municipio_residencia,
  coalesce(CAST(co_prova_cn AS BIGINT), -3) AS co_prova_cn,
  coalesce(CAST(co_prova_ch AS BIGINT), -3) AS co_prova_ch,
  coalesce(CAST(co_prova_lc AS BIGINT), -3) AS co_prova_lc,
  coalesce(CAST(co_prova_mt AS BIGINT), -3) AS co_prova_mt,
  coalesce(upper(tx_respostas_cn), 'N/A') AS tx_respostas_cn,
  coalesce(upper(tx_respostas_ch), 'N/A') AS tx_respostas_ch,
  coalesce(upper(tx_respostas_lc), 'N/A') AS tx_respostas_lc,
  coalesce(upper(tx_respostas_mt), 'N/A') AS tx_respostas_mt,
  coalesce(upper(tx_gabarito_cn), 'N/A') AS tx_gabarito_cn,
  coalesce(upper(tx_gabarito_ch), 'N/A') AS tx_gabarito_ch,
  coalesce(upper(tx_gabarito_lc), 'N/A') AS tx_gabarito_lc,
  coalesce(upper(tx_gabarito_mt), 'N/A') AS tx_gabarito_mt,
  coalesce(upper(q004), 'N/A') AS q004
FROM exam_candidates
"""

DROPPED_COLUMNS_SQL = """
SELECT * EXCLUDE (tx_respostas_cn, tx_respostas_ch, tx_respostas_lc, tx_respostas_mt,
                  tx_gabarito_cn, tx_gabarito_ch, tx_gabarito_lc, tx_gabarito_mt,
                  co_prova_cn, co_prova_ch, co_prova_lc, co_prova_mt, q004)
FROM exam_candidates
"""

KNOWN_YEAR_ROWS_SQL = "SELECT * FROM exam_candidates WHERE nu_ano <> -3"

STATE_ROWS_SQL = "SELECT * FROM exam_candidates WHERE sg_uf_residencia = 'MG'"

STATE_ROW_COUNT_SQL = "SELECT count(*) AS n FROM exam_candidates WHERE sg_uf_residencia = 'MG'"

ALL_EXAM_ROWS_SQL = "SELECT * FROM exam_candidates"

DISTINCT_EXAM_ROWS_SQL = "SELECT DISTINCT * FROM exam_candidates"

CONFLICTING_REGISTRATIONS_SQL = """
SELECT nu_inscricao, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM exam_candidates GROUP BY ALL)
GROUP BY nu_inscricao
HAVING count(*) >= 2
"""

MEAN_SCORES_BY_SCHOOL_TYPE_SQL = f"""
SELECT nm_dependencia_adm_esc, count(*) AS n, avg(nu_nota_cn) AS mean_cn,
       avg(nu_nota_ch) AS mean_ch, avg(nu_nota_lc) AS mean_lc, avg(nu_nota_mt) AS mean_mt,
       avg(nu_nota_redacao) AS mean_redacao
FROM ({CURATED_EXAM_SQL})
GROUP BY nm_dependencia_adm_esc
"""

MEAN_SCORES_BY_STATE_SQL = f"""
SELECT sg_uf_residencia, count(*) AS n, avg(nu_nota_cn) AS mean_cn,
       avg(nu_nota_ch) AS mean_ch, avg(nu_nota_lc) AS mean_lc, avg(nu_nota_mt) AS mean_mt,
       avg(nu_nota_redacao) AS mean_redacao
FROM ({CURATED_EXAM_SQL})
GROUP BY sg_uf_residencia
"""

SCORE_CHANGE_BY_STATE_SQL = f"""
SELECT sg_uf_residencia, count(*) FILTER (nu_ano = 2018) AS n_2018,
       count(*) FILTER (nu_ano = 2019) AS n_2019,
       avg(nu_nota_cn) FILTER (nu_ano = 2019) - avg(nu_nota_cn) FILTER (nu_ano = 2018) AS change_cn,
       avg(nu_nota_ch) FILTER (nu_ano = 2019) - avg(nu_nota_ch) FILTER (nu_ano = 2018) AS change_ch,
       avg(nu_nota_lc) FILTER (nu_ano = 2019) - avg(nu_nota_lc) FILTER (nu_ano = 2018) AS change_lc,
       avg(nu_nota_mt) FILTER (nu_ano = 2019) - avg(nu_nota_mt) FILTER (nu_ano = 2018) AS change_mt,
       avg(nu_nota_redacao) FILTER (nu_ano = 2019)
         - avg(nu_nota_redacao) FILTER (nu_ano = 2018) AS change_redacao
FROM ({CURATED_EXAM_SQL})
WHERE nu_ano IN (2018, 2019)
GROUP BY sg_uf_residencia
"""

DISTINCT_REGISTRATIONS_BY_STATE_SQL = """
SELECT sg_uf_residencia, CAST(count(DISTINCT nu_inscricao) AS DOUBLE) AS n_registrations
FROM exam_candidates
GROUP BY sg_uf_residencia
"""

MEDIAN_MATH_BY_STATE_SQL = f"""
SELECT sg_uf_residencia, count(*) AS n, quantile_disc(nu_nota_mt, 0.5) AS median_mt
FROM ({CURATED_EXAM_SQL})
WHERE nu_nota_mt IS NOT NULL
GROUP BY sg_uf_residencia
"""

LABEL_COUNTS_SQL = f"""
WITH curated AS ({CURATED_EXAM_SQL})
SELECT nu_ano, label_column, label, count(*) AS n FROM (
  SELECT nu_ano, 'nm_cor_raca' AS label_column, nm_cor_raca AS label FROM curated
  UNION ALL SELECT nu_ano, 'nm_estado_civil', nm_estado_civil FROM curated
  UNION ALL SELECT nu_ano, 'nm_nacionalidade', nm_nacionalidade FROM curated
  UNION ALL SELECT nu_ano, 'nm_situacao_ens_medio', nm_situacao_ens_medio FROM curated
  UNION ALL SELECT nu_ano, 'nm_ano_conclusao', nm_ano_conclusao FROM curated
  UNION ALL SELECT nu_ano, 'nm_dependencia_adm_esc', nm_dependencia_adm_esc FROM curated
  UNION ALL SELECT nu_ano, 'nm_localizacao_esc', nm_localizacao_esc FROM curated
)
GROUP BY nu_ano, label_column, label
"""

CODE_QUALITY_SQL = """
WITH codes AS (
  SELECT 'tp_cor_raca' AS code_column, tp_cor_raca AS code, tp_cor_raca BETWEEN 0 AND 5 AS known
    FROM exam_candidates
  UNION ALL SELECT 'tp_estado_civil', tp_estado_civil, tp_estado_civil BETWEEN 0 AND 4
    FROM exam_candidates
  UNION ALL SELECT 'tp_nacionalidade', tp_nacionalidade, tp_nacionalidade BETWEEN 0 AND 4
    FROM exam_candidates
  UNION ALL SELECT 'tp_st_conclusao', tp_st_conclusao, tp_st_conclusao BETWEEN 1 AND 4
    FROM exam_candidates
  UNION ALL SELECT 'tp_ano_concluiu', tp_ano_concluiu, tp_ano_concluiu BETWEEN 0 AND 13
    FROM exam_candidates
  UNION ALL SELECT 'tp_dependencia_adm_esc', tp_dependencia_adm_esc,
    tp_dependencia_adm_esc BETWEEN 1 AND 4 FROM exam_candidates
  UNION ALL SELECT 'tp_localizacao_esc', tp_localizacao_esc, tp_localizacao_esc BETWEEN 1 AND 2
    FROM exam_candidates
)
SELECT code_column, count(*) AS n_rows, count(*) FILTER (WHERE code IS NULL) AS n_null,
       count(*) FILTER (WHERE known) AS n_valid,
       count(*) FILTER (WHERE code IS NOT NULL AND NOT known) AS n_unknown
FROM codes
GROUP BY code_column
"""

STATE_YEAR_COUNTS_SQL = """
SELECT nu_ano, sg_uf_residencia, count(*) AS n
FROM exam_candidates
WHERE nu_ano <> -3
GROUP BY nu_ano, sg_uf_residencia
"""

SCORE_BANDS_BY_STATE_SQL = f"""
WITH counted AS (
  SELECT sg_uf_residencia, CAST(floor(nu_nota_mt / 100) * 100 AS INTEGER) AS band_start,
         count(*) AS n
  FROM ({CURATED_EXAM_SQL})
  WHERE nu_nota_mt IS NOT NULL AND NOT isnan(nu_nota_mt)
  GROUP BY ALL
)
SELECT sg_uf_residencia, band_start, n,
       n / sum(n) OVER (PARTITION BY sg_uf_residencia) AS share
FROM counted
"""
