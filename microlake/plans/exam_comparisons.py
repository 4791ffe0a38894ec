"""Compare candidates with each other, one delivery with the next, one year with another, and places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.functions.expressions import nan_to_null
from microlake.plans.exam import CURATED_EXAM_SQL, EXAM, STATE, YEAR, curated_from_table
from microlake.plans.exam_reports import ANNULLED, AREAS
from microlake.sources.tables import read_table

LEAST_EQUAL_WRONG = 6
# Sheets of one municipality and booklet are compared in blocks of about so many.
BLOCK_SHEETS = 2048
COMPARED_AT_ONCE = 1 << 15
TOWN = "co_municipio_residencia"
TESTS = (*AREAS, "redacao")
# A place counts as if it had so many more candidates with the mean of the region around it.
STEADYING = 30


def _letters(texts: list[str]) -> np.ndarray:
    """A row of character codes for each text, filled up with 0."""
    width = max(map(len, texts), default=0) or 1
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


def _packed(marks: np.ndarray) -> np.ndarray:
    """Rows of yes or no as rows of 64-bit numbers."""
    bits = np.pad(marks, [(0, 0), (0, -marks.shape[1] % 64)])
    return np.packbits(bits, axis=1).view(np.uint64)


def equal_wrong_answers(first: np.ndarray, second: np.ndarray, key: np.ndarray) -> Iterator[tuple]:
    """For slices of ``first``: where it starts, and how many wrong letters and how many other answers
    each of its sheets has in common, or not, with each of ``second``.

    A letter is a number of a few bits. Each of these bits is packed for 64 answers at once, so that a few
    operations compare two sheets.
    """
    width = len(key)
    first, second = first[:, :width], second[:, :width]
    length = (second > 0).sum(1)
    wrong = (first >= ord("A")) & (first <= ord("E")) & (first != key) & (key != ord(ANNULLED))
    given, wrong, own_length = _packed(first > 0), _packed(wrong), (first > 0).sum(1)
    letters = np.unique(np.concatenate([first.ravel(), second.ravel()]))
    one, two = np.searchsorted(letters, first), np.searchsorted(letters, second)
    planes = [(_packed(one >> bit & 1 > 0), _packed(two >> bit & 1 > 0))
              for bit in range(max(len(letters) - 1, 1).bit_length())]
    step = max(COMPARED_AT_ONCE // max(len(second), 1), 1)
    for start in range(0, len(first), step):
        part = slice(start, start + step)
        equal, same = np.zeros((2, len(first[part]), len(second)), np.int16 if width < 2**15 else np.int64)
        differ, other = np.empty((2, *same.shape), np.uint64)
        for word in range(given.shape[1]):
            differ[:] = 0
            for a, b in planes:
                differ |= np.bitwise_xor(a[part, word, None], b[:, word], out=other)
            alike = np.invert(differ, out=differ)
            equal += np.bitwise_count(np.bitwise_and(alike, wrong[part, word, None], out=other))
            same += np.bitwise_count(np.bitwise_and(alike, given[part, word, None], out=other))
        yield start, equal, np.minimum(own_length[part, None], length).astype(same.dtype) - same


def find_copied_answers(candidates: DataFrame, least: int = LEAST_EQUAL_WRONG) -> DataFrame:
    """Pairs of candidates of one municipality, booklet and key who share many wrong answers.

    A pair has at least ``least`` equal wrong letters, and more of them than different answers. One row
    per area and pair: ``nu_inscricao_1`` (the lower), ``nu_inscricao_2``, ``n_equal_wrong`` and
    ``n_different``. Sheets with a NULL take no part, repeated ones count once.

    A pair shares more than half of either one's wrong answers, so sheets with fewer than ``least`` are
    left out before anything is compared. The others of a place are dealt to blocks, so that a
    large city becomes many tasks; a task compares two blocks and returns only the pairs found.
    """
    def sheet(area: str) -> Column:
        return F.struct(F.lit(area).alias("area"), F.col(f"co_prova_{area}").alias("co_prova"),
                        F.col(f"tx_gabarito_{area}").alias("key"),
                        F.col(f"tx_respostas_{area}").alias("answers"))

    sheets = candidates.select("nu_inscricao", F.col(TOWN).alias("town"),
                               F.explode(F.array(*map(sheet, AREAS))).alias("sheet"))
    sheets = sheets.select("nu_inscricao", "town", "sheet.*").dropna()
    wrong = F.size(F.filter(F.sequence(F.lit(1), F.length("key")), lambda p: (
        F.substr("answers", p, F.lit(1)).isin(*"ABCDE")
        & (F.substr("key", p, F.lit(1)) != F.substr("answers", p, F.lit(1)))
        & (F.substr("key", p, F.lit(1)) != ANNULLED))))
    sheets = sheets.filter((F.length("key") > 0) & (wrong >= least)).distinct()

    place = ["area", "town", "co_prova", "key"]
    sizes = sheets.groupBy(place).agg(F.ceil(F.count("*") / BLOCK_SHEETS).alias("blocks"),
                                      F.count("*").alias("held")).filter("held > 1")
    dealt = sheets.join(sizes, place).withColumn(
        "block", F.pmod(F.xxhash64("nu_inscricao", "answers"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = [*place, "low", "high"]
    dealt = dealt.select("nu_inscricao", *place, F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"), "block", "answers")

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        number, letters = rows["nu_inscricao"].to_numpy(), _letters(rows["answers"].to_pylist())
        low = rows["block"].to_numpy() == rows["low"][0].as_py()
        alone = rows["low"][0] == rows["high"][0]
        one, two = np.flatnonzero(low), np.flatnonzero(low if alone else ~low)
        key = _letters([rows["key"][0].as_py()])[0]
        width = max(letters.shape[1], len(key))
        letters = np.pad(letters, [(0, 0), (0, width - letters.shape[1])])
        found = []
        for start, equal, different in equal_wrong_answers(letters[one], letters[two], key):
            a, b = np.nonzero((equal >= least) & (equal > different))
            pair = np.stack([number[one[a + start]], number[two[b]], equal[a, b], different[a, b]])
            found.append(pair[:, (pair[0] < pair[1]) | (~np.bool_(alone) & (pair[0] != pair[1]))])
        found = np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)
        columns = [np.full(found.shape[1], rows["area"][0].as_py(), object), found[:2].min(0),
                   found[:2].max(0), found[2], found[3]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 4])],
            ["area", "nu_inscricao_1", "nu_inscricao_2", "n_equal_wrong", "n_different"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a group stand together, but a group may go on in the next batch."""
        left = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if left is None else pa.concat_tables([left, rows])
            names = rows.select(group).to_pandas()
            starts = np.flatnonzero((names != names.shift()).any(axis=1).to_numpy())
            for start, end in zip(starts[:-1], starts[1:]):
                if end - start > 1:
                    yield pairs(rows.slice(start, end - start).combine_chunks())
            left = rows.slice(starts[-1]) if len(starts) else None
        if left is not None and len(left) > 1:
            yield pairs(left.combine_chunks())

    found = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        compared, "area string, nu_inscricao_1 long, nu_inscricao_2 long, n_equal_wrong long, "
        "n_different long")
    best = F.max(F.struct("n_equal_wrong", (-F.col("n_different")).alias("same"))).alias("best")
    return found.groupBy("area", "nu_inscricao_1", "nu_inscricao_2").agg(best).select(
        "area", "nu_inscricao_1", "nu_inscricao_2", "best.n_equal_wrong",
        (-F.col("best.same")).alias("n_different"))


def delivery_changes(before: DataFrame, after: DataFrame, key: str = "nu_inscricao") -> DataFrame:
    """What changed for each ``key`` from one delivery of a table to the next with the same columns.

    The versions of a key are its distinct rows. Returns the keys whose versions differ: ``change``
    (added, removed or changed), ``n_gone`` versions only in the first delivery, ``n_new`` only in the
    second, and for changed ones the ``changed_columns``, whose values differ. NULLs are equal, and NaNs.
    Both deliveries are read once; copies of a row are merged before they are moved.
    """
    columns = before.columns
    versions = before.withColumn("__old", F.lit(1)).withColumn("__new", F.lit(0)).unionByName(
        after.withColumn("__old", F.lit(0)).withColumn("__new", F.lit(1)))
    versions = versions.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(
        F.max("__old").alias("__old"), F.max("__new").alias("__new"))

    def values(side: str, column: str) -> Column:
        # Structs, since collecting leaves out NULLs.
        return F.array_sort(F.collect_set(F.when(F.col(side) == 1, F.struct(F.col(f"`{column}`")))))

    differs = [F.when(values("__old", c) != values("__new", c), F.lit(c)) for c in columns if c != key]
    changed = versions.groupBy(F.col(key)).agg(
        F.count_if(F.expr("__new = 0")).alias("n_gone"), F.count_if(F.expr("__old = 0")).alias("n_new"),
        F.max("__old").alias("old"), F.max("__new").alias("new"),
        F.array_compact(F.array(*differs)).alias("columns"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return changed.filter("n_gone + n_new > 0").select(
        key, change.alias("change"), "n_gone", "n_new",
        F.when(change == "changed", F.col("columns")).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def exam_score_equating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2018 score on the scale of 2019: the lowest 2019 score with at least the same rank.

    The rank of a score is the share of its year's candidates with this score or a lower one. Ranks are
    worked out on the count of candidates per score, and compared as whole numbers.
    """
    def score(area: str) -> Column:
        return F.struct(F.lit(area).alias("area"), nan_to_null(f"nu_nota_{area}").alias("score"))

    scores = read_table(spark, tables_dir, EXAM).filter(F.col(YEAR).isin(2018, 2019)).select(
        YEAR, "nu_inscricao", F.explode(F.array(*map(score, AREAS))).alias("test"))
    scores = scores.select(YEAR, "nu_inscricao", "test.area", "test.score").filter(
        "score is not null").distinct()
    held = scores.groupBy("area", YEAR, "score").agg(F.count("*").alias("held"))
    upto = Window.partitionBy("area", YEAR).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    ranked = held.withColumn("upto", F.sum("held").over(upto))
    total = held.groupBy("area").pivot(YEAR, [2018, 2019]).agg(F.sum("held"))
    other = F.when(F.col(YEAR) == 2018, F.col("2019")).otherwise(F.col("2018"))
    ranked = ranked.join(total, "area").withColumn(
        "rank", F.coalesce(F.col("upto").cast("decimal(19,0)") * other.cast("decimal(19,0)"), F.lit(0)))
    following = Window.partitionBy("area").orderBy("rank", YEAR, "score").rowsBetween(
        0, Window.unboundedFollowing)
    equal = ranked.withColumn("score_2019", F.first(
        F.when(F.col(YEAR) == 2019, F.col("score")), ignorenulls=True).over(following))
    equal = equal.filter(F.col(YEAR) == 2018).select("area", "score", "score_2019")
    return scores.filter(F.col(YEAR) == 2018).join(equal, ["area", "score"]).select(
        "area", "nu_inscricao", F.col("score").alias("score_2018"), "score_2019")


def exam_means_by_region_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores of every municipality, every state and the country, small places drawn towards the
    region around them. Municipalities are summed up once; states and the country follow from them."""
    def score(test: str) -> Column:
        return F.struct(F.lit(test).alias("test"), nan_to_null(f"nu_nota_{test}").alias("score"))

    towns = curated_from_table(spark, tables_dir).select(
        STATE, TOWN, F.explode(F.array(*map(score, TESTS))).alias("t")).groupBy(STATE, TOWN, "t.test").agg(
        F.count("t.score").alias("n"), F.sum("t.score").alias("total")).filter("n > 0")

    def summed(rows: DataFrame, *region: str) -> DataFrame:
        return rows.groupBy(*region, "test").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def steadied(rows: DataFrame, around: DataFrame, region: list[Column], on: Column) -> DataFrame:
        around = around.select(F.col("test").alias("its_test"), *region, F.col("steady").alias("its_steady"))
        steady = (F.col("total") + STEADYING * F.col("its_steady")) / (F.col("n") + STEADYING)
        return rows.join(around, (F.col("test") == F.col("its_test")) & on).withColumn("steady", steady)

    states = summed(towns, STATE)
    country = summed(states).withColumn("steady", F.col("total") / F.col("n"))
    states = steadied(states, country, [], F.lit(True))
    towns = steadied(towns, states, [F.col(STATE).alias("its_state")],
                     F.col(STATE).eqNullSafe(F.col("its_state")))

    def level(name: str, rows: DataFrame, *region: str) -> DataFrame:
        def named(column: str, kind: str) -> Column:
            return (F.col(column) if column in region else F.lit(None).cast(kind)).alias(column)

        return rows.select(F.lit(name).alias("level"), named(STATE, "string"), named(TOWN, "long"), "test", "n",
                           (F.col("total") / F.col("n")).alias("mean_score"),
                           F.col("steady").alias("steady_mean"))

    return level("country", country).union(level("state", states, STATE)).union(
        level("municipality", towns, STATE, TOWN))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their own names)

SCORE_EQUATING_SQL = """
WITH scores AS (
""" + "\nUNION\n".join(f"""
  SELECT '{a}' AS area, nu_ano, nu_inscricao, nu_nota_{a} AS score FROM exam_candidates
  WHERE nu_ano IN (2018, 2019) AND score IS NOT NULL AND NOT isnan(score)""" for a in AREAS) + """
), ranked AS (
  SELECT area, nu_ano, score, sum(held) OVER (PARTITION BY area, nu_ano ORDER BY score) AS upto,
         sum(held) OVER (PARTITION BY area, nu_ano) AS n
  FROM (SELECT area, nu_ano, score, count(*) AS held FROM scores GROUP BY ALL)
), equal AS (
  SELECT a.area, a.score, min(b.score) AS score_2019
  FROM ranked a LEFT JOIN ranked b
    ON a.area = b.area AND b.nu_ano = 2019 AND b.upto * a.n >= a.upto * b.n
  WHERE a.nu_ano = 2018 GROUP BY ALL
)
SELECT area, nu_inscricao, score AS score_2018, score_2019
FROM scores JOIN equal USING (area, score) WHERE nu_ano = 2018
"""

MEANS_BY_REGION_LEVEL_SQL = f"""
WITH scores AS (
""" + "\nUNION ALL\n".join(f"""
  SELECT sg_uf_residencia AS s, co_municipio_residencia AS m, '{t}' AS test, nu_nota_{t} AS score
  FROM ({CURATED_EXAM_SQL})""" for t in TESTS) + """
), known AS (SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score)),
country AS (SELECT test, count(*) AS n, avg(score) AS mean_score, mean_score AS steady
            FROM known GROUP BY ALL),
state AS (SELECT k.*, (k.n * k.mean_score + 30 * c.steady) / (k.n + 30) AS steady
          FROM (SELECT s, test, count(*) AS n, avg(score) AS mean_score FROM known GROUP BY ALL) k
          JOIN country c USING (test)),
town AS (SELECT k.*, (k.n * k.mean_score + 30 * c.steady) / (k.n + 30) AS steady
         FROM (SELECT s, m, test, count(*) AS n, avg(score) AS mean_score FROM known GROUP BY ALL) k
         JOIN state c ON k.test = c.test AND k.s IS NOT DISTINCT FROM c.s)
SELECT 'country' AS level, NULL AS sg_uf_residencia, CAST(NULL AS BIGINT) AS co_municipio_residencia,
       test, n, mean_score, steady AS steady_mean FROM country
UNION ALL SELECT 'state', s, NULL, test, n, mean_score, steady FROM state
UNION ALL SELECT 'municipality', s, m, test, n, mean_score, steady FROM town
"""
