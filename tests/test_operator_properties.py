"""Operators against brute-force Python versions, on random small rows with NULLs, NaN and
repeats (all made up for the test)."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from microlake.operators import aggregates as A
from microlake.operators import profiles as P
from microlake.operators import relational as R
from microlake.operators.features import center

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "ã"])),
    st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 10.0, float("nan")])),
)
rows = st.lists(row, min_size=0, max_size=40)
DDL = "k int, s string, v double"


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _canon(r):
    return tuple(_key(v) for v in r)


def _known(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


@settings(max_examples=12, deadline=None)
@given(rows)
def test_distinct_and_conflicts(spark, data):
    df = spark.createDataFrame(data, DDL)
    got = Counter(_canon(r) for r in R.distinct_rows(df).collect())
    assert got == Counter(set(_canon(r) for r in data))
    copies = Counter(_canon(r) for r in data)
    per_key = defaultdict(lambda: [0, 0])
    for r, n in copies.items():
        per_key[r[0]][0] += n
        per_key[r[0]][1] += 1
    want = {k: (n, v) for k, (n, v) in per_key.items() if v >= 2}
    conflicts = {r["k"]: (r["n_rows"], r["n_versions"]) for r in P.conflicting_keys(df, "k").collect()}
    assert conflicts == want


@settings(max_examples=12, deadline=None)
@given(rows)
def test_means_filters_and_centring(spark, data):
    df = spark.createDataFrame(data, DDL)
    groups = defaultdict(list)
    for k, s, v in data:
        groups[s].append(v)
    got = {r["s"]: (r["n"], r["m"]) for r in A.grouped_means(df, ["s"], {"v": "m"}).collect()}
    assert set(got) == set(groups)
    for s, values in groups.items():
        known = [v for v in values if _known(v)]
        n, m = got[s]
        assert n == len(values)
        assert (m is None) if not known else m == pytest.approx(sum(known) / len(known))
    kept = sorted(map(_canon, R.where_between(df, {"k": (0, 3), "v": (-1.0, None)}).collect()), key=str)
    want = sorted((_canon(r) for r in data if r[0] is not None and 0 < r[0] < 3
                   and _known(r[2]) and r[2] > -1.0), key=str)
    assert kept == want
    known_rows = df.where("v IS NOT NULL AND NOT isnan(v)")
    centred = [r["c"] for r in center(known_rows, "v", "c").collect()]
    if centred:
        assert sum(centred) == pytest.approx(0.0, abs=1e-9)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_value_counts_and_code_quality(spark, data):
    df = spark.createDataFrame(data, DDL)
    counts = {(r["k"], r["label_column"], r["label"]): r["n"]
              for r in P.value_counts(df, ["k"], ["s"]).collect()}
    assert counts == dict(Counter((k, "s", s) for k, s, _ in data))
    report = P.code_quality(df, {"k": {0: "zero", 1: "one"}}).collect()
    assert len(report) == 1
    r = report[0]
    ks = [k for k, _, _ in data]
    assert (r["n_rows"], r["n_null"], r["n_valid"], r["n_unknown"]) == (
        len(ks), ks.count(None), sum(k in (0, 1) for k in ks), sum(k in (2, 3) for k in ks))
