"""Catalog conformance against a plain-Python version, on random catalogs and rows made up for
the test: repeated entries, names the table lacks, the excluded column, both types."""

from hypothesis import given, settings
from hypothesis import strategies as st

from microlake.operators.features import catalog_entries, conform

COLUMNS = ["a", "b", "c", "s", "t", "skip"]
DDL = "a int, b bigint, c int, s string, t string, skip bigint"
entry = st.tuples(st.sampled_from(COLUMNS + ["missing", "other"]), st.sampled_from(["Long", "String"]))
row = st.tuples(
    st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.sampled_from(["são", "mg", " sp", "N/A", "x y"])),
    st.one_of(st.none(), st.sampled_from(["a", "ç", ""])),
    st.one_of(st.none(), st.integers(0, 1)),
)


def expected(catalog, rows):
    seen, order = set(), []
    for name, kind in catalog:
        if name not in seen:
            seen.add(name)
            order.append((name, kind))
    kept = [(n, k) for n, k in order if n in COLUMNS and n != "skip"]
    out = []
    for r in rows:
        values = dict(zip(COLUMNS, r))
        conv = []
        for name, kind in kept:
            v = values[name]
            if kind == "Long":
                if v is None:
                    conv.append(-3)
                elif isinstance(v, int):
                    conv.append(v)
                else:
                    conv.append(int(v) if v.strip().lstrip("+-").isdigit() else -3)
            else:
                conv.append("N/A" if v is None else str(v).upper())
        out.append(tuple(conv))
    return [n for n, _ in kept], out


@settings(max_examples=10, deadline=None)
@given(st.lists(entry, min_size=1, max_size=10), st.lists(row, min_size=1, max_size=20))
def test_conform_matches_python(spark, catalog, rows):
    catalog_df = spark.createDataFrame(catalog, "coluna string, tipo string").coalesce(1)
    df = spark.createDataFrame(rows, DDL)
    out = conform(df, catalog_entries(catalog_df), exclude=["skip"])
    names, want = expected(catalog, rows)
    assert out.columns == names
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
