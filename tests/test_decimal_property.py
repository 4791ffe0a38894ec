"""Decimal-comma parsing against a hand-written parser, on random strings made up for the
test."""

from hypothesis import given, settings
from hypothesis import strategies as st

from microlake.functions.expressions import parse_decimal


def brute(text: str):
    t = text.strip(" ")
    sign = ""
    if t[:1] in ("+", "-"):
        sign, t = t[0], t[1:]
    if not t:
        return None
    separators = [c for c in t if c in ",."]
    if len(separators) > 1:
        return None
    whole, frac = t.split(separators[0]) if separators else (t, "")
    if not (whole + frac) or not all(c in "0123456789" for c in whole + frac):
        return None
    return float(sign + (whole or "0") + "." + (frac or "0"))


ALPHABET = list("0123456789") * 3 + [",", ".", " ", "+", "-", "N", "A", "e", "\t", "٣"]
texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=7).map("".join),
                 min_size=1, max_size=200)


@settings(max_examples=10, deadline=None)
@given(texts)
def test_parse_matches_hand_written_parser(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_decimal("t").alias("p")).collect()}
    for i, text in enumerate(batch):
        assert got[i] == brute(text), text
