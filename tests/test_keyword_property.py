"""The keyword matcher against a brute-force scan, on random texts made up for the test."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from microlake.functions.codebooks import TRACKED_TERMS
from microlake.functions.keywords import matched_terms

PIECES = [
    "DisneyPlus", "disneyplus", "DISNEY+", "Disney+", "disney", "Disney", "+", "plus",
    "Pixar", "pixar", "PIXAR", "Pixár", "Avengers", "avengers", "AVENGERS", "StarWars",
    "starwars", "Star", "Wars", " ", "  ", "_", "#", "@", "(", ")", ".", ",", ":", "!", "-",
    "2", "٣", "²", "é", "ã", "ñ", "x", "Z", "ſ", "K", "🍿", "✨", "\n", "\t", "ι",
    "\U0001d400", "\U0001d7d8", "〇", "ǅ",
]


def _same_letter(a: str, b: str) -> bool:
    return a == b or a.upper() == b.upper() or a.lower() == b.lower()


def _is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def brute_terms(text: str) -> list:
    found = set()
    for term in TRACKED_TERMS:
        n = len(term)
        for start in range(len(text) - n + 1):
            window = text[start:start + n]
            if all(_same_letter(c, t) for c, t in zip(window, term)):
                before = text[start - 1] if start > 0 else None
                after = text[start + n] if start + n < len(text) else None
                if (before is None or not _is_word(before)) and (after is None or not _is_word(after)):
                    found.add(term)
                    break
    return sorted(found)


texts = st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    got = {r["i"]: r["t"] for r in df.select("i", matched_terms(F.col("text"), TRACKED_TERMS).alias("t")).collect()}
    for i, text in enumerate(batch):
        assert got[i] == brute_terms(text), text
