"""Whole-term keyword matching for message text.

A term matches, ignoring case, where neither neighbour is a letter, a digit of any script or
'_'. Terms are escaped literally, so 'Disney+' is the seven characters, and each term gets its
own bounds instead of ``\\b``, which fails next to a '+'. The left bound consumes the
preceding character rather than looking behind: Java's lookbehind steps back one UTF-16 unit
and would take the second half of a letter outside the Basic Multilingual Plane (such as
'𝐀') for a non-letter. Only whether a match exists is used, so consuming it is harmless.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHAR = r"[\p{L}\p{N}_]"


def term_pattern(terms: Sequence[str]) -> str:
    """Java regular expression that finds any of ``terms`` as a whole term, ignoring case."""
    alternatives = "|".join(re.escape(term) for term in terms)
    return f"(?iu)(?:^|[^\\p{{L}}\\p{{N}}_])(?:{alternatives})(?!{_WORD_CHAR})"


def mentions_any(text: Column, terms: Sequence[str]) -> Column:
    """True when ``text`` mentions at least one term; NULL text gives NULL."""
    return text.rlike(term_pattern(terms))


def matched_terms(text: Column, terms: Sequence[str]) -> Column:
    """Distinct canonical spellings of the terms ``text`` mentions, sorted by code point."""
    hits = [F.when(text.rlike(term_pattern([term])), F.lit(term)) for term in terms]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))
