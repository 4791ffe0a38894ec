"""Decoding and matching of JSON messages; works on batch and streaming DataFrames alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.functions.keywords import matched_terms, mentions_any

# A JSON object starts with '{' after optional JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _single_object(payload: Column) -> Column:
    """True when nothing but white space follows the first JSON value of ``payload``.

    Spark's JSON parsers read the first value and ignore the rest, so '{"a":1} x' or two
    concatenated objects would pass a plain parse. Wrapped as ``[payload]`` the text must be
    an array of one element, and wrapped as ``{"w": payload}`` an object of one key. Trailing
    text slips through the first wrapper only if it starts with ']' and through the second
    only if it starts with '}', so passing both leaves nothing but white space after the
    value. Both checks are Spark's own streaming JSON parser, with no per-character Python.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    as_object = F.size(F.json_object_keys(F.concat(F.lit('{"w":'), payload, F.lit("}"))))
    return (as_array == 1) & (as_object == 1)


def _field(message: str, path: str, kind: str) -> Column:
    """The field at ``path`` if its JSON value is of the SQL type ``kind``, without conversion;
    else NULL. An empty list is a list of any kind."""
    value = F.try_variant_get(message, path, "variant")
    found = F.schema_of_variant(value)
    fits = found == kind.upper()
    if kind.startswith("array"):
        fits = fits | (found == "ARRAY<VOID>")
    return F.when(fits, F.try_variant_get(message, path, kind))


def decode_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``parsed`` (true when the payload is one JSON object), ``id`` (bigint), ``text``
    (unescaped), ``created_at`` (UTC timestamp), the author's ``screen_name``, ``user_id`` and
    ``followers_count``, the declared ``lang``, ``hashtags``, ``repost_count`` and, for a deletion
    notice, the ``withdrawn_id`` it names, each NULL when absent or unreadable.

    Parsing is Spark's own JSON-to-variant parser, done once per message; fields are then
    read from the variant without parsing again. Text after the first object (trailing
    garbage, a second object) makes the payload unparseable.
    """
    text = F.col(payload)
    return (
        df.withColumn("__v", F.try_parse_json(text))
        .withColumn(
            "parsed",
            F.coalesce(F.col("__v").isNotNull() & text.rlike(_OBJECT_START)
                       & _single_object(text), F.lit(False)),
        )
        .withColumn("__v", F.when(F.col("parsed"), F.col("__v")))
        .withColumn("id", F.try_variant_get("__v", "$.id", "bigint"))
        .withColumn("text", F.try_variant_get("__v", "$.text", "string"))
        .withColumn(
            "created_at", F.try_variant_get("__v", "$.created_at", "string").try_cast("timestamp")
        )
        .withColumn("screen_name", _field("__v", "$.user.screen_name", "string"))
        .withColumn("lang", _field("__v", "$.lang", "string"))
        .withColumn("user_id", _field("__v", "$.user.id", "bigint"))
        .withColumn("followers_count", _field("__v", "$.user.followers_count", "bigint"))
        .withColumn("hashtags", _field("__v", "$.entities.hashtags", "array<string>"))
        .withColumn("repost_count", _field("__v", "$.repost_count", "bigint"))
        .withColumn("withdrawn_id", _field("__v", "$.delete.status.id", "bigint"))
        .drop("__v")
    )


def track(decoded: DataFrame, terms: Sequence[str], with_terms: bool = False) -> DataFrame:
    """Decoded messages whose text mentions any term; optionally the ``terms`` found."""
    kept = decoded.where(F.col("parsed") & mentions_any(F.col("text"), terms))
    return kept.withColumn("terms", matched_terms(F.col("text"), terms)) if with_terms else kept


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object (empty keep-alives, truncated text)."""
    return decoded.where(~F.col("parsed"))
