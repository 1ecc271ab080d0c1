"""JSON message encoding and decoding for the topics, with exact 64-bit ids.

Decoding reads every field as text (a JSON number arrives as its JSON text) and converts
``tweet_id`` to a 64-bit integer only when that text is a plain integer, so ids above 2^53
never pass through a double. Bytes that are not valid UTF-8 decode to nothing, as do empty,
truncated or non-object values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration import schemas

INTEGER_TEXT = r"^-?[0-9]+\z"


def value_text(value: Column | str = "value") -> Column:
    """Message bytes as text; NULL when they are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _exact_numbers(text: Column) -> Column:
    """JSON text with numbers that have a fraction or exponent written as strings.

    Spark's parser would rewrite them: 1.50 as 1.5. The pattern walks over strings and
    everything else between two numbers, and stops where a number can't be a value.
    """
    other = r'(?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
    number = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?"
    quoted = F.regexp_replace(text, rf"(?s)\G({other})({number})(?=\s*[,}}\]])", '$1"$2"')
    return F.when(text.rlike(r"[:\[,]\s*-?[0-9]+[.eE]"), quoted).otherwise(text)


def _message_objects(value: Column | str, fields: list[str]) -> Column:
    """The message as an array of one struct of ``fields``, all as text; the struct may be NULL.

    Field names are matched exactly (``Language`` is not ``language``) and extra fields are
    ignored. Spark's parser stops after the first value of a text, so the text is read as
    the first element of an array that a marker ends. The message is one valid object only
    if it and the marker are all that the array holds. The marker depends on the text, so no
    message can imitate it.
    """
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*fields, "_end"]]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = value_text(value)
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), _exact_numbers(text), F.lit(',{"_end":"'), mark, F.lit('"}]'))

    def only_object(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == mark)
        return F.when(whole, F.get(found, F.lit(0)))

    # Inside the array, the parsed text has a name and is computed once for all its uses.
    return F.transform(F.array(F.from_json(listed, schema, strict)), only_object)


def exact_long(text: Column) -> Column:
    """A JSON integer or decimal digit string as BIGINT, converted exactly; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decode_tweet_messages(
    messages: DataFrame, keep: list[str] | None = None, fields: list[str] = schemas.TWEET_MESSAGE_FIELDS
) -> DataFrame:
    """Add the decoded post fields (``tweet_id`` as BIGINT) to raw topic rows.

    ``keep`` lists the message columns to carry along (default: partition, offset, timestamp).
    All fields are NULL unless the value is one valid JSON object. Each message is parsed
    once, however often its fields are used later.
    """
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    parsed = messages.select(*keep, F.inline_outer(_message_objects("value", fields)))
    return parsed.select(*keep, *[exact_long(F.col(f)).alias(f) if f == "tweet_id" else F.col(f) for f in fields])


def message_language(value: Column | str = "value") -> Column:
    """Only the ``language`` field of a message."""
    return F.get(_message_objects(value, ["language"]), F.lit(0))["language"]


def message_tweet_id(value: Column | str = "value") -> Column:
    """Only the exact ``tweet_id`` of a message, NULL when the message names no valid id."""
    # A lone element, so that the field is computed once for the check and the conversion.
    ids = F.transform(_message_objects(value, ["tweet_id"]), lambda m: exact_long(m["tweet_id"]))
    return F.get(ids, F.lit(0))


def encode_json(*cols: str | Column) -> Column:
    """UTF-8 JSON object of the given columns; NULL fields are written as ``null``.

    Longs are written with all their digits, so 64-bit ids survive a round trip.
    """
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def encode_tweet_message(df: DataFrame) -> DataFrame:
    """One ``tweets`` message per row: ``tweet_id`` and its JSON ``value``."""
    return df.select("tweet_id", encode_json("tweet_id", "tweet", "date_time", "language").alias("value"))
