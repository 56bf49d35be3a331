"""Decoding topic record values into typed feed messages.

A record value is UTF-8 JSON, compact or indented. It is parsed once with a
declared schema (no inference) into the ``msg`` struct; the columns below
derive the message type and the post fields from it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt"

_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("lang", T.StringType()),
])

_RETWEETED = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
])

_ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("indices", T.ArrayType(T.LongType())),
    ]))),
    T.StructField("urls", T.ArrayType(T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("expanded_url", T.StringType()),
        T.StructField("display_url", T.StringType()),
    ]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("indices", T.ArrayType(T.LongType())),
    ]))),
])

# Posts and control messages share one schema. `delete` and `limit` are kept
# as raw JSON text so that any non-null value is visible whatever its shape.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("user", _USER),
    T.StructField("retweeted_status", _RETWEETED),
    T.StructField("entities", _ENTITIES),
    T.StructField("lang", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("delete", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField("hangup", T.BooleanType()),
    T.StructField("timeout", T.BooleanType()),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

MESSAGE_TYPES = ("malformed", "post", "delete", "limit", "hangup", "timeout", "other")


def value_text(value: Column) -> Column:
    """The record value as a string; null when the bytes are not valid UTF-8."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def parse_message(text: Column) -> Column:
    """Parse JSON text into the ``MESSAGE_SCHEMA`` struct (permissive)."""
    return F.from_json(text, MESSAGE_SCHEMA,
                       {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE",
                                              "allowSingleQuotes": "false"})


def parse_author(text: Column) -> Column:
    """``user.screen_name`` as ``parse_message`` reads it, without the cost of the other fields.

    Text that is not one JSON object may give a name too.
    """
    return F.from_json(text, "user struct<screen_name string>", {"allowSingleQuotes": "false"})["user"]["screen_name"]


def is_json_object(text: Column, msg: Column) -> Column:
    """True when ``text`` is one JSON object.

    The parser flags both broken JSON and field type mismatches as corrupt;
    only for those rare rows is the text checked again for being an object.
    The parser also stops after the first object, so text must end with its
    closing brace (JSON white space aside): nothing may follow the object.
    Where braces meet as they do between two objects, or as one too many
    would, the text is read once more as the only element of a list.
    """
    blanks = F.lit(" \t\n\r")
    # Look at the last 64 characters only; the whole text is trimmed only
    # when those are all white space.
    tail = F.rtrim(F.substring(text, -64, 64), blanks)
    ends_with_object = tail.endswith("}") | ((F.length(tail) == 0) & F.rtrim(text, blanks).endswith("}"))
    # Few compact texts have white space behind a brace, so few are searched with the slower pattern.
    spaced = reduce(or_, [text.contains("}" + c) for c in " \t\n\v\f\r"])
    doubtful = text.contains("}{") | tail.endswith("}}") | (spaced & text.rlike(r"\}\s+[{}]"))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return (msg.isNotNull() & ends_with_object & F.when(doubtful, alone).otherwise(True)
            & F.when(msg[CORRUPT_FIELD].isNull(), F.lit(True))
               .otherwise(F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull()))


def with_messages(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``msg`` (the decoded object, null unless the value is a JSON object).

    Downstream code tests ``msg.text`` for posts and the control fields for
    notices; everything else in the record is carried through unchanged.
    The JSON is parsed and checked once per record: both results come out of
    one-element generators, so the optimizer cannot copy the work into a
    filter pushed below them (which would do it twice for every value).
    """
    text = value_text(F.col(value_col))
    parsed = F.inline(F.array(F.struct(text.alias("_json"), parse_message(text).alias("_msg"))))
    staged = records.select("*", parsed)
    # The parser also gives numbers, truth values, lists and objects as text; those that look so are read again.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("_json"), "$.text", "variant"))
    other = F.col("_msg.text").rlike(r"^(-?[0-9]|true$|false$|[\[{])") & (F.coalesce(kind, F.lit("")) != "STRING")
    msg = F.when(F.coalesce(other, F.lit(False)), F.col("_msg").withField("text", F.lit(None).cast("string"))
                 ).otherwise(F.col("_msg"))
    checked = F.when(is_json_object(F.col("_json"), F.col("_msg")), msg)
    return staged.select(*records.columns, F.inline(F.array(F.struct(checked.alias("msg")))))


def message_type(msg: Column | None = None) -> Column:
    """Label a decoded message; the first rule that applies wins."""
    msg = F.col("msg") if msg is None else msg
    return (F.when(msg.isNull(), "malformed")
            .when(msg["text"].isNotNull(), "post")
            .when(msg["delete"].isNotNull(), "delete")
            .when(msg["limit"].isNotNull(), "limit")
            .when(F.coalesce(msg["hangup"], F.lit(False)), "hangup")
            .when(F.coalesce(msg["timeout"], F.lit(False)), "timeout")
            .otherwise("other"))


def is_post(msg: Column | None = None) -> Column:
    """A post is a JSON object with a non-null string ``text``."""
    msg = F.col("msg") if msg is None else msg
    return msg["text"].isNotNull()


def deleted_post_id(msg: Column | None = None) -> Column:
    """``delete.status.id`` of a delete notice, else null."""
    msg = F.col("msg") if msg is None else msg
    return F.get_json_object(msg["delete"], "$.status.id").try_cast("bigint")


def hashtag_texts(msg: Column | None = None) -> Column:
    """Texts of ``entities.hashtags`` in order; empty when missing."""
    msg = F.col("msg") if msg is None else msg
    return F.coalesce(F.transform(msg["entities"]["hashtags"], lambda h: h["text"]),
                      F.array().cast("array<string>"))


def first_hashtag(msg: Column | None = None) -> Column:
    """The first hashtag's text, lower-cased; null when there is none."""
    msg = F.col("msg") if msg is None else msg
    return F.lower(F.get(msg["entities"]["hashtags"], 0)["text"])
