"""Decoding and classifying topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrends.functions.messages import (hashtag_texts, is_post, message_type,
                                           with_messages)
from feedtrends.sources.topic import RECORD_ID, distinct_records

ENVELOPE_KEEP = ["topic", "partition", "offset", "timestamp"]


def decoded(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Envelope id and time plus the decoded ``msg`` struct, one row per input row."""
    cols = ENVELOPE_KEEP + [c for c in (extra or []) if c not in ENVELOPE_KEEP] + ["value"]
    return with_messages(records.select(*cols)).drop("value")


def post_columns(records: DataFrame, columns: dict[str, Column], distinct: bool = True,
                 extra: list[str] | None = None) -> DataFrame:
    """Posts with the envelope columns and the named expressions over ``msg``.

    With ``distinct`` (the default) each record id appears once; the copy
    chosen does not matter because copies are identical. The projection is
    narrowed before the de-duplication shuffle. ``records`` may already
    carry the decoded ``msg`` column, in which case it is not decoded again.
    """
    source = records if "msg" in records.columns else decoded(records, extra)
    posts = source.filter(is_post())
    projected = posts.select(*ENVELOPE_KEEP, *(extra or []),
                             *[expr.alias(name) for name, expr in columns.items()])
    return distinct_records(projected) if distinct else projected


def post_fields() -> dict[str, Column]:
    """The typed post columns of a decoded message."""
    return {
        "post_id": F.col("msg.id"),
        "created_at": F.col("msg.created_at"),
        "text": F.col("msg.text"),
        "user_id": F.col("msg.user.id"),
        "screen_name": F.col("msg.user.screen_name"),
        "hashtags": hashtag_texts(),
        "reply_to": F.col("msg.in_reply_to_status_id"),
        "retweet_of": F.col("msg.retweeted_status.id"),
    }


def decode_posts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed posts, and the rejects (records whose value is not one JSON object).

    Control messages (delete, limit, hang-up, timeout) are neither. Returns
    ``(posts, rejects)``; rejects carry topic, partition, offset and value.
    """
    staged = with_messages(records.select(*ENVELOPE_KEEP, "value"))
    posts = distinct_records(
        staged.filter(is_post()).select(*RECORD_ID, *[e.alias(n) for n, e in post_fields().items()]))
    rejects = distinct_records(staged.filter(F.col("msg").isNull()).select(*RECORD_ID, "value"))
    return posts, rejects


def classify_messages(records: DataFrame) -> DataFrame:
    """One row per distinct record with its ``message_type``."""
    return distinct_records(decoded(records).select(*RECORD_ID, message_type().alias("message_type")))
