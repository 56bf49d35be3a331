"""Reports over decoded feed records: deliveries, deletions, quality and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.functions.messages import deleted_post_id, is_post, message_type
from feedtrends.functions.text import tokens
from feedtrends.functions.time import MICROS, ceil_to, floor_to, parse_created_at, utc_date
from feedtrends.operators.posts import decoded, post_columns
from feedtrends.operators.scans import chunked_running
from feedtrends.operators.trends import daily_top
from feedtrends.sources.topic import RECORD_ID, distinct_records

# Offsets per chunk of an order-dependent scan over one topic partition.
OFFSET_CHUNK = 1_000_000


def batch_stamp(records: DataFrame, interval_s: int = 30) -> DataFrame:
    """Stamp each distinct record with the end of its ``interval_s`` batch (right-closed)."""
    return distinct_records(records.select(*RECORD_ID, "timestamp")).withColumn(
        "batch_time", ceil_to(F.col("timestamp"), interval_s))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Post ids carried by two or more distinct records, with the time span of their arrivals."""
    posts = post_columns(records, {"post_id": F.col("msg.id")}).filter(F.col("post_id").isNotNull())
    return (posts.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .filter(F.col("deliveries") >= 2))


def post_and_delete_rows(records: DataFrame, fields: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct record and post id that it brings (``is_delete`` false) or deletes (true).

    A record that is a post and also carries a delete notice gives both rows.
    Besides ``post_id``, rows have the record's id and time (``arrived``), and
    posts the given ``fields`` of ``msg``: author and text by default.
    """
    fields = fields or {"user_id": F.col("msg.user.id"), "screen_name": F.col("msg.user.screen_name"), "text": F.col("msg.text")}

    def entry(applies: Column, post_id: Column, is_delete: bool) -> Column:
        return F.when(applies & post_id.isNotNull(), F.struct(post_id.alias("post_id"), F.lit(is_delete).alias("is_delete")))

    brings = F.array_compact(F.array(entry(is_post(), F.col("msg.id"), False),
                                     entry(F.col("msg").isNotNull(), deleted_post_id(), True)))
    rows = decoded(records).select(*RECORD_ID, F.col("timestamp").alias("arrived"), F.inline(brings),
                                   *[value.alias(name) for name, value in fields.items()])
    own = [F.when(~F.col("is_delete"), F.col(name)).alias(name) for name in fields]
    return distinct_records(rows.select(*RECORD_ID, "arrived", "post_id", "is_delete", *own))


def live_posts_from(rows: DataFrame) -> DataFrame:
    """Fold post and delete rows into live posts: first copy of each id, ids with a delete removed."""
    order = F.struct("arrived", "topic", "partition", "offset")
    fields = [c for c in rows.columns if c not in ("post_id", "is_delete", "arrived", *RECORD_ID)]
    post = F.struct(*fields, "arrived", *RECORD_ID)
    folded = rows.groupBy("post_id").agg(
        F.min_by(F.when(~F.col("is_delete"), post), F.when(~F.col("is_delete"), order)).alias("p"),
        F.max("is_delete").alias("deleted"))
    return folded.filter(~F.col("deleted") & F.col("p").isNotNull()).select("post_id", "p.*")


def live_post_links(records: DataFrame) -> DataFrame:
    """Live posts with their author and the posts that they answer or repeat: ``post_id, user_id, reply_to, retweet_of``."""
    fields = {"user_id": F.col("msg.user.id"), "reply_to": F.col("msg.in_reply_to_status_id"),
              "retweet_of": F.col("msg.retweeted_status.id")}
    return live_posts_from(post_and_delete_rows(records, fields)).select("post_id", *fields)


def merge_live_posts(live: DataFrame, deleted: DataFrame, records: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """Fold new records into a live-post table and its set of deleted ids.

    ``live`` has the columns of ``live_posts_from`` (post fields plus the
    record id of the kept copy); ``deleted`` has ``post_id``. Returns the new
    pair. Folding batches one by one gives the same table as one run over
    all records, because deleted ids are kept and remove later copies too.
    """
    # Both results read these rows; the checkpoint keeps it to one decode.
    rows = post_and_delete_rows(records).checkpoint()
    old_posts = live.select("post_id", F.lit(False).alias("is_delete"), "user_id", "screen_name", "text",
                            "arrived", "topic", "partition", "offset")
    old_deletes = deleted.select("post_id", F.lit(True).alias("is_delete"), *[
        F.lit(None).cast(t).alias(c) for c, t in [("user_id", "bigint"), ("screen_name", "string"),
                                                   ("text", "string"), ("arrived", "timestamp"),
                                                   ("topic", "string"), ("partition", "int"),
                                                   ("offset", "bigint")]])
    everything = rows.unionByName(old_posts).unionByName(old_deletes)
    all_deleted = everything.filter("is_delete").select("post_id").distinct()
    return live_posts_from(everything), all_deleted


def feed_quality_report(records: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Hourly counts of rows, distinct records, message types, retried and late posts.

    One decode pass: records are grouped by all their (identical) columns to
    count copies, a post's first offset comes from a window over its
    partition and id, and the hourly counts are one aggregation.
    """
    dec = decoded(records)
    created = parse_created_at(F.col("msg.created_at"))
    slim = dec.select(*RECORD_ID, "timestamp", message_type().alias("mtype"),
                      F.when(is_post(), F.col("msg.id")).alias("post_id"),
                      F.when(is_post(), created).alias("created"))
    per_record = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Records without a post id get a key of their own, so they never share a window group.
    same_post = Window.partitionBy("topic", "partition",
                                   F.coalesce(F.col("post_id"), -1 - F.col("offset")))
    flagged = per_record.withColumn("first_offset", F.min("offset").over(same_post))

    def is_type(name: str) -> Column:
        return F.col("mtype") == name

    late = (F.unix_micros("timestamp") - F.unix_micros("created")) > late_after_s * MICROS
    return (flagged.groupBy(floor_to(F.col("timestamp"), 3600).alias("hour_start"))
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(is_type("post")).alias("posts"),
                 F.count_if(is_type("delete")).alias("deletes"),
                 F.count_if(is_type("limit")).alias("limits"),
                 F.count_if(F.col("mtype").isin("hangup", "timeout", "other")).alias("other_objects"),
                 F.count_if(is_type("malformed")).alias("malformed"),
                 F.count_if(is_type("post") & F.col("post_id").isNotNull()
                            & (F.col("offset") > F.col("first_offset"))).alias("retried"),
                 F.count_if(is_type("post") & F.coalesce(late, F.lit(False))).alias("late")))


def new_since_cursor(records: DataFrame, cursor: Column) -> DataFrame:
    """Posts whose creation time is later than the cursor and every earlier post of their partition."""
    posts = post_columns(records, {"post_id": F.col("msg.id"),
                                   "created": parse_created_at(F.col("msg.created_at"))})
    # The scan reads its input twice (chunk summaries, then rows); a reliable
    # checkpoint of the narrow decoded posts keeps the JSON parse to one pass.
    return newer_than_seen(posts.filter(F.col("created").isNotNull()).checkpoint(), cursor)


def newer_than_seen(posts: DataFrame, cursor: Column) -> DataFrame:
    """Of decoded posts, those created after the cursor and after every earlier post of their partition."""
    scanned = chunked_running(posts, ["topic", "partition"],
                              F.floor(F.col("offset") / OFFSET_CHUNK), [F.col("offset")],
                              F.col("created"), "max", "seen_max", exclusive=True)
    bar = F.greatest(cursor, F.coalesce(F.col("seen_max"), cursor))
    return scanned.filter(F.col("created") > bar).select("topic", "partition", "offset", "post_id", "created")


def mention_rows(records: DataFrame) -> DataFrame:
    """``ts, mention``: tokens starting with '@', trailing ``:,.!?…`` removed, lower-cased."""
    posts = post_columns(records, {"toks": tokens(F.col("msg.text"))})
    toks = posts.select(F.col("timestamp").alias("ts"), F.explode("toks").alias("tok"))
    mention = F.lower(F.regexp_replace(F.col("tok"), "[:,.!?…]+$", ""))
    return (toks.filter(F.col("tok").startswith("@")).select("ts", mention.alias("mention"))
            .filter(F.col("mention") != "@"))


def mention_trends(records: DataFrame, k: int = 10) -> DataFrame:
    return daily_top(mention_rows(records), "mention", k)


def top_retweeted_posts(records: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` originals retweeted most, with the first retweet's author name."""
    rts = post_columns(records, {"original_id": F.col("msg.retweeted_status.id"),
                                 "author": F.col("msg.retweeted_status.user.screen_name")})
    rts = rts.filter(F.col("original_id").isNotNull())
    order = F.struct("timestamp", "topic", "partition", "offset")
    counts = rts.groupBy(utc_date(F.col("timestamp")).alias("day"), "original_id").agg(
        F.count(F.lit(1)).alias("retweets"),
        F.min_by(F.col("author"), order).alias("original_author"))
    w = Window.partitionBy("day").orderBy(F.col("retweets").desc(), F.col("original_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "original_id", "original_author", "retweets", "rank"))
