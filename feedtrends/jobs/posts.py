"""Post-level jobs over the captured feed: decoding, text clean-up and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions import text as tx
from feedtrends.functions import time as tm
from feedtrends.operators import feed_reports as fr
from feedtrends.operators import posts as po
from feedtrends.plans import live_posts
from feedtrends.session import scratch_path
from feedtrends.sources.tables import read_feed

ID_COLS = ["topic", "partition", "offset"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir)


def decode_posts(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Typed posts; records that are not JSON objects go to a reject table."""
    posts, rejects = po.decode_posts(_feed(spark, data_dir))
    rejects.write.mode("overwrite").parquet(reject_path or scratch_path(spark, "decode-rejects"))
    return posts


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message type of every distinct record."""
    return po.classify_messages(_feed(spark, data_dir))


def _post_job(spark: SparkSession, data_dir: str, columns: dict) -> DataFrame:
    return po.post_columns(_feed(spark, data_dir), columns).select(*ID_COLS, *columns)


def canonical_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's full text, retweets rebuilt as ``RT @name: text``, line breaks escaped."""
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"),
                                       "canonical": tx.canonical_text(F.col("msg"))})


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with named and numeric HTML character references decoded in one pass."""
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"),
                                       "text_decoded": tx.decode_entities(F.col("msg.text"))})


def drop_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that are not replies, line breaks flattened and named entities decoded."""
    cleaned = tx.decode_entities(F.translate(F.col("msg.text"), "\n\r", "  "), numeric=False)
    rows = _post_job(spark, data_dir, {"post_id": F.col("msg.id"), "text": cleaned})
    return rows.filter(~F.col("text").startswith("@"))


def extract_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each post, as displayed and as cut for redirect expansion."""
    text = F.col("msg.text")
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"),
                                       "urls_display": tx.urls_display(text),
                                       "urls_expand": tx.urls_expand(text)})


def extract_tags_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag and mention spans of each post and its leading addressees."""
    text = F.col("msg.text")
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"),
                                       "tags": tx.spans_starting_with(text, "#"),
                                       "mentions": tx.spans_starting_with(text, "@"),
                                       "addressees": tx.leading_addressees(text)})


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's creation time as an instant."""
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"),
                                       "created": tm.parse_created_at(F.col("msg.created_at"))})


def format_local_time(spark: SparkSession, data_dir: str, zone: str = "Europe/Madrid") -> DataFrame:
    """Each post's creation time rendered in ``zone``."""
    parts = tm.local_time_parts(tm.parse_created_at(F.col("msg.created_at")), zone)
    return _post_job(spark, data_dir, {"post_id": F.col("msg.id"), **parts})


def search_posts(spark: SparkSession, data_dir: str,
                 terms: tuple[str, ...] = ("#glowfest", "zorblat")) -> DataFrame:
    """Posts holding every search term as a whole (case-insensitive) token."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms]).cast("array<string>")
    rows = po.post_columns(_feed(spark, data_dir), {
        "post_id": F.col("msg.id"), "toks": tx.lower_tokens(F.col("msg.text"))})
    return rows.filter(F.size(F.array_except(wanted, F.col("toks"))) == 0).select(*ID_COLS, "post_id")


def split_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text cut at spaces into parts of at most 140 characters, addressees repeated."""
    rows = po.post_columns(_feed(spark, data_dir), {"post_id": F.col("msg.id"), "text": F.col("msg.text")})
    rows = rows.filter(F.length("text") > 0)
    parts = rows.select("post_id", *ID_COLS, F.posexplode(tx.split_parts(F.col("text"))).alias("i", "part"))
    return parts.select("post_id", *ID_COLS, (F.col("i") + 1).alias("part_no"), "part")


def batch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with the end time of its 30-second consumer batch."""
    return fr.batch_stamp(_feed(spark, data_dir), 30)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered more than once."""
    return fr.duplicate_deliveries(_feed(spark, data_dir))


def live_posts_after_deletes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the post table at ``table`` (default: a new one) and return its live posts.

    The table keeps one copy per post id, and the ids that delete notices retracted.
    """
    live = live_posts.fold(spark, table or scratch_path(spark, "live-posts"), _feed(spark, data_dir))
    return live.select("post_id", "user_id", "screen_name", "text", "arrived")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly health of the captured feed."""
    return fr.feed_quality_report(_feed(spark, data_dir), 300)


def new_since_cursor(spark: SparkSession, data_dir: str, cursor: str = "2026-03-01 00:00:00") -> DataFrame:
    """Posts newer than the cursor and all earlier posts of their partition."""
    return fr.new_since_cursor(_feed(spark, data_dir), tm.utc_instant(cursor))


def mention_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 mentioned accounts per UTC day."""
    return fr.mention_trends(_feed(spark, data_dir), 10)


def top_retweeted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 retweeted originals per UTC day."""
    return fr.top_retweeted_posts(_feed(spark, data_dir), 10)


def render_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lines of every post in the one-line, verbose, JSON, link-only and log layouts."""
    text = tx.decode_entities(F.col("msg.text"))
    name = F.coalesce(F.col("msg.user.screen_name"), F.lit(""))
    log_lines = F.array_join(F.transform(F.split(F.col("msg.text"), "\r\n|\r|\n"),
                                         lambda line: F.concat(F.lit("    "), line)), "\n")
    reply = F.when(F.col("msg.in_reply_to_status_id").isNotNull(),
                   F.concat(F.lit("In-Reply-To: "), F.col("msg.in_reply_to_status_id").cast("string"),
                            F.lit("\n"))).otherwise(F.lit(""))
    layouts = {
        "oneline": F.concat(name, F.lit(" "), text),
        "verbose": F.format_string("-- %s (%s) on %s\n%s\n", name, F.coalesce(F.col("msg.user.location"), F.lit("")),
                                   F.coalesce(F.col("msg.created_at"), F.lit("")), text),
        "json": F.to_json(F.struct(
            F.col("msg.created_at").alias("created_at"), F.col("msg.id").alias("id"), text.alias("text"),
            F.col("msg.user").alias("user"), F.col("msg.entities").alias("entities"))),
        "urls": F.array_join(tx.urls_display(F.col("msg.text")), "\n"),
        "log": F.concat(name, F.lit(" "), F.col("msg.id").cast("string"), F.lit("\nDate: "),
                        F.coalesce(F.col("msg.created_at"), F.lit("")), F.lit("\n"), reply, F.lit("\n"),
                        log_lines, F.lit("\n")),
    }
    rows = po.post_columns(_feed(spark, data_dir), {
        "post_id": F.col("msg.id"),
        "rendered": F.array(*[F.struct(F.lit(k).alias("layout"), v.alias("line")) for k, v in layouts.items()]),
    })
    return rows.select(*ID_COLS, "post_id", F.inline("rendered"))
