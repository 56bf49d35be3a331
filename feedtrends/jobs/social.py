"""Jobs over accounts, follower crawls, favourites, redirects and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrends.functions.text import url_host
from feedtrends.functions.time import utc_date
from feedtrends.operators import archive as ar
from feedtrends.operators import coordination
from feedtrends.operators import graphs
from feedtrends.operators import social as so
from feedtrends.operators.feed_reports import live_post_links, post_and_delete_rows
from feedtrends.operators.posts import post_columns
from feedtrends.operators.trends import all_terms, top_k, watch_list
from feedtrends.plans import name_history, purge
from feedtrends.session import scratch_path
from feedtrends.sources.lexicon import trend_stop_words
from feedtrends.sources.tables import read_feed, read_table, weekly_loads

ACCOUNT = "Feedwire_Relay"
# Link shorteners whose redirects are followed.
ALLOWED_HOSTS = ["sho.example", "lnk.example"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "feed_records":
        return read_feed(spark, data_dir)
    return read_table(spark, data_dir, name)


def resolve_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and retweeted-author names, filled from the directory when missing."""
    posts = post_columns(_t(spark, data_dir, "feed_records"), {
        "post_id": F.col("msg.id"), "user_id": F.col("msg.user.id"),
        "screen_name": F.col("msg.user.screen_name"),
        "rt_user_id": F.col("msg.retweeted_status.user.id"),
        "rt_screen_name": F.col("msg.retweeted_status.user.screen_name")})
    resolved = so.resolve_screen_names(posts, _t(spark, data_dir, "accounts"))
    return resolved.select("topic", "partition", "offset", "post_id", "user_id", "screen_name",
                           "rt_user_id", "rt_screen_name")


def list_followers(spark: SparkSession, data_dir: str, screen_name: str = ACCOUNT,
                   direction: str = "followers") -> DataFrame:
    return so.list_followers(_t(spark, data_dir, "follow_pages"), _t(spark, data_dir, "accounts"),
                             screen_name, direction)


def follow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.follow_totals(_t(spark, data_dir, "follow_pages"))


def merge_follow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.merge_follow_pages(_t(spark, data_dir, "follow_pages"))


def select_timeline(spark: SparkSession, data_dir: str, screen_name: str = ACCOUNT) -> DataFrame:
    return so.timelines(_t(spark, data_dir, "feed_records"), _t(spark, data_dir, "accounts"),
                        _t(spark, data_dir, "favorites"), _t(spark, data_dir, "follow_pages"), screen_name)


def timeline_page(spark: SparkSession, data_dir: str, page_size: int = 20,
                  max_id: int | None = None) -> DataFrame:
    return so.timeline_page(_t(spark, data_dir, "feed_records"), page_size, max_id)


def expand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post link with its final destination after recorded redirects."""
    rows = so.expand_links(_t(spark, data_dir, "feed_records"), _t(spark, data_dir, "redirects"), ALLOWED_HOSTS)
    return rows.drop("timestamp")


def link_host_trends(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Daily top destination hosts of shared links."""
    rows = so.expand_links(_t(spark, data_dir, "feed_records"), _t(spark, data_dir, "redirects"), ALLOWED_HOSTS)
    hosts = rows.select(utc_date(F.col("timestamp")).alias("day"), url_host(F.col("final_url")).alias("host"))
    hosts = hosts.filter(F.col("host").isNotNull())
    counts = hosts.groupBy("day", "host").agg(F.count(F.lit(1)).alias("links"))
    return top_k(counts, ["day"], "host", k, cnt_col="links").select("day", "host", "links", "rank")


def archive_import(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Archive files back into ``owner, post_id, text``; rejected lines kept per owner."""
    rows, rejects = ar.archive_import(_t(spark, data_dir, "archive_lines"))
    rejects.write.mode("overwrite").parquet(reject_path or scratch_path(spark, "archive-rejects"))
    return rows


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    old, _ = ar.archive_import(_t(spark, data_dir, "archive_lines"))
    owners = old.select("owner").distinct()
    new = ar.feed_archive_posts(_t(spark, data_dir, "feed_records"), owners)
    return ar.archive_upsert(old, new)


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives merged with the owners' feed posts, new ids flagged."""
    return _merged(spark, data_dir)


def archive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.archive_totals(_merged(spark, data_dir))


def archive_refresh(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load, merge, rewrite one archive file per owner and report totals.

    Writes ``files/`` (one text file per owner), ``totals/`` and
    ``rejects/`` below ``out_path``; returns the rewritten file lines.
    """
    base = out_path or scratch_path(spark, "archive-refresh")
    old, rejects = ar.archive_import(_t(spark, data_dir, "archive_lines"))
    new = ar.feed_archive_posts(_t(spark, data_dir, "feed_records"), old.select("owner").distinct())
    merged = ar.archive_upsert(old, new)
    merged.write.mode("overwrite").parquet(f"{base}/merged")
    merged = spark.read.parquet(f"{base}/merged")
    lines = ar.archive_file_lines(merged)
    ar.write_archive_files(lines, f"{base}/files")
    ar.archive_totals(merged).write.mode("overwrite").parquet(f"{base}/totals")
    rejects.write.mode("overwrite").parquet(f"{base}/rejects")
    return lines


def account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of each author, and the retweets, replies and favourites they earned."""
    # Posts are read as reactions and as their targets: one decode for both.
    posts = live_post_links(_t(spark, data_dir, "feed_records")).checkpoint()
    return so.account_engagement(posts, _t(spark, data_dir, "favorites"), _t(spark, data_dir, "accounts"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversation that each post belongs to, its depth there and the conversation's size."""
    posts = live_post_links(_t(spark, data_dir, "feed_records")).select("post_id", "reply_to").checkpoint()
    return graphs.reply_threads(posts)


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by the influence of those who retweet them."""
    posts = post_columns(_t(spark, data_dir, "feed_records"), {
        "post_id": F.col("msg.id"), "user_id": F.col("msg.user.id"), "rt_user_id": F.col("msg.retweeted_status.user.id")})
    accounts, retweets = graphs.retweet_links(posts.select("post_id", "user_id", "rt_user_id").checkpoint())
    return graphs.influence(accounts, retweets)


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that keep spreading the same posts and links, a sign of a campaign."""
    return coordination.coordinated_accounts(coordination.spread_items(_t(spark, data_dir, "feed_records")))


def account_name_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every account's screen names with the time in which each was used, loaded week by week."""
    path = path or scratch_path(spark, "name-history")
    for week, records in weekly_loads(spark, data_dir):
        name_history.add_sightings(records, path, week)
    return name_history.name_history(spark, path)


def purge_deleted_posts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Remove deleted posts from stored terms, archives and favourites, and report what was removed."""
    feed = _t(spark, data_dir, "feed_records")
    stop, watch = trend_stop_words(_t(spark, data_dir, "stop_lexicon")), watch_list(_t(spark, data_dir, "watch_terms"))
    stores = {"terms": all_terms(feed, stop, watch, extra={"post_id": F.col("msg.id")}).checkpoint(),
              "archived": ar.archive_import(_t(spark, data_dir, "archive_lines"))[0],
              "favorites": _t(spark, data_dir, "favorites")}
    deleted = post_and_delete_rows(feed).filter("is_delete").select("post_id")
    return purge.purge(stores, deleted, path or scratch_path(spark, "purged"))
