"""Accounts, follower lists, timelines and links around the feed's posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.functions.text import lower_tokens, url_host, urls_expand
from feedtrends.operators.posts import post_columns

# Hops followed at most when expanding a short link.
MAX_HOPS = 10


def _non_empty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def resolve_screen_names(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill empty author and retweeted-author names from the account directory.

    ``posts`` has ``user_id``, ``screen_name``, ``rt_user_id`` and
    ``rt_screen_name``; a name that is null or empty is looked up by id.
    Works on a stream too (stream-static joins).
    """
    names = accounts.select("user_id", F.col("screen_name").alias("_dir_name"))
    rt_names = accounts.select(F.col("user_id").alias("rt_user_id"), F.col("screen_name").alias("_rt_dir_name"), F.lit(0).cast("long").alias("_spread"))
    # Most posts are no retweets; a second key keeps them from meeting in the task of the null id.
    spread = F.when(F.col("rt_user_id").isNull(), F.xxhash64(*posts.columns)).otherwise(0)
    joined = (posts.withColumn("_spread", spread).join(names, "user_id", "left")
              .join(rt_names, ["rt_user_id", "_spread"], "left").drop("_spread"))
    return (joined
            .withColumn("screen_name", F.coalesce(_non_empty(F.col("screen_name")), F.col("_dir_name")))
            .withColumn("rt_screen_name", F.when(
                F.col("rt_user_id").isNotNull() | F.col("rt_screen_name").isNotNull(),
                F.coalesce(_non_empty(F.col("rt_screen_name")), F.col("_rt_dir_name"))))
            .drop("_dir_name", "_rt_dir_name"))


def account_ids(accounts: DataFrame, screen_name: str) -> DataFrame:
    """User ids of accounts carrying exactly ``screen_name``."""
    return accounts.filter(F.col("screen_name") == screen_name).select(F.col("user_id").alias("account_id"))


def follow_ids(pages: DataFrame) -> DataFrame:
    """``crawl_id, account_id, direction, page, id``: one row per listed id."""
    return pages.select("crawl_id", "account_id", "direction", "page", F.explode("ids").alias("id"))


def list_followers(pages: DataFrame, accounts: DataFrame, screen_name: str,
                   direction: str = "followers") -> DataFrame:
    """Followers (or, with ``friends``, followees) of the named accounts that resolve to accounts."""
    owners = account_ids(accounts, screen_name)
    mine = pages.filter(F.col("direction") == direction).join(owners, "account_id", "left_semi")
    ids = follow_ids(mine).select("account_id", F.col("id").alias("other_id")).distinct()
    names = accounts.select(F.col("user_id").alias("other_id"), F.col("screen_name").alias("other_name"))
    return ids.join(names, "other_id").select("account_id", "other_id", "other_name")


def follow_totals(pages: DataFrame) -> DataFrame:
    """Distinct followers and followees per crawled account, unresolved ids included."""
    distinct_ids = follow_ids(pages).select("account_id", "direction", "id").distinct()
    counted = distinct_ids.groupBy("account_id").agg(
        F.count_if(F.col("direction") == "followers").alias("followers"),
        F.count_if(F.col("direction") == "friends").alias("friends"))
    # Accounts crawled only with empty pages still get a row.
    crawled = pages.select("account_id").distinct()
    return (crawled.join(counted, "account_id", "left")
            .select("account_id", F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends")))


def merge_follow_pages(pages: DataFrame) -> DataFrame:
    """Per crawl and page: ids first seen on that page, and distinct ids seen so far."""
    first_page = (follow_ids(pages).groupBy("crawl_id", "id").agg(F.min("page").alias("page")))
    new_per_page = first_page.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("new_ids"))
    page_rows = pages.select("crawl_id", "page", "account_id", "direction").dropDuplicates(["crawl_id", "page"])
    merged = page_rows.join(new_per_page, ["crawl_id", "page"], "left").withColumn(
        "new_ids", F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("crawl_id").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("crawl_id", "page", "account_id", "direction", "new_ids",
                         F.sum("new_ids").over(w).alias("seen"))


def timelines(records: DataFrame, accounts: DataFrame, favorites: DataFrame, pages: DataFrame,
              screen_name: str) -> DataFrame:
    """``timeline, post_id`` for the user, mentions, favourites and home timelines of an account.

    The feed is decoded once; each post is flagged by joins with the small
    per-account lists (the account's ids, its favourites, the authors it
    follows) and then emitted once per timeline it belongs to.
    """
    ids = account_ids(accounts, screen_name)
    mention = ("@" + screen_name).lower()
    posts = post_columns(records, {
        "post_id": F.col("msg.id"), "author_id": F.col("msg.user.id"),
        "is_mention": F.array_contains(lower_tokens(F.col("msg.text")), F.lit(mention))})
    posts = posts.filter(F.col("post_id").isNotNull()).select("post_id", "author_id", "is_mention")
    own = ids.select(F.col("account_id").alias("author_id"), F.lit(True).alias("is_user"))
    faved = (favorites.join(ids, favorites["user_id"] == ids["account_id"], "left_semi")
             .select("post_id", F.lit(True).alias("is_favorite")).distinct())
    friends = (follow_ids(pages.filter(F.col("direction") == "friends").join(ids, "account_id", "left_semi"))
               .select(F.col("id").alias("author_id")))
    home_authors = (friends.unionByName(ids.select(F.col("account_id").alias("author_id"))).distinct()
                    .select("author_id", F.lit(True).alias("is_home")))
    flagged = (posts.join(own, "author_id", "left").join(faved, "post_id", "left")
               .join(home_authors, "author_id", "left"))
    names = F.filter(F.array(
        F.when(F.col("is_user"), F.lit("user")), F.when(F.col("is_mention"), F.lit("mentions")),
        F.when(F.col("is_favorite"), F.lit("favorites")), F.when(F.col("is_home"), F.lit("home"))),
        lambda x: x.isNotNull())
    return flagged.select(F.explode(names).alias("timeline"), "post_id").distinct()


def timeline_page(records: DataFrame, page_size: int = 20, max_id: int | None = None) -> DataFrame:
    """Per author, the ``page_size`` largest post ids at or below ``max_id``, oldest first."""
    posts = post_columns(records, {"post_id": F.col("msg.id"), "user_id": F.col("msg.user.id")})
    posts = posts.filter(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    if max_id is not None:
        posts = posts.filter(F.col("post_id") <= max_id)
    ids = posts.select("user_id", "post_id").distinct()
    newest = Window.partitionBy("user_id").orderBy(F.col("post_id").desc())
    picked = ids.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= page_size)
    per_user = Window.partitionBy("user_id")
    return picked.select(
        "user_id", "post_id",
        (F.count(F.lit(1)).over(per_user) - F.col("_rn") + 1).cast("int").alias("position"),
        (F.min("post_id").over(per_user) - 1).alias("next_max_id"))


def _host(url: Column) -> Column:
    return url_host(url)


def follow_redirects(urls: DataFrame, redirects: DataFrame, allowed_hosts: list[str],
                     max_hops: int = MAX_HOPS) -> DataFrame:
    """``url, final_url, hops`` for distinct ``url`` values, following recorded redirects.

    A hop is taken while the current URL's host is allowed, it has a
    redirect with a target, fewer than ``max_hops`` hops were made and the
    target was not visited before. Each round joins only the unfinished URLs.
    """
    allowed = [h.lower() for h in allowed_hosts]
    moves = (redirects.filter(F.col("target").isNotNull() & _host(F.col("url")).isin(allowed))
             .select(F.col("url").alias("at"), F.col("target").alias("next")))
    moving = urls.select("url", F.col("url").alias("at"), F.array("url").alias("visited"))
    reached = moving.select("url", "at", F.lit(0).alias("hops"))
    for hop in range(1, max_hops + 1):
        moving = (moving.join(moves, "at").filter(~F.array_contains("visited", F.col("next")))
                  .select("url", F.col("next").alias("at"), F.array_append("visited", F.col("next")).alias("visited"))
                  .checkpoint())
        if moving.isEmpty():
            break
        reached = reached.unionByName(moving.select("url", "at", F.lit(hop).alias("hops")))
    return reached.groupBy("url").agg(F.max_by("at", "hops").alias("final_url"), F.max("hops").alias("hops"))


def link_rows(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, position, url`` for each link of each distinct post."""
    posts = post_columns(records, {"urls": urls_expand(F.col("msg.text"))})
    return posts.select("topic", "partition", "offset", "timestamp",
                        F.posexplode("urls").alias("position", "url"))


def expand_links(records: DataFrame, redirects: DataFrame, allowed_hosts: list[str]) -> DataFrame:
    """Every link of every post with its final destination and hop count.

    The narrow link rows are checkpointed once: they feed both the set of
    distinct URLs to resolve and the final join, and the feed is decoded once.
    """
    links = link_rows(records).checkpoint()
    resolved = follow_redirects(links.select("url").distinct(), redirects, allowed_hosts)
    return links.join(resolved, "url", "left").select(
        "topic", "partition", "offset", "timestamp", F.col("position").cast("int"), "url", "final_url", "hops")


def account_engagement(posts: DataFrame, favorites: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts of each author and the retweets, replies and favourites that they earned.

    ``posts`` has ``post_id, user_id, reply_to, retweet_of``, one row per post.
    Reactions are first counted for each target post, which takes much-liked
    posts apart before the shuffle, and then credited to its author.
    """
    kinds = ["retweets", "replies", "favorites"]

    def reactions(rows: DataFrame, target: str, kind: str) -> DataFrame:
        return (rows.filter(F.col(target).isNotNull())
                .select(F.col(target).alias("post_id"), *[F.lit(int(k == kind)).cast("long").alias(k) for k in kinds]))

    earned = (reactions(posts, "retweet_of", "retweets").unionByName(reactions(posts, "reply_to", "replies"))
              .unionByName(reactions(favorites.select("user_id", "post_id").distinct(), "post_id", "favorites"))
              .groupBy("post_id").agg(*[F.sum(k).alias(k) for k in kinds]))
    totals = (posts.filter("user_id is not null").select("post_id", "user_id").join(earned, "post_id", "left")
              .groupBy("user_id").agg(F.count("*").alias("posts"), *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds]))
    return totals.join(accounts.select("user_id", "screen_name"), "user_id", "left").select("user_id", "screen_name", "posts", *kinds)
