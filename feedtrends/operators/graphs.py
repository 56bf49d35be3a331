"""Iterative jobs over links between posts and between accounts.

Every round reads what the one before it stored with ``checkpoint()``, so
plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reply_threads(posts: DataFrame) -> DataFrame:
    """The thread of each post: ``post_id, root_id, depth, thread_posts``.

    ``posts`` has ``post_id`` (unique) and ``reply_to``. The root is the last
    id on the way from answer to answered post, whether or not that post is in
    the table. Where the way runs into a circle, the root is its smallest id.
    """
    links = posts.select("post_id", F.col("reply_to").alias("parent_id"))
    known = links.select(F.col("post_id").alias("parent_id"), F.lit(True).alias("known"))
    # Most posts answer nothing: only answers look for the post they answer.
    answers = links.filter("parent_id is not null").join(known, "parent_id", "left")
    starts = links.filter("parent_id is null").select("post_id", F.col("post_id").alias("root_id"), F.lit(0).alias("depth"))
    ends = answers.filter("known is null").select("post_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth"))
    open_links = answers.filter("known").select("post_id", "parent_id").checkpoint()
    placed, circling = _climbed(starts.unionByName(ends).checkpoint(), open_links)
    if circling:
        lost = open_links.join(circling[0].select("post_id"), "post_id", "left_semi").checkpoint()
        roots = _circle_roots(lost)
        cut = roots.select("post_id", F.col("post_id").alias("root_id"), F.lit(0).alias("depth")).checkpoint()
        placed = placed.unionByName(_climbed(cut, lost.join(roots, "post_id", "left_anti").checkpoint())[0])
    sizes = placed.groupBy("root_id").agg(F.count("*").alias("thread_posts"))
    return placed.join(sizes, "root_id").select("post_id", "root_id", "depth", "thread_posts")


def _climbed(placed: DataFrame, links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Place every post from which parents lead to a placed one; the rest, if any, leads into circles.

    Each round doubles the steps that open posts look ahead, so chains of any length take few rounds.
    """
    done = [placed]
    ahead = links.select("post_id", F.col("parent_id").alias("at"), F.lit(1).alias("steps"))
    span = 1
    while not ahead.isEmpty():
        places = reduce(DataFrame.unionByName, done).select(F.col("post_id").alias("at"), "root_id", "depth")
        further = ahead.select(F.col("post_id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"))
        targets = places.unionByName(further, allowMissingColumns=True)
        looked = ahead.join(targets, "at").checkpoint()
        found = looked.filter("root_id is not null").select("post_id", "root_id", (F.col("steps") + F.col("depth")).alias("depth"))
        done.append(found)
        # A deeper post would have one among its ancestors that was placed just now at the greatest depth in reach.
        deepest = found.agg(F.max("depth")).first()[0]
        ahead = looked.filter("root_id is null").select("post_id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"))
        if deepest is None or deepest < span:
            return reduce(DataFrame.unionByName, done), [] if ahead.isEmpty() else [ahead]
        span *= 2
    return reduce(DataFrame.unionByName, done), []


def _circle_roots(links: DataFrame) -> DataFrame:
    """The smallest post of each circle, where every parent is itself in ``links``."""
    ahead = links.select("post_id", F.col("parent_id").alias("at"), F.col("parent_id").alias("least"))
    for _ in range(links.count().bit_length()):
        further = ahead.select(F.col("post_id").alias("at"), F.col("at").alias("next"), F.col("least").alias("later"))
        ahead = ahead.join(further, "at").select("post_id", F.col("next").alias("at"),
                                                 F.least("least", "later").alias("least")).checkpoint()
    # A post that meets itself, and nothing smaller, on its way lies on a circle.
    return ahead.filter("least = post_id").select("post_id").checkpoint()


def influence(accounts: DataFrame, retweets: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Scores of accounts that pass their weight on to those they retweet: ``user_id, score``, in sum 1.

    ``accounts`` has ``user_id`` (unique), ``retweets`` has ``source, target,
    weight``. An account gives ``damping`` of its score to others in
    proportion to the weights; the remainder, and all of those who retweet
    nobody, goes to every account alike. That common share is the same for
    everyone, so scores are found as multiples of it and scaled at the end.
    Rounds end when no score changes by more than ``tolerance`` of itself.
    """
    given = retweets.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = (retweets.join(given, "source")
              .select("source", "target", (damping * F.col("weight") / F.col("given")).alias("share")).checkpoint())
    # Accounts that nobody retweets keep the common share; only the others change from round to round.
    targets = shares.select(F.col("target").alias("source")).distinct()
    fixed = shares.join(targets, "source", "left_anti").select("target", "share")
    moving = shares.join(targets, "source", "left_semi").checkpoint()
    base = (fixed.unionByName(targets.select(F.col("source").alias("target"), F.lit(1.0).alias("share")))
            .groupBy("target").agg(F.sum("share").alias("share")).checkpoint())
    scores = base.select(F.col("target").alias("source"), F.col("share").alias("score"))
    change = 1.0
    while change > tolerance:
        passed = moving.join(scores, "source").select("target", (F.col("share") * F.col("score")).alias("share"), F.lit(0.0).alias("before"))
        before = scores.select(F.col("source").alias("target"), F.lit(0.0).alias("share"), F.col("score").alias("before"))
        new = (base.withColumn("before", F.lit(0.0)).unionByName(passed).unionByName(before)
               .groupBy(F.col("target").alias("source")).agg(F.sum("share").alias("score"), F.sum("before").alias("before")).checkpoint())
        change = new.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
        scores = new.select("source", "score")
    raw = accounts.join(scores.withColumnRenamed("source", "user_id"), "user_id", "left").select("user_id", F.coalesce("score", F.lit(1.0)).alias("score"))
    total = raw.agg(F.sum("score")).first()[0]
    return raw.select("user_id", (F.col("score") / F.lit(total)).alias("score"))


def retweet_links(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts seen in ``posts`` (``post_id, user_id, rt_user_id``), and how often each retweets another.

    A post counts once however often it was delivered; retweets of oneself do not count.
    """
    accounts = (posts.select("user_id").unionByName(posts.select(F.col("rt_user_id").alias("user_id")))
                .filter("user_id is not null").distinct())
    links = (posts.filter("post_id is not null and user_id != rt_user_id").select("user_id", "rt_user_id", "post_id").distinct()
             .groupBy(F.col("user_id").alias("source"), F.col("rt_user_id").alias("target")).agg(F.count("*").alias("weight")))
    return accounts, links
