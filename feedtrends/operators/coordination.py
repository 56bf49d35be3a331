"""Accounts that keep spreading the same posts and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrends.operators.posts import post_columns


def spread_items(records: DataFrame) -> DataFrame:
    """What each account spread, as distinct ``user_id, item``.

    A retweet spreads the post it repeats; any other post spreads its links.
    """
    links = F.transform(F.filter("msg.entities.urls", lambda u: u["url"] != ""), lambda u: F.concat(F.lit("link "), u["url"]))
    items = (F.when(F.col("msg.retweeted_status").isNull(), links)
             .otherwise(F.array(F.concat(F.lit("post "), F.col("msg.retweeted_status.id").cast("string")))))
    posts = post_columns(records, {"user_id": F.col("msg.user.id"), "items": items}, distinct=False)
    return (posts.filter("user_id is not null").select("user_id", F.explode("items").alias("item"))
            .filter("item is not null").distinct())


def coordinated_accounts(items: DataFrame) -> DataFrame:
    """Pairs of accounts with at least two items in common: ``account_a, account_b, shared, similarity``.

    ``items`` has distinct rows of ``user_id, item``; an item that one account
    alone spread costs no more than its count. Each account leaves out its
    most widely spread item when accounts meet: of two items that a pair
    shares, the rarer one is left out by neither. So accounts that have only
    the same viral post in common do not become candidates by it.
    """
    items = items.checkpoint()
    spread = items.groupBy("item").agg(F.count("*").alias("accounts")).filter("accounts > 1")
    # Rare items come first; the item itself settles ties, so all accounts have one order.
    common = items.join(spread, "item").select("user_id", F.struct("accounts", "item").alias("item")).checkpoint()
    widest = common.groupBy("user_id").agg(F.max("item").alias("widest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rarer = common.join(widest, "user_id").filter("item < widest")

    a = rarer.select(F.col("user_id").alias("account_a"), F.col("widest").alias("widest_a"), "item")
    b = rarer.select(F.col("user_id").alias("account_b"), F.col("widest").alias("widest_b"), "item")
    pairs = (a.join(b, "item").filter("account_a < account_b")
             .groupBy("account_a", "account_b").agg(F.count("*").alias("met"), F.first("widest_a").alias("widest_a"),
                                                    F.first("widest_b").alias("widest_b")))
    # Of the two items left out, only the rarer one can be common to both.
    a_first = F.col("widest_a") <= F.col("widest_b")
    left_out = pairs.select("account_a", "account_b", "met", F.least("widest_a", "widest_b").alias("item"),
                            F.when(a_first, F.col("account_b")).otherwise(F.col("account_a")).alias("user_id"))
    counted = left_out.join(common.withColumn("also", F.lit(1)), ["user_id", "item"], "left")
    counted = counted.select("account_a", "account_b", (F.col("met") + F.coalesce("also", F.lit(0))).alias("shared")).filter("shared > 1")

    sizes = items.groupBy("user_id").agg(F.count("*").alias("n"))
    return (counted.join(sizes.select(F.col("user_id").alias("account_a"), F.col("n").alias("n_a")), "account_a")
            .join(sizes.select(F.col("user_id").alias("account_b"), F.col("n").alias("n_b")), "account_b")
            .select("account_a", "account_b", "shared", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity")))
