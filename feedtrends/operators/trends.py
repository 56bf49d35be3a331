"""Sliding-window leaderboards and term counts.

Every board covers ``(end - lookback, end]`` for ends on the epoch-aligned
grid of the refresh period. Rows are first counted per pane (one refresh
period, also right-closed), then each pane count is added to the boards that
contain it, so raw rows are never copied once per window. The top k per
board is a ``row_number`` filter that Spark plans as a group limit on both
sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrends.functions.messages import first_hashtag, hashtag_texts
from feedtrends.functions.text import lower_tokens
from feedtrends.functions.time import MICROS, ceil_to, floor_to, utc_date
from feedtrends.operators.posts import post_columns


def top_k(counts: DataFrame, group_cols: list[str], key_col: str, k: int,
          cnt_col: str = "cnt", rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` highest counts per group, ties by key ascending, with 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(cnt_col).desc(), F.col(key_col).asc())
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def pane_counts(terms: DataFrame, every_s: int, ts_col: str = "ts", key_col: str = "key") -> DataFrame:
    """Occurrences per key and right-closed pane ``(pane_end - every, pane_end]``."""
    return (terms.select(ceil_to(F.col(ts_col), every_s).alias("pane_end"), F.col(key_col))
            .groupBy("pane_end", key_col).agg(F.count(F.lit(1)).alias("cnt")))


def sliding_counts(terms: DataFrame, lookback_s: int, every_s: int, ts_col: str = "ts",
                   key_col: str = "key") -> DataFrame:
    """Occurrences per key for every window ``(end - lookback, end]`` with ``end`` on the ``every`` grid."""
    if lookback_s % every_s:
        raise ValueError("lookback must be a whole number of refresh periods")
    return sum_panes(pane_counts(terms, every_s, ts_col, key_col), lookback_s, every_s, key_col)


def sum_panes(panes: DataFrame, lookback_s: int, every_s: int, key_col: str = "key") -> DataFrame:
    """Window counts from pane counts ``pane_end, key, cnt``: each pane joins the windows holding it."""
    n = lookback_s // every_s
    spread = panes.select(F.col(key_col), F.col("cnt"), F.col("pane_end"),
                          F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    window_end = F.timestamp_micros(F.unix_micros("pane_end") + F.col("i").cast("bigint") * (every_s * MICROS))
    return spread.groupBy(window_end.alias("window_end"), F.col(key_col)).agg(F.sum("cnt").alias("cnt"))


def trend_board(terms: DataFrame, lookback_s: int, every_s: int, k: int,
                ts_col: str = "ts", key_col: str = "key") -> DataFrame:
    """Top ``k`` keys of each sliding window: ``window_end, key, cnt, rank``."""
    counts = sliding_counts(terms, lookback_s, every_s, ts_col, key_col)
    return top_k(counts, ["window_end"], key_col, k).select("window_end", key_col, "cnt", "rank")


def board_as_of(terms: DataFrame, as_of: Column, lookback_s: int, k: int,
                ts_col: str = "ts", key_col: str = "key") -> DataFrame:
    """One board for the interval ``(as_of - lookback, as_of]``."""
    lo = F.timestamp_micros(F.unix_micros(as_of) - lookback_s * MICROS)
    inside = terms.filter((F.col(ts_col) > lo) & (F.col(ts_col) <= as_of))
    counts = inside.groupBy(key_col).agg(F.count(F.lit(1)).alias("cnt"))
    # A single board: keep the k best with a top-k sort, then number those k rows.
    best = counts.orderBy(F.col("cnt").desc(), F.col(key_col).asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("cnt").desc(), F.col(key_col).asc())))
    return ranked.select(key_col, "cnt", "rank")


# ---------------------------------------------------------------- term extraction

def hashtag_terms(records: DataFrame, distinct: bool = True, all_tags: bool = False) -> DataFrame:
    """``ts, key``: the first hashtag of each post, lower-cased (every hashtag with ``all_tags``)."""
    if all_tags:
        posts = post_columns(records, {"tags": hashtag_texts()}, distinct)
        posts = posts.select("timestamp", F.explode("tags").alias("key")).withColumn("key", F.lower("key"))
    else:
        posts = post_columns(records, {"key": first_hashtag()}, distinct)
    return posts.filter(F.col("key").isNotNull()).select(F.col("timestamp").alias("ts"), "key")


def author_terms(records: DataFrame, distinct: bool = True) -> DataFrame:
    """``ts, key``: each post's screen name as written (null names give nothing)."""
    posts = post_columns(records, {"key": F.col("msg.user.screen_name")}, distinct)
    return posts.filter(F.col("key").isNotNull()).select(F.col("timestamp").alias("ts"), "key")


def token_rows(records: DataFrame, distinct: bool = True) -> DataFrame:
    """``topic, partition, offset, ts, token``: lower-cased tokens of each distinct post."""
    posts = post_columns(records, {"tokens": lower_tokens(F.col("msg.text"))}, distinct)
    return posts.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                        F.explode("tokens").alias("token"))


def word_terms(records: DataFrame, stop: DataFrame, distinct: bool = True) -> DataFrame:
    """``ts, key``: tokens that are not stop words (``stop`` has one column ``word``)."""
    toks = token_rows(records, distinct)
    kept = toks.join(stop, toks["token"] == stop["word"], "left_anti")
    return kept.select("ts", F.col("token").alias("key"))


def keyword_terms(records: DataFrame, watch: DataFrame, distinct: bool = True) -> DataFrame:
    """``ts, key``: tokens equal to a watch term (``watch`` has one column ``term``)."""
    toks = token_rows(records, distinct)
    terms = watch.select("term").distinct()
    hits = toks.join(terms, toks["token"] == terms["term"], "left_semi")
    return hits.select("ts", F.col("token").alias("key"))


def watch_list(watch_terms: DataFrame, list_name: str = "default") -> DataFrame:
    return watch_terms.filter(F.col("list_name") == list_name).select("term").distinct()


def all_terms(records: DataFrame, stop: DataFrame, watch: DataFrame, distinct: bool = True,
              extra: dict[str, Column] | None = None) -> DataFrame:
    """Every term occurrence of every distinct post, in one pass over the records.

    Columns: ``kind`` (hashtag, word, author, keyword), ``key``, ``ts``,
    ``topic``, ``partition``, ``offset``. Each post becomes one array of
    candidate terms that is exploded once; tokens are then looked up in a
    small table that flags stop words and watch terms, so a token can yield
    a word, a keyword, both or nothing. ``extra`` adds columns over ``msg``.
    """
    more = list(extra or {})
    posts = post_columns(records, {
        "hashtag": first_hashtag(),
        "author": F.col("msg.user.screen_name"),
        "tokens": lower_tokens(F.col("msg.text")),
        **(extra or {}),
    }, distinct)

    def term(kind: str, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    candidates = F.concat(F.array(term("hashtag", F.col("hashtag")), term("author", F.col("author"))),
                          F.transform("tokens", lambda t: term("token", t)))
    terms = (posts.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), *more,
                          F.explode(candidates).alias("t"))
             .select("topic", "partition", "offset", "ts", "t.kind", "t.key", *more)
             .filter(F.col("key").isNotNull()))
    lookup = (stop.select(F.col("word"), F.lit(True).alias("is_stop"), F.lit(False).alias("is_watch"))
              .unionByName(watch.select(F.col("term").alias("word"), F.lit(False).alias("is_stop"),
                                        F.lit(True).alias("is_watch")))
              .groupBy("word").agg(F.max("is_stop").alias("is_stop"), F.max("is_watch").alias("is_watch")))
    flagged = terms.join(lookup, (terms["kind"] == "token") & (terms["key"] == lookup["word"]), "left")
    token_kinds = F.filter(F.array(
        F.when(~F.coalesce(F.col("is_stop"), F.lit(False)), F.lit("word")),
        F.when(F.coalesce(F.col("is_watch"), F.lit(False)), F.lit("keyword"))), lambda x: x.isNotNull())
    kinds = F.when(F.col("kind") == "token", token_kinds).otherwise(F.array(F.col("kind")))
    return flagged.select(F.explode(kinds).alias("kind"), "key", "ts", "topic", "partition", "offset", *more)


def term_totals(terms: DataFrame) -> DataFrame:
    """All-time count, first and last time per ``(kind, key)``."""
    return terms.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def hashtag_bursts(uses: DataFrame, first_ts: Column, factor: int = 3, least: int = 5, baseline_h: int = 24) -> DataFrame:
    """Hours in which a key occurs at least ``least`` times and over ``factor`` times its hourly mean before.

    The mean covers the ``baseline_h`` hours before the hour, those without
    any use included. Hours that start less than that after ``first_ts``, the
    start of the feed, are not judged.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3600 * MICROS)).cast("long")
    counts = uses.groupBy(F.col("key").alias("hashtag"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-baseline_h, -1)
    start = F.col("hour") * (3600 * MICROS)
    return (counts.withColumn("prior_cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
            .filter((F.col("cnt") >= least) & (F.col("cnt") * baseline_h > F.col("prior_cnt") * factor)
                    & (start >= F.unix_micros(first_ts) + baseline_h * 3600 * MICROS))
            .select(F.timestamp_micros(start).alias("hour_start"), "hashtag", "cnt", "prior_cnt"))


def keyword_companions(records: DataFrame, stop: DataFrame, watch: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most strongly tied to each watch term by the log-likelihood ratio of sharing a post.

    Only posts that hold a watch term pair it with their other words, so the
    pairs grow with the length of those posts. Words count once per post.
    """
    tokens = F.array_distinct(lower_tokens(F.col("msg.text")))
    # Three counts read the posts; the checkpoint keeps it to one decode.
    posts = post_columns(records, {"tokens": tokens}).select("tokens").checkpoint()
    n = posts.count()

    def words(rows: DataFrame) -> DataFrame:
        return rows.withColumn("word", F.explode("tokens")).join(stop.select("word"), "word", "left_anti")

    terms = watch.select(F.col("term").alias("keyword")).distinct()
    with_keyword = posts.select("tokens", F.explode("tokens").alias("keyword")).join(terms, "keyword", "left_semi")
    pairs = words(with_keyword).filter("word != keyword").groupBy("keyword", "word").agg(F.count("*").alias("cnt"))
    totals = words(posts).groupBy("word").agg(F.count("*").alias("word_posts"))
    keyword_totals = with_keyword.groupBy("keyword").agg(F.count("*").alias("keyword_posts"))
    rows = pairs.join(totals, "word").join(keyword_totals, "keyword")

    both, a, b = (F.col(c).cast("double") for c in ("cnt", "keyword_posts", "word_posts"))

    def part(seen: Column, own: Column, other: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen * n / (own * other))).otherwise(0.0)

    score = 2 * (part(both, a, b) + part(a - both, a, n - b) + part(b - both, n - a, b) + part(n - a - b + both, n - a, n - b))
    scored = rows.filter(both * n > a * b).select("keyword", "word", "cnt", score.alias("score"))
    return top_k(scored, ["keyword"], "word", k, cnt_col="score")


# ---------------------------------------------------------------- keyword reports

def keyword_daily_sample(keywords: DataFrame, k: int = 6) -> DataFrame:
    """Counts in the hour before each midnight: ``window_end, keyword, cnt, rank``."""
    hour_end = ceil_to(F.col("ts"), 3600)
    at_midnight = keywords.withColumn("window_end", hour_end).filter(
        F.unix_micros("window_end") % (86_400 * MICROS) == 0)
    counts = at_midnight.groupBy("window_end", F.col("key").alias("keyword")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, ["window_end"], "keyword", k).select("window_end", "keyword", "cnt", "rank")


def keyword_hourly(keywords: DataFrame) -> DataFrame:
    """Occurrences per UTC clock hour ``[h, h + 1 hour)`` and keyword."""
    return (keywords.groupBy(floor_to(F.col("ts"), 3600).alias("hour_start"), F.col("key").alias("keyword"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def keyword_hourly_wide(hourly: DataFrame, terms: list[str]) -> DataFrame:
    """One row per hour, one count column per watch term (0 when unseen)."""
    wide = hourly.groupBy("hour_start").pivot("keyword", terms).agg(F.sum("cnt"))
    return wide.fillna(0, subset=terms)


def daily_top(rows: DataFrame, key_col: str, k: int, cnt_name: str = "cnt",
              ts_col: str = "ts") -> DataFrame:
    """Per UTC day of ``ts``, the ``k`` keys with most rows: ``day, key, cnt, rank``."""
    counts = rows.groupBy(utc_date(F.col(ts_col)).alias("day"), F.col(key_col)).agg(
        F.count(F.lit(1)).alias(cnt_name))
    return top_k(counts, ["day"], key_col, k, cnt_col=cnt_name).select("day", key_col, cnt_name, "rank")
