"""DuckDB SQL stating the results of the trend reports, used to test them.

Each constant is one query over the capture tables registered as views
under their own names. The shared prefix decodes distinct records into
posts: UTF-8 JSON objects with a string ``text``.
"""

# Python's str.split() white space, as an RE2 class.
WHITESPACE_RE2 = r"\t-\r\x1c-\x20\x{85}\p{Z}"

POSTS_CTE = r"""
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", "timestamp" AS ts, key, value
    FROM feed_records
), dec AS (
    SELECT *, try(decode(value)) AS j FROM rec
), posts AS (
    SELECT topic, "partition", "offset", ts, j
    FROM dec
    WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.text') = 'VARCHAR'
), toks AS (
    SELECT topic, "partition", "offset", ts,
           unnest(regexp_extract_all(lower(json_extract_string(j, '$.text')),
                                     '[^""" + WHITESPACE_RE2 + r"""]+')) AS token
    FROM posts
), stop AS (
    SELECT DISTINCT lower(regexp_replace(replace(word, chr(65279), ''),
                   '^[""" + WHITESPACE_RE2 + r"""]+|[""" + WHITESPACE_RE2 + r"""]+$', '', 'g')) AS word
    FROM stop_lexicon WHERE lang IN ('en', 'es')
    UNION SELECT 'rt'
), watch AS (
    SELECT DISTINCT term FROM watch_terms WHERE list_name = 'default'
)
"""


def _board(terms_sql: str, key: str, every_us: int, n: int, k: int) -> str:
    return POSTS_CTE + f"""
, terms AS ({terms_sql})
, panes AS (
    SELECT ((epoch_us(ts) - 1) // {every_us} + 1) * {every_us} AS pane_us, key, count(*) AS c
    FROM terms WHERE key IS NOT NULL GROUP BY ALL
), win AS (
    SELECT pane_us + i * {every_us} AS end_us, key, sum(c)::BIGINT AS cnt
    FROM panes, range(0, {n}) t(i) GROUP BY ALL
), ranked AS (
    SELECT end_us, key, cnt,
           row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, key) AS rank
    FROM win
)
SELECT to_timestamp(end_us // 1000000) AS window_end, key AS {key}, cnt, rank::INTEGER AS rank
FROM ranked WHERE rank <= {k}
"""


TRENDING_HASHTAGS_SQL = _board(
    "SELECT ts, lower(json_extract_string(j, '$.entities.hashtags[0].text')) AS key FROM posts",
    "hashtag", 600_000_000, 6, 10)

TRENDING_WORDS_SQL = _board(
    "SELECT ts, token AS key FROM toks WHERE token NOT IN (SELECT word FROM stop)",
    "word", 600_000_000, 6, 10)

TOP_PARTICIPANTS_SQL = _board(
    "SELECT ts, json_extract_string(j, '$.user.screen_name') AS key FROM posts",
    "screen_name", 3_600_000_000, 12, 10)

TRENDING_WORDS_AS_OF_SQL = POSTS_CTE + """
, counts AS (
    SELECT token AS word, count(*) AS cnt FROM toks
    WHERE token NOT IN (SELECT word FROM stop)
      AND ts > TIMESTAMPTZ '2026-03-09 11:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-09 12:00:00+00'
    GROUP BY ALL
), ranked AS (
    SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank FROM counts
)
SELECT word, cnt, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
"""

KEYWORD_HOURLY_SQL = POSTS_CTE + """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, token AS keyword, count(*) AS cnt
FROM toks WHERE token IN (SELECT term FROM watch)
GROUP BY ALL
"""

KEYWORD_DAILY_SAMPLE_SQL = POSTS_CTE + """
, hits AS (
    SELECT ((epoch_us(ts) - 1) // 3600000000 + 1) * 3600000000 AS end_us, token AS keyword
    FROM toks WHERE token IN (SELECT term FROM watch)
), counts AS (
    SELECT end_us, keyword, count(*) AS cnt FROM hits
    WHERE end_us % 86400000000 = 0 GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, keyword) AS rank FROM counts
)
SELECT to_timestamp(end_us // 1000000) AS window_end, keyword, cnt, rank::INTEGER AS rank
FROM ranked WHERE rank <= 6
"""

_TERMS = """
, terms AS (
    SELECT 'hashtag' AS kind, lower(json_extract_string(j, '$.entities.hashtags[0].text')) AS key,
           ts, topic, "partition", "offset" FROM posts
    UNION ALL
    SELECT 'author', json_extract_string(j, '$.user.screen_name'), ts, topic, "partition", "offset" FROM posts
    UNION ALL
    SELECT 'word', token, ts, topic, "partition", "offset" FROM toks WHERE token NOT IN (SELECT word FROM stop)
    UNION ALL
    SELECT 'keyword', token, ts, topic, "partition", "offset" FROM toks WHERE token IN (SELECT term FROM watch)
)
"""

FEED_INGEST_TERMS_SQL = POSTS_CTE + _TERMS + """
SELECT kind, key, ts, topic, "partition", "offset" FROM terms WHERE key IS NOT NULL
"""

TERM_TOTALS_SQL = POSTS_CTE + _TERMS + """
SELECT kind, key, count(*) AS cnt, min(ts) AS first_ts, max(ts) AS last_ts
FROM terms WHERE key IS NOT NULL GROUP BY ALL
"""

TERM_TABLES_SQL = POSTS_CTE + _TERMS + """
SELECT CASE kind WHEN 'hashtag' THEN 'hashtags' WHEN 'word' THEN 'text' WHEN 'author' THEN 'screennames' ELSE 'keywords' END AS table_name,
       DATE '1970-01-01' + (epoch_us(ts) // 86400000000)::INTEGER AS day, key AS term, count(*) AS cnt
FROM terms WHERE key IS NOT NULL GROUP BY ALL
"""

HASHTAG_BURSTS_SQL = POSTS_CTE + """
, uses AS (
    SELECT lower(json_extract_string(j, '$.entities.hashtags[0].text')) AS hashtag, epoch_us(ts) // 3600000000 AS h FROM posts
), counts AS (SELECT hashtag, h, count(*) AS cnt FROM uses WHERE hashtag IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT c.h, c.hashtag, c.cnt, coalesce((SELECT sum(b.cnt) FROM counts b WHERE b.hashtag = c.hashtag AND b.h BETWEEN c.h - 24 AND c.h - 1),
                                           0)::BIGINT AS prior_cnt
    FROM counts c WHERE c.cnt >= 5
)
SELECT to_timestamp(h * 3600) AS hour_start, hashtag, cnt, prior_cnt FROM judged
WHERE cnt > 3 * prior_cnt / 24 AND h * 3600000000 >= (SELECT epoch_us(min("timestamp")) FROM feed_records) + 86400000000
"""

KEYWORD_COMPANIONS_SQL = POSTS_CTE + """
, seen AS (SELECT DISTINCT topic, "partition", "offset", token FROM toks),
words AS (SELECT * FROM seen WHERE token NOT IN (SELECT word FROM stop)),
keywords AS (SELECT * FROM seen WHERE token IN (SELECT term FROM watch)),
pairs AS (
    SELECT k.token AS keyword, w.token AS word, count(*) AS cnt
    FROM keywords k JOIN words w USING (topic, "partition", "offset") WHERE k.token <> w.token GROUP BY ALL
), sizes AS (
    SELECT keyword, word, cnt, (SELECT count(*) FROM posts)::DOUBLE AS n, cnt::DOUBLE AS ab,
           (SELECT count(*) FROM keywords k WHERE k.token = keyword)::DOUBLE AS a,
           (SELECT count(*) FROM words w WHERE w.token = word)::DOUBLE AS b
    FROM pairs
), parts AS (
    SELECT *, unnest([ab, a - ab, b - ab, n - a - b + ab]) AS o, unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS e
    FROM sizes WHERE ab * n > a * b
), scores AS (
    SELECT keyword, word, cnt, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score FROM parts GROUP BY ALL
)
SELECT keyword, word, cnt, score, (row_number() OVER (PARTITION BY keyword ORDER BY round(score, 9) DESC, word))::INTEGER AS rank
FROM scores QUALIFY rank <= 10
"""

STOP_WORD_LEXICON_SQL = r"""
SELECT DISTINCT lang, w AS word FROM (
    SELECT lang, lower(regexp_replace(replace(word, chr(65279), ''),
           '^[""" + WHITESPACE_RE2 + r"""]+|[""" + WHITESPACE_RE2 + r"""]+$', '', 'g')) AS w
    FROM stop_lexicon
    WHERE lower(lang) IN ('en', 'spanish') OR lower(lang_name) IN ('en', 'spanish')
) WHERE w <> ''
"""

LEXICON_FILTERS_SQL = r"""
SELECT DISTINCT lang, w AS word FROM (
    SELECT lang, lower(regexp_replace(replace(word, chr(65279), ''),
           '^[""" + WHITESPACE_RE2 + r"""]+|[""" + WHITESPACE_RE2 + r"""]+$', '', 'g')) AS w
    FROM stop_lexicon WHERE lang IN ('en', 'es')
) WHERE w <> '' AND NOT (lang = 'en' AND contains(w, '''')) AND length(w) > 1
"""

APPROX_TRENDING_WORDS_SQL = POSTS_CTE + """
, w AS (SELECT (epoch_us(ts) // 86400000000) AS d, token AS word, count(*) AS cnt FROM toks
        WHERE token NOT IN (SELECT word FROM stop) GROUP BY ALL)
, t AS (SELECT d, sum(cnt) AS total FROM w GROUP BY d)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, word, cnt::DOUBLE AS cnt
FROM w JOIN t USING (d) WHERE cnt >= total * 0.005
"""

TREND_SNAPSHOT_HISTORY_SQL = (
    "SELECT 'hashtags' AS kind, window_end, hashtag AS key, cnt, rank FROM (" + TRENDING_HASHTAGS_SQL + ")"
    " UNION ALL SELECT 'words', window_end, word, cnt, rank FROM (" + TRENDING_WORDS_SQL + ")"
    " UNION ALL SELECT 'participants', window_end, screen_name, cnt, rank FROM (" + TOP_PARTICIPANTS_SQL + ")"
    " UNION ALL SELECT 'keywords', window_end, keyword, cnt, rank FROM (" + KEYWORD_DAILY_SAMPLE_SQL + ")")

_CUT = "(SELECT max(\"timestamp\") FROM feed_records) - INTERVAL 10 MINUTE"

STREAM_TREND_BOARDS_SQL = (
    "SELECT * FROM (SELECT 'hashtags' AS kind, window_end, hashtag AS key, cnt, rank FROM (" + TRENDING_HASHTAGS_SQL + ")"
    " UNION ALL SELECT 'words', window_end, word, cnt, rank FROM (" + TRENDING_WORDS_SQL + ")"
    " UNION ALL SELECT 'participants', window_end, screen_name, cnt, rank FROM (" + TOP_PARTICIPANTS_SQL + "))"
    " WHERE window_end <= " + _CUT)

STREAM_KEYWORD_HOURLY_SQL = ("SELECT * FROM (" + KEYWORD_HOURLY_SQL + ") WHERE hour_start + INTERVAL 1 HOUR <= " + _CUT)
