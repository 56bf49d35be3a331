"""DuckDB SQL stating the results of the post-level jobs, used to test them."""

from feedtrends.jobs.trends_sql import POSTS_CTE, WHITESPACE_RE2

_MSG = r"""
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", "timestamp" AS ts, key, value
    FROM feed_records
), dec AS (
    SELECT *, try(decode(value)) AS j FROM rec
), typed AS (
    SELECT *, CASE
        WHEN j IS NULL OR NOT json_valid(j) OR json_type(j) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(j, '$.text') = 'VARCHAR' THEN 'post'
        WHEN coalesce(json_type(j, '$.delete'), 'NULL') <> 'NULL' THEN 'delete'
        WHEN coalesce(json_type(j, '$.limit'), 'NULL') <> 'NULL' THEN 'limit'
        WHEN json_type(j, '$.hangup') = 'BOOLEAN' AND json_extract_string(j, '$.hangup') = 'true' THEN 'hangup'
        WHEN json_type(j, '$.timeout') = 'BOOLEAN' AND json_extract_string(j, '$.timeout') = 'true' THEN 'timeout'
        ELSE 'other' END AS message_type
    FROM dec
)
"""

CLASSIFY_MESSAGES_SQL = _MSG + """
SELECT topic, "partition", "offset", message_type FROM typed
"""

DECODE_POSTS_SQL = POSTS_CTE + """
SELECT topic, "partition", "offset",
       json_extract(j, '$.id')::BIGINT AS post_id,
       json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.text') AS text,
       json_extract(j, '$.user.id')::BIGINT AS user_id,
       json_extract_string(j, '$.user.screen_name') AS screen_name,
       coalesce(json_extract_string(j, '$.entities.hashtags[*].text'), []::VARCHAR[]) AS hashtags,
       json_extract(j, '$.in_reply_to_status_id')::BIGINT AS reply_to,
       json_extract(j, '$.retweeted_status.id')::BIGINT AS retweet_of
FROM posts
"""

CANONICAL_TEXT_SQL = POSTS_CTE + """
SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
       replace(replace(CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT'
            THEN 'RT @' || coalesce(json_extract_string(j, '$.retweeted_status.user.screen_name'), '')
                 || ': ' || coalesce(json_extract_string(j, '$.retweeted_status.text'), '')
            ELSE json_extract_string(j, '$.text') END, chr(10), '\\n'), chr(13), '\\r') AS canonical
FROM posts
"""

EXTRACT_URLS_SQL = POSTS_CTE + r"""
SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
       regexp_extract_all(json_extract_string(j, '$.text'), 'https?://[^""" + WHITESPACE_RE2 + r"""]*') AS urls_display,
       regexp_extract_all(json_extract_string(j, '$.text'), 'https?://[^ )]*') AS urls_expand
FROM posts
"""

SEARCH_POSTS_SQL = POSTS_CTE + """
, t AS (SELECT topic, "partition", "offset", list(token) AS toks FROM toks GROUP BY ALL)
SELECT p.topic, p."partition", p."offset", json_extract(p.j, '$.id')::BIGINT AS post_id
FROM posts p JOIN t USING (topic, "partition", "offset")
WHERE list_contains(t.toks, '#glowfest') AND list_contains(t.toks, 'zorblat')
"""

BATCH_STAMP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp",
       to_timestamp(((epoch_us("timestamp") - 1) // 30000000 + 1) * 30) AS batch_time
FROM feed_records
"""

DUPLICATE_DELIVERIES_SQL = POSTS_CTE + """
SELECT json_extract(j, '$.id')::BIGINT AS post_id, count(*) AS deliveries, min(ts) AS first_ts, max(ts) AS last_ts
FROM posts WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
GROUP BY 1 HAVING count(*) >= 2
"""

LIVE_POSTS_CTE = _MSG + """
, posts AS (
    SELECT json_extract(j, '$.id')::BIGINT AS post_id, json_extract(j, '$.user.id')::BIGINT AS user_id,
           json_extract_string(j, '$.user.screen_name') AS screen_name, json_extract_string(j, '$.text') AS text,
           json_extract(j, '$.in_reply_to_status_id')::BIGINT AS reply_to,
           json_extract(j, '$.retweeted_status.id')::BIGINT AS retweet_of, ts AS arrived, topic, "partition", "offset"
    FROM typed WHERE message_type = 'post' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), deleted AS (
    SELECT DISTINCT TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS post_id
    FROM typed WHERE message_type <> 'malformed'
), live AS (
    SELECT * FROM posts WHERE post_id NOT IN (SELECT post_id FROM deleted WHERE post_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived, topic, "partition", "offset") = 1
)
"""

LIVE_POSTS_AFTER_DELETES_SQL = LIVE_POSTS_CTE + """
SELECT post_id, user_id, screen_name, text, arrived FROM live
"""

MENTION_TRENDS_SQL = POSTS_CTE + r"""
, raw AS (
    SELECT ts, unnest(regexp_extract_all(json_extract_string(j, '$.text'), '[^""" + WHITESPACE_RE2 + r"""]+')) AS tok
    FROM posts
), m AS (
    SELECT ts, lower(regexp_replace(tok, '[:,.!?…]+$', '')) AS mention FROM raw WHERE starts_with(tok, '@')
), c AS (
    SELECT (epoch_us(ts) // 86400000000) AS d, mention, count(*) AS cnt FROM m WHERE mention <> '@' GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY cnt DESC, mention) AS rank FROM c)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, mention, cnt, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""

TOP_RETWEETED_POSTS_SQL = POSTS_CTE + """
, rt AS (
    SELECT (epoch_us(ts) // 86400000000) AS d, json_extract(j, '$.retweeted_status.id')::BIGINT AS original_id,
           json_extract_string(j, '$.retweeted_status.user.screen_name') AS author, ts, topic, "partition", "offset"
    FROM posts WHERE json_type(j, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT')
), c AS (
    SELECT d, original_id, arg_min(author, (ts, topic, "partition", "offset")) AS original_author,
           count(*) AS retweets FROM rt GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY retweets DESC, original_id) AS rank FROM c)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, original_id, original_author, retweets, rank::INTEGER AS rank
FROM r WHERE rank <= 10
"""

_CREATED = """coalesce(try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y'),
                 try_strptime(json_extract_string(j, '$.created_at'), '%a, %d %b %Y %H:%M:%S %z'))"""

PARSE_CREATED_AT_SQL = POSTS_CTE + f"""
SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id, {_CREATED} AS created
FROM posts
"""

FORMAT_LOCAL_TIME_SQL = POSTS_CTE + f"""
, c AS (SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
               try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created
        FROM posts)
, l AS (SELECT *, created AT TIME ZONE 'Europe/Madrid' AS loc,
               (epoch(created AT TIME ZONE 'Europe/Madrid') - epoch(created AT TIME ZONE 'UTC'))::BIGINT // 60 AS off
        FROM c)
SELECT topic, "partition", "offset", post_id,
       CASE WHEN created IS NOT NULL THEN strftime(loc, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN off < 0 THEN '-' ELSE '+' END || lpad((abs(off) // 60)::VARCHAR, 2, '0') || ':'
            || lpad((abs(off) % 60)::VARCHAR, 2, '0') END AS local_iso,
       strftime(loc, '%Y-%m-%d') AS local_date, strftime(loc, '%H:%M:%S') AS local_time
FROM l
"""

EXTRACT_TAGS_MENTIONS_SQL = POSTS_CTE + r"""
, t AS (SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
               json_extract_string(j, '$.text') AS text FROM posts)
SELECT topic, "partition", "offset", post_id,
       regexp_extract_all(text, '#[^""" + WHITESPACE_RE2 + r"""]+') AS tags,
       regexp_extract_all(text, '@[^""" + WHITESPACE_RE2 + r"""]+') AS mentions,
       regexp_extract_all(regexp_extract(text, '(?s)^(?:@[\p{L}\p{N}_]+.?)*'), '(?s)(@[\p{L}\p{N}_]+).?', 1) AS addressees
FROM t
"""

FEED_QUALITY_REPORT_SQL = _MSG + f"""
, per AS (
    SELECT *, CASE WHEN message_type = 'post' THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS post_id,
           CASE WHEN message_type = 'post' THEN try_strptime(json_extract_string(j, '$.created_at'),
                '%a %b %d %H:%M:%S %z %Y') END AS created
    FROM typed
), flagged AS (
    SELECT *, "offset" > min("offset") OVER (PARTITION BY topic, "partition", post_id) AS later_copy FROM per
), copies AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM feed_records GROUP BY ALL
)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start,
       sum(c.n)::BIGINT AS rows, count(*) AS records,
       count(*) FILTER (WHERE message_type = 'post') AS posts,
       count(*) FILTER (WHERE message_type = 'delete') AS deletes,
       count(*) FILTER (WHERE message_type = 'limit') AS limits,
       count(*) FILTER (WHERE message_type IN ('hangup', 'timeout', 'other')) AS other_objects,
       count(*) FILTER (WHERE message_type = 'malformed') AS malformed,
       count(*) FILTER (WHERE message_type = 'post' AND post_id IS NOT NULL AND later_copy) AS retried,
       count(*) FILTER (WHERE message_type = 'post' AND epoch_us(ts) - epoch_us(created) > 300000000) AS late
FROM flagged JOIN copies c USING (topic, "partition", "offset")
GROUP BY 1
"""

NEW_SINCE_CURSOR_SQL = POSTS_CTE + """
, c AS (
    SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
           try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created
    FROM posts
), s AS (
    SELECT *, max(created) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM c WHERE created IS NOT NULL
)
SELECT topic, "partition", "offset", post_id, created FROM s
WHERE created > greatest(TIMESTAMPTZ '2026-03-01 00:00:00+00', coalesce(seen, TIMESTAMPTZ '2026-03-01 00:00:00+00'))
"""

CUSTOM_SERDE_SQL = """
SELECT DISTINCT topic, "partition", "offset", TRY_CAST(try(decode(key)) AS BIGINT) AS author_id,
       try(decode(value)) AS text
FROM feed_records
"""
