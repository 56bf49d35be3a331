"""DuckDB SQL stating the results of the account, follower and archive jobs, used to test them."""

from feedtrends.jobs.posts_sql import LIVE_POSTS_CTE
from feedtrends.jobs.trends_sql import FEED_INGEST_TERMS_SQL, POSTS_CTE

FOLLOW_TOTALS_SQL = """
WITH ids AS (SELECT DISTINCT account_id, direction, unnest(ids) AS id FROM follow_pages)
SELECT a.account_id,
       count(DISTINCT CASE WHEN direction = 'followers' THEN id END) AS followers,
       count(DISTINCT CASE WHEN direction = 'friends' THEN id END) AS friends
FROM (SELECT DISTINCT account_id FROM follow_pages) a LEFT JOIN ids USING (account_id)
GROUP BY a.account_id
"""

MERGE_FOLLOW_PAGES_SQL = """
WITH pages AS (SELECT DISTINCT ON (crawl_id, page) crawl_id, page, account_id, direction, ids FROM follow_pages),
ids AS (SELECT crawl_id, page, unnest(ids) AS id FROM pages),
firsts AS (SELECT crawl_id, id, min(page) AS page FROM ids GROUP BY ALL),
news AS (SELECT crawl_id, page, count(*) AS n FROM firsts GROUP BY ALL)
SELECT p.crawl_id, p.page, p.account_id, p.direction, coalesce(n.n, 0)::BIGINT AS new_ids,
       sum(coalesce(n.n, 0)) OVER (PARTITION BY p.crawl_id ORDER BY p.page)::BIGINT AS seen
FROM pages p LEFT JOIN news n USING (crawl_id, page)
"""

LIST_FOLLOWERS_SQL = """
WITH owners AS (SELECT user_id AS account_id FROM accounts WHERE screen_name = 'Feedwire_Relay'),
ids AS (
    SELECT DISTINCT p.account_id, unnest(p.ids) AS other_id
    FROM follow_pages p JOIN owners o USING (account_id) WHERE p.direction = 'followers'
)
SELECT i.account_id, i.other_id, a.screen_name AS other_name
FROM ids i JOIN accounts a ON a.user_id = i.other_id
"""

ARCHIVE_IMPORT_SQL = r"""
WITH s AS (
    SELECT owner, line_no,
           regexp_replace(line, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS l
    FROM archive_lines
), p AS (
    SELECT owner, line_no, TRY_CAST(split_part(l, ' ', 1) AS BIGINT) AS post_id,
           substr(l, strpos(l, ' ') + 1) AS text
    FROM s WHERE strpos(l, ' ') > 0 AND regexp_full_match(split_part(l, ' ', 1), '-?[0-9]+')
)
SELECT owner, post_id, arg_max(text, line_no) AS text FROM p WHERE post_id IS NOT NULL GROUP BY ALL
"""


RESOLVE_SCREEN_NAMES_SQL = POSTS_CTE + """
, p AS (
    SELECT topic, "partition", "offset", json_extract(j, '$.id')::BIGINT AS post_id,
           json_extract(j, '$.user.id')::BIGINT AS user_id, json_extract_string(j, '$.user.screen_name') AS sn,
           json_extract(j, '$.retweeted_status.user.id')::BIGINT AS rt_user_id,
           json_extract_string(j, '$.retweeted_status.user.screen_name') AS rt_sn
    FROM posts
)
SELECT topic, "partition", "offset", post_id, p.user_id,
       coalesce(nullif(sn, ''), a.screen_name) AS screen_name, rt_user_id,
       CASE WHEN rt_user_id IS NOT NULL OR rt_sn IS NOT NULL THEN coalesce(nullif(rt_sn, ''), b.screen_name) END
           AS rt_screen_name
FROM p LEFT JOIN accounts a ON a.user_id = p.user_id LEFT JOIN accounts b ON b.user_id = p.rt_user_id
"""

TIMELINE_PAGE_SQL = POSTS_CTE + """
, ids AS (
    SELECT DISTINCT json_extract(j, '$.user.id')::BIGINT AS user_id, json_extract(j, '$.id')::BIGINT AS post_id
    FROM posts WHERE json_extract(j, '$.user.id') IS NOT NULL AND json_type(j, '$.user.id') <> 'NULL'
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) AS rn FROM ids
         WHERE post_id IS NOT NULL)
SELECT user_id, post_id, (count(*) OVER (PARTITION BY user_id) - rn + 1)::INTEGER AS position,
       min(post_id) OVER (PARTITION BY user_id) - 1 AS next_max_id
FROM r WHERE rn <= 20
"""

SELECT_TIMELINE_SQL = POSTS_CTE + """
, me AS (SELECT user_id FROM accounts WHERE screen_name = 'Feedwire_Relay')
, p AS (SELECT json_extract(j, '$.id')::BIGINT AS post_id, json_extract(j, '$.user.id')::BIGINT AS author,
               topic, "partition", "offset" FROM posts)
, friends AS (
    SELECT unnest(ids) AS author FROM follow_pages WHERE direction = 'friends' AND account_id IN (SELECT user_id FROM me)
    UNION SELECT user_id FROM me
)
SELECT DISTINCT 'user' AS timeline, post_id FROM p WHERE author IN (SELECT user_id FROM me) AND post_id IS NOT NULL
UNION
SELECT DISTINCT 'mentions', p.post_id FROM p JOIN toks t USING (topic, "partition", "offset")
WHERE t.token = lower('@Feedwire_Relay') AND p.post_id IS NOT NULL
UNION
SELECT DISTINCT 'favorites', post_id FROM p
WHERE post_id IN (SELECT post_id FROM favorites WHERE user_id IN (SELECT user_id FROM me))
UNION
SELECT DISTINCT 'home', post_id FROM p WHERE author IN (SELECT author FROM friends) AND post_id IS NOT NULL
"""

_HOST = (r"nullif(lower(regexp_replace(regexp_replace(regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1),"
         r" '^.*@', ''), ':[^:\]]*$', '')), '')")

_LINKS = POSTS_CTE + r"""
, links AS (
    SELECT topic, "partition", "offset", ts,
           unnest(regexp_extract_all(json_extract_string(j, '$.text'), 'https?://[^ )]*')) AS url,
           generate_subscripts(regexp_extract_all(json_extract_string(j, '$.text'), 'https?://[^ )]*'), 1) - 1
               AS position
    FROM posts
), moves AS (SELECT url AS at, target FROM redirects WHERE target IS NOT NULL),
chain AS (
    WITH RECURSIVE c(url, cur, hops, visited) AS (
        SELECT DISTINCT url, url, 0, [url] FROM links
        UNION ALL
        SELECT c.url, m.target, c.hops + 1, list_append(c.visited, m.target)
        FROM c JOIN moves m ON m.at = c.cur
        WHERE """ + _HOST.format(u="c.cur") + r""" IN ('sho.example', 'lnk.example')
          AND c.hops < 10 AND NOT list_contains(c.visited, m.target)
    )
    SELECT url, arg_max(cur, hops) AS final_url, max(hops)::INTEGER AS hops FROM c GROUP BY url
)
"""

EXPAND_LINKS_SQL = _LINKS + """
SELECT l.topic, l."partition", l."offset", l.position::INTEGER AS position, l.url, c.final_url, c.hops
FROM links l JOIN chain c USING (url)
"""

LINK_HOST_TRENDS_SQL = _LINKS + """
, h AS (
    SELECT (epoch_us(l.ts) // 86400000000) AS d, """ + _HOST.format(u="c.final_url") + """ AS host
    FROM links l JOIN chain c USING (url)
), cnt AS (SELECT d, host, count(*) AS links FROM h WHERE host IS NOT NULL AND host <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY links DESC, host) AS rank FROM cnt)
SELECT (DATE '1970-01-01' + d::INTEGER) AS day, host, links, rank::INTEGER AS rank FROM r WHERE rank <= 5
"""

ARCHIVE_UPSERT_SQL = r"""
WITH old AS (""" + ARCHIVE_IMPORT_SQL + r"""),
""" + POSTS_CTE.replace("WITH rec AS", "rec AS", 1) + r"""
, new AS (
    SELECT json_extract_string(j, '$.user.screen_name') AS owner, json_extract(j, '$.id')::BIGINT AS post_id,
           arg_max(strftime(try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y'),
                            '%Y-%m-%d %H:%M:%S') || ' UTC <' || json_extract_string(j, '$.user.screen_name') || '> '
                   || replace(CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT'
                        THEN 'RT @' || coalesce(json_extract_string(j, '$.retweeted_status.user.screen_name'), '')
                             || ': ' || coalesce(json_extract_string(j, '$.retweeted_status.text'), '')
                        ELSE json_extract_string(j, '$.text') END, chr(10), '\n'),
                   (ts, "offset")) AS text
    FROM posts
    WHERE json_extract_string(j, '$.user.screen_name') IN (SELECT DISTINCT owner FROM old)
      AND json_extract(j, '$.id') IS NOT NULL AND json_type(j, '$.id') <> 'NULL'
    GROUP BY 1, 2
)
SELECT coalesce(n.owner, o.owner) AS owner, coalesce(n.post_id, o.post_id) AS post_id,
       CASE WHEN n.post_id IS NOT NULL THEN n.text ELSE o.text END AS text, o.post_id IS NULL AS is_new
FROM new n FULL OUTER JOIN old o ON n.owner = o.owner AND n.post_id = o.post_id
"""

ARCHIVE_TOTALS_SQL = "WITH m AS (" + ARCHIVE_UPSERT_SQL + """)
SELECT owner, count(*) AS total, count(*) FILTER (WHERE is_new) AS added FROM m GROUP BY owner
UNION ALL SELECT NULL, count(*), count(*) FILTER (WHERE is_new) FROM m
"""

ARCHIVE_REFRESH_SQL = "WITH m AS (" + ARCHIVE_UPSERT_SQL + """)
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY post_id)::BIGINT AS line_no,
       post_id::VARCHAR || ' ' || text AS line
FROM m
"""

ACCOUNT_ENGAGEMENT_SQL = LIVE_POSTS_CTE + """
, favs AS (SELECT DISTINCT user_id, post_id FROM favorites),
earned AS (
    SELECT p.user_id, p.post_id, (SELECT count(*) FROM live r WHERE r.retweet_of = p.post_id) AS retweets,
           (SELECT count(*) FROM live r WHERE r.reply_to = p.post_id) AS replies,
           (SELECT count(*) FROM favs f WHERE f.post_id = p.post_id) AS favorites
    FROM live p WHERE p.user_id IS NOT NULL
), totals AS (
    SELECT user_id, count(*) AS posts, sum(retweets)::BIGINT AS retweets, sum(replies)::BIGINT AS replies,
           sum(favorites)::BIGINT AS favorites FROM earned GROUP BY user_id
)
SELECT t.user_id, a.screen_name, t.posts, t.retweets, t.replies, t.favorites
FROM totals t LEFT JOIN accounts a USING (user_id)
"""

# Every way up is listed until it ends or would repeat an id.
REPLY_THREADS_SQL = LIVE_POSTS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """
, up AS (
    SELECT post_id, [post_id] AS way FROM live
    UNION ALL
    SELECT u.post_id, list_append(u.way, p.reply_to) FROM up u JOIN live p ON p.post_id = u.way[-1]
    WHERE p.reply_to IS NOT NULL AND NOT list_contains(u.way, p.reply_to)
), whole AS (SELECT post_id, arg_max(way, len(way)) AS way FROM up GROUP BY post_id
), rooted AS (
    SELECT w.post_id, w.way, CASE WHEN p.reply_to IS NULL THEN w.way[-1]
           ELSE list_min(w.way[list_position(w.way, p.reply_to):]) END AS root_id
    FROM whole w LEFT JOIN live p ON p.post_id = w.way[-1]
)
SELECT post_id, root_id, (list_position(way, root_id) - 1)::INTEGER AS depth, count(*) OVER (PARTITION BY root_id) AS thread_posts
FROM rooted
"""

ACCOUNT_NAME_HISTORY_SQL = POSTS_CTE + """
, seen AS (
    SELECT json_extract(j, '$.user.id')::BIGINT AS user_id, json_extract_string(j, '$.user.screen_name') AS screen_name, ts,
           topic, "partition", "offset"
    FROM posts WHERE json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') AND json_extract_string(j, '$.user.screen_name') <> ''
), single AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
), changes AS (
    SELECT * FROM single QUALIFY lag(screen_name) OVER (PARTITION BY user_id ORDER BY ts) IS DISTINCT FROM screen_name
)
SELECT user_id, screen_name, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to FROM changes
"""

PURGE_DELETED_POSTS_SQL = LIVE_POSTS_CTE + f"""
, terms AS (
    SELECT json_extract(p.j, '$.id') AS id, count(*) AS n FROM ({FEED_INGEST_TERMS_SQL}) t
    JOIN typed p USING (topic, "partition", "offset") GROUP BY ALL
), archived AS (SELECT post_id, count(*) AS n FROM ({ARCHIVE_IMPORT_SQL}) GROUP BY ALL
), favs AS (SELECT post_id, count(*) AS n FROM favorites GROUP BY ALL)
SELECT d.post_id, coalesce((SELECT sum(n) FROM terms WHERE TRY_CAST(id AS BIGINT) = d.post_id), 0)::BIGINT AS terms,
       coalesce(a.n, 0) AS archived, coalesce(f.n, 0) AS favorites
FROM deleted d LEFT JOIN archived a USING (post_id) LEFT JOIN favs f USING (post_id) WHERE d.post_id IS NOT NULL
"""

COORDINATED_ACCOUNTS_SQL = POSTS_CTE + """
, spread AS (
    SELECT json_extract(j, '$.user.id')::BIGINT AS user_id, json_extract_string(j, '$.retweeted_status.id') AS item, 'post' AS kind
    FROM posts WHERE json_type(j, '$.retweeted_status') = 'OBJECT'
    UNION
    SELECT json_extract(j, '$.user.id')::BIGINT, unnest(json_extract_string(j, '$.entities.urls[*].url')), 'link'
    FROM posts WHERE coalesce(json_type(j, '$.retweeted_status'), 'NULL') = 'NULL'
), items AS (SELECT * FROM spread WHERE user_id IS NOT NULL AND item <> ''
), sizes AS (SELECT user_id, count(*) AS n FROM items GROUP BY user_id
), pairs AS (
    SELECT a.user_id AS account_a, b.user_id AS account_b, count(*) AS shared
    FROM items a JOIN items b ON a.item = b.item AND a.kind = b.kind AND a.user_id < b.user_id GROUP BY ALL HAVING count(*) > 1
)
SELECT account_a, account_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM pairs JOIN sizes a ON a.user_id = account_a JOIN sizes b ON b.user_id = account_b
"""

FIRST_DAY_REACTIONS_SQL = LIVE_POSTS_CTE + """
, first AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived, topic, "partition", "offset") = 1
)
SELECT post_id, arrived,
       (SELECT count(*) FROM first r WHERE r.retweet_of = p.post_id AND r.arrived >= p.arrived AND r.arrived < p.arrived + INTERVAL 24 HOUR) AS retweets,
       (SELECT count(*) FROM first r WHERE r.reply_to = p.post_id AND r.arrived >= p.arrived AND r.arrived < p.arrived + INTERVAL 24 HOUR) AS replies
FROM first p WHERE arrived + INTERVAL 24 HOUR <= (SELECT max("timestamp") FROM feed_records) - INTERVAL 10 MINUTE
"""
