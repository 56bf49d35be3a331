"""DuckDB SQL stating the results of the topic jobs, used to test them."""

OFFSET_HIGH_WATER_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM feed_records GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM feed_records GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM offset_commits),
latest AS (
    SELECT group_id, topic, "partition", arg_max("offset", (committed_at, "offset")) AS c
    FROM offset_commits GROUP BY ALL
), lag AS (
    SELECT g.group_id, e.topic, e."partition", e.end_offset,
           CASE WHEN l.c IS NULL OR l.c = -1 THEN 0 ELSE l.c END AS committed
    FROM groups g CROSS JOIN ends e
    LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition"
)
SELECT group_id, topic, "partition", end_offset, committed, end_offset - committed AS lag,
       sum(end_offset - committed) OVER (PARTITION BY group_id)::BIGINT AS total_lag,
       max(end_offset - committed) OVER (PARTITION BY group_id) AS max_lag
FROM lag
"""

IDLE_FEEDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_records),
pairs AS (
    SELECT topic, "partition", lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS silent_from,
           "timestamp" AS resumed_at
    FROM rec
)
SELECT topic, "partition", silent_from, resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS gap_seconds
FROM pairs WHERE silent_from IS NOT NULL AND epoch_us(resumed_at) - epoch_us(silent_from) > 300000000
"""

TOPIC_THROUGHPUT_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records)
SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start, count(*) AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) / 60.0 AS records_per_sec,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) / 60.0 AS bytes_per_sec
FROM rec GROUP BY ALL
"""

TOPIC_SUBSCRIBE_SQL = r"""
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM feed_records WHERE regexp_full_match(topic, 'feed\.t.*')
"""

TOPIC_REPLAY_SQL = """
WITH latest AS (
    SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS c
    FROM offset_commits WHERE group_id = 'trend-consumer' GROUP BY ALL
), b AS (
    SELECT topic, "partition", min("offset") AS first FROM feed_records GROUP BY ALL
), starts AS (
    SELECT b.topic, b."partition", coalesce(CASE WHEN l.c <> -1 THEN l.c END, b.first) AS start
    FROM b LEFT JOIN latest l USING (topic, "partition")
)
SELECT DISTINCT ON (f.topic, f."partition", f."offset") f.topic, f."partition", f."offset", f."timestamp", f.value
FROM feed_records f JOIN starts s USING (topic, "partition") WHERE f."offset" >= s.start
"""
