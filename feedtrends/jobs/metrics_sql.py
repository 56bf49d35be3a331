"""DuckDB SQL stating the results of the metric jobs, used to test them."""

_USABLE = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings),
u AS (SELECT * FROM r WHERE value IS NOT NULL AND NOT isnan(value))
"""

WINDOW_STATS_SQL = _USABLE + """
, w AS (
    SELECT sensor, (epoch_us(ts) // 30000000 - i) * 30 AS start_s, value
    FROM u, range(0, 2) t(i)
)
SELECT sensor, to_timestamp(start_s) AS window_start, to_timestamp(start_s + 60) AS window_end,
       count(*) AS cnt, sum(value) AS total, sum(value) / count(*) AS mean,
       min(value) AS min_value, max(value) AS max_value
FROM w GROUP BY sensor, start_s
"""

WINDOW_RATE_SQL = _USABLE + """
, w AS (SELECT sensor, (epoch_us(ts) // 30000000 - i) * 30 AS start_s, value FROM u, range(0, 2) t(i))
SELECT sensor, to_timestamp(start_s) AS window_start, sum(value) / 60.0 AS value_per_sec,
       count(*) / 60.0 AS readings_per_sec
FROM w GROUP BY sensor, start_s
"""

HISTOGRAM_EQUAL_BINS_SQL = _USABLE + """
, b AS (
    SELECT sensor, CASE WHEN value < 0 THEN 0 WHEN value >= 500 THEN 11
                        ELSE 1 + floor(value / 50)::INTEGER END AS bin
    FROM u WHERE parent = 'fetch-latency-ms'
)
SELECT sensor, bin::INTEGER AS bin,
       CASE WHEN bin = 0 THEN '-inf'::DOUBLE WHEN bin = 11 THEN 'inf'::DOUBLE ELSE (bin - 1) * 50.0 END AS lower_edge,
       count(*) AS cnt
FROM b GROUP BY ALL
"""

HISTOGRAM_LINEAR_BINS_SQL = _USABLE + """
, b AS (
    SELECT sensor, CASE WHEN value > 10000000 THEN 19
           ELSE least(floor(sqrt(2 * value / (10000000.0 / 190) + 0.25) - 0.5), 19)::INTEGER END AS bin
    FROM u WHERE parent IN ('bytes-consumed', 'request-size') AND value >= 0
)
SELECT sensor, bin::INTEGER AS bin,
       CASE WHEN bin = 19 THEN 'inf'::DOUBLE ELSE bin * (bin + 1) / 2 * (10000000.0 / 190) END AS lower_edge,
       count(*) AS cnt
FROM b GROUP BY ALL
"""

METRIC_ROLLUP_SQL = _USABLE + """
SELECT 'sensor' AS level, parent, sensor, count(*) AS cnt, sum(value) AS total, max(value) AS max_value
FROM u GROUP BY parent, sensor
UNION ALL
SELECT 'parent', parent, NULL, count(*), sum(value), max(value) FROM u WHERE parent IS NOT NULL GROUP BY parent
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(value), max(value) FROM u
"""

QUOTA_VIOLATIONS_SQL = _USABLE + """
, named AS (
    SELECT sensor AS name, ts, value FROM u
    UNION ALL SELECT parent, ts, value FROM u WHERE parent IS NOT NULL
), w AS (
    SELECT name, (epoch_us(ts) // 30000000 - i) * 30 AS start_s, avg(value) AS value
    FROM named, range(0, 2) t(i) GROUP BY ALL
)
SELECT q.sensor, q.is_upper, q.bound, to_timestamp(w.start_s) AS window_start, w.value
FROM quota_bounds q JOIN w ON w.name = q.sensor
WHERE (q.is_upper AND w.value > q.bound) OR (NOT q.is_upper AND w.value < q.bound)
"""

RUNNING_TOTAL_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings)
SELECT reading_id, sensor, ts,
       0 + coalesce(sum(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END)
           OVER (PARTITION BY sensor ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
       AS running_total
FROM r
"""

COUNT_WINDOWS_SQL = _USABLE + """
, n AS (SELECT *, (row_number() OVER (PARTITION BY sensor ORDER BY ts, reading_id) - 1) // 100 AS grp FROM u)
SELECT sensor, grp::BIGINT AS grp, count(*) AS cnt, sum(value) AS total, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM n GROUP BY ALL
"""

HISTOGRAM_PERCENTILES_SQL = "WITH h AS (" + HISTOGRAM_EQUAL_BINS_SQL + """),
c AS (
    SELECT sensor, bin, lower_edge, sum(cnt) OVER (PARTITION BY sensor ORDER BY bin) AS running,
           sum(cnt) OVER (PARTITION BY sensor) AS n FROM h
), q AS (SELECT unnest([0.5, 0.9, 0.99]::DOUBLE[]) AS q),
firsts AS (
    SELECT c.sensor, q.q, min(CASE WHEN c.bin <= 10 AND c.running / c.n > q.q THEN c.bin END) AS bin
    FROM c, q GROUP BY ALL
)
SELECT f.sensor, f.q, coalesce(h.lower_edge, 'inf'::DOUBLE) AS value
FROM firsts f LEFT JOIN h ON h.sensor = f.sensor AND h.bin = f.bin
"""

CUSTOM_WINDOW_STAT_SQL = _USABLE + """
, w AS (SELECT sensor, (epoch_us(ts) // 30000000 - i) * 30 AS start_s, value FROM u, range(0, 2) t(i))
SELECT sensor, to_timestamp(start_s) AS window_start, sqrt(sum(value * value) / count(value)) AS value
FROM w GROUP BY sensor, start_s
"""

STREAM_WINDOW_STATS_SQL = "WITH s AS (" + WINDOW_STATS_SQL + """)
SELECT * FROM s WHERE window_end <= (SELECT max(ts) FROM sensor_readings) - INTERVAL 15 MINUTE
"""

AVRO_IMPORT_SQL = "SELECT reading_id, sensor, parent, ts, value FROM sensor_readings"

SENSOR_EXPIRY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) sensor, parent, ts FROM sensor_readings),
each AS (
    SELECT sensor, ts FROM r WHERE sensor IS NOT NULL
    UNION ALL SELECT parent, ts FROM r WHERE parent IS NOT NULL AND parent IS DISTINCT FROM sensor
), marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY sensor ORDER BY ts) <= INTERVAL 5 MINUTE AS goes_on FROM each
), spells AS (
    SELECT sensor, ts, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY sensor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS spell
    FROM marked
), ended AS (
    SELECT sensor, min(ts) AS active_from, max(ts) AS last_ts, count(*) AS readings, max(ts) + INTERVAL 5 MINUTE AS expired_at
    FROM spells GROUP BY sensor, spell
)
SELECT * FROM ended WHERE expired_at <= (SELECT max(ts) FROM sensor_readings) - INTERVAL 15 MINUTE
"""
