"""DuckDB statements that state what the batch jobs return.

Each constant is a standalone query over the stored tables registered as
views under their table names (``sensor_messages``, ``series_log``, ...).
They are written independently of the Spark plans, as plain SQL, and the
test suite compares every job with its statement. Times are returned as
UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

# ------------------------------------------------------------------ messages

_MSGS = """
msgs AS (
  SELECT DISTINCT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value
  FROM sensor_messages WHERE topic = 'sensor'
),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM msgs
),
fields AS (
  SELECT *, json_type(j, '$.id') AS id_t, json_type(j, '$.hr') AS hr_t, json_type(j, '$.time') AS time_t,
         json_extract_string(j, '$.hr') AS hr_s, json_extract_string(j, '$.time') AS time_s
  FROM parsed
),
typed AS (
  SELECT "partition", "offset", arrival_ts, value,
    CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN hr_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(hr_s AS INTEGER) END AS hr,
    CASE WHEN time_t = 'VARCHAR' AND regexp_full_match(time_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_s, '%Y-%m-%d %H:%M:%S') END AS time,
    j IS NULL AS not_object, id_t, hr_t, time_t
  FROM fields
),
valid AS (SELECT * FROM typed WHERE id IS NOT NULL AND hr IS NOT NULL AND time IS NOT NULL),
lenient AS (
  SELECT "partition", "offset", arrival_ts, value,
    CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    TRY_CAST(trunc(CASE
      WHEN hr_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(hr_s AS DOUBLE)
      WHEN hr_t = 'VARCHAR' AND regexp_full_match(hr_s, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
           THEN TRY_CAST(trim(hr_s) AS DOUBLE) END) AS INTEGER) AS hr,
    CASE WHEN time_t = 'VARCHAR' AND regexp_full_match(time_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_s, '%Y-%m-%d %H:%M:%S') END AS time,
    j IS NULL AS not_object, id_t, hr_t
  FROM fields
),
usable AS (SELECT * FROM lenient WHERE id IS NOT NULL AND hr IS NOT NULL)"""

_WINDOWS = """
wins AS (
  SELECT id, hr, arrival_ts, "partition", "offset", date_trunc('minute', time) - k * INTERVAL 1 MINUTE AS window_start
  FROM valid, (VALUES (0), (1)) v(k)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


WINDOW_STATS = _with(_MSGS, _WINDOWS) + """
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, id,
       avg(hr)::DOUBLE AS avg_hr, max(hr) AS max_hr, min(hr) AS min_hr
FROM wins GROUP BY window_start, id ORDER BY window_start, id
"""

WINDOW_RECORDS = _with(_MSGS, _WINDOWS) + """
SELECT id, CAST(trunc(avg(hr)) AS INTEGER) AS avg, window_start, window_start + INTERVAL 2 MINUTE AS window_end
FROM wins GROUP BY window_start, id
"""

MESSAGE_DECODE = _with(_MSGS) + """
SELECT "partition", "offset", arrival_ts, id, hr, time, (id IS NOT NULL AND hr IS NOT NULL) AS valid FROM lenient
"""

TYPED_DECODE = _with(_MSGS) + """
SELECT "partition", "offset", id, hr, time,
  not_object
  OR (id_t IS NOT NULL AND id_t <> 'NULL' AND id IS NULL)
  OR (hr_t IS NOT NULL AND hr_t <> 'NULL' AND hr IS NULL)
  OR (time_t IS NOT NULL AND time_t <> 'NULL' AND time IS NULL) AS corrupt
FROM typed
"""

DECODE_REJECTS = _with(_MSGS) + """
SELECT "partition", "offset", arrival_ts, value,
  CASE WHEN not_object THEN 'not_json'
       WHEN id_t IS NULL OR id_t <> 'VARCHAR' THEN 'no_id'
       WHEN hr_t IS NULL OR hr_t = 'NULL' THEN 'no_hr'
       ELSE 'bad_hr' END AS reason
FROM lenient WHERE id IS NULL OR hr IS NULL
"""

BATCH_SUM_COUNT = _with(_MSGS) + """
SELECT id, time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS interval_end,
       sum(hr)::BIGINT AS hr_sum, count(*)::BIGINT AS hr_count
FROM usable GROUP BY ALL
"""

BATCH_AVERAGE = _with(_MSGS) + """
SELECT id AS uid, time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS time,
       CAST(round(sum(hr) / count(*)) AS INTEGER) AS avg
FROM usable GROUP BY ALL
"""

EVENT_TIME_AVERAGE = _with(_MSGS) + """
SELECT id, time_bucket(INTERVAL 2 SECOND, time) + INTERVAL 2 SECOND AS time,
       CAST(round(sum(hr) / count(*)) AS INTEGER) AS avg, count(*)::BIGINT AS readings
FROM valid GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY = _with(_MSGS) + """
SELECT id, count(*)::BIGINT AS readings, min(time) AS first_time, max(time) AS last_time,
       avg(hr)::DOUBLE AS avg_hr, min(hr) AS min_hr, max(hr) AS max_hr
FROM valid GROUP BY id
"""

HOURLY_USER_STATS = _with(_MSGS) + """
SELECT id, date_trunc('hour', time) AS hour_start, count(*)::BIGINT AS readings, avg(hr)::DOUBLE AS avg_hr,
       min(hr) AS min_hr, max(hr) AS max_hr
FROM valid GROUP BY ALL
"""

ACTIVE_USERS_PER_WINDOW = _with(_MSGS, _WINDOWS) + """
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       count(DISTINCT id)::BIGINT AS active_users, count(*)::BIGINT AS readings
FROM wins GROUP BY window_start
"""

BUSIEST_DEVICES = _with(_MSGS) + """,
counts AS (SELECT id, count(*)::BIGINT AS readings FROM valid GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, id) AS INTEGER) AS rank, id, readings,
       readings / (SELECT sum(readings) FROM counts)::DOUBLE AS share
FROM counts ORDER BY readings DESC, id LIMIT 10
"""

ARRIVAL_LAG_PROFILE = _with(_MSGS) + """,
lags AS (SELECT "partition", date_trunc('hour', time) AS hour_start,
                (epoch_us(arrival_ts) - epoch_us(time)) / 1e6 AS lag FROM valid)
SELECT "partition", hour_start, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE lag > 120)::BIGINT AS late_readings,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early_readings,
       max(lag)::DOUBLE AS max_lag_s, avg(lag)::DOUBLE AS mean_lag_s
FROM lags GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM sensor_messages),
rows AS (SELECT topic, "partition", count(*)::BIGINT AS rows FROM sensor_messages GROUP BY ALL),
msgs AS (SELECT topic, "partition", count(*)::BIGINT AS messages FROM m GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS rn FROM m),
retries AS (SELECT topic, "partition", count(*) FILTER (WHERE rn > 1)::BIGINT AS retried FROM ranked GROUP BY ALL)
SELECT r.topic, r."partition", rows, messages, rows - messages AS redelivered, retried
FROM rows r JOIN msgs USING (topic, "partition") JOIN retries USING (topic, "partition")
"""

PARTITION_THROUGHPUT = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value
           FROM sensor_messages)
SELECT topic, "partition", date_trunc('minute', arrival_ts) AS minute_start, count(*)::BIGINT AS messages,
       sum(octet_length(encode(value)))::BIGINT AS value_bytes, max(octet_length(encode(value)))::INTEGER AS max_value_bytes
FROM m GROUP BY ALL
"""

STALE_USERS = _with(_MSGS) + """,
seen AS (SELECT id, max(time) AS last_time FROM valid
         WHERE arrival_ts <= TIMESTAMP '2024-05-06 12:00:00' AND time <= TIMESTAMP '2024-05-06 12:00:00' GROUP BY id)
SELECT id, last_time, (epoch(TIMESTAMP '2024-05-06 12:00:00') - epoch(last_time))::BIGINT AS silent_s
FROM seen WHERE last_time < TIMESTAMP '2024-05-06 12:00:00' - INTERVAL 300 SECOND
"""

ARRIVAL_VS_EVENT_AVERAGE = _with(_MSGS) + """,
ev AS (SELECT id, date_trunc('minute', time) AS minute_start, avg(hr)::DOUBLE AS event_avg FROM valid GROUP BY ALL),
ar AS (SELECT id, date_trunc('minute', arrival_ts) AS minute_start, avg(hr)::DOUBLE AS arrival_avg FROM valid GROUP BY ALL)
SELECT coalesce(ev.id, ar.id) AS id, coalesce(ev.minute_start, ar.minute_start) AS minute_start,
       event_avg, arrival_avg, arrival_avg - event_avg AS diff
FROM ev FULL OUTER JOIN ar ON ev.id = ar.id AND ev.minute_start = ar.minute_start
"""

# -------------------------------------------------------------------- series

_LOG = """
log AS (
  SELECT DISTINCT uid, timezone('UTC', time) AS time, avg, timezone('UTC', written_at) AS written_at, writer, batch_id
  FROM series_log
),
ranked_versions AS (
  SELECT *, row_number() OVER (PARTITION BY uid, time ORDER BY written_at DESC, writer DESC, batch_id DESC) AS vr
  FROM log
),
winners AS (SELECT uid, time, avg, written_at, writer, batch_id FROM ranked_versions WHERE vr = 1),
live AS (SELECT * FROM winners WHERE written_at + INTERVAL 7200 SECOND > TIMESTAMP '2024-05-06 12:00:00')"""

SERIES_UPSERT = _with(_LOG) + "\nSELECT uid, time, avg, written_at FROM winners\n"

SERIES_CURRENT = _with(_LOG) + "\nSELECT uid, time, avg, written_at FROM live\n"

SERIES_COMPACTION = SERIES_CURRENT

SERIES_HISTORY = _with(_LOG) + """
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY time DESC) AS INTEGER) AS rank, time, avg AS hr
FROM live QUALIFY rank <= 400
"""

SERIES_LATEST = _with(_LOG) + """
SELECT uid, time, avg AS hr FROM live QUALIFY row_number() OVER (PARTITION BY uid ORDER BY time DESC) = 1
"""

SERIES_TRAILING = _with(_LOG) + """
SELECT uid, time, avg AS hr FROM live
QUALIFY time >= max(time) OVER (PARTITION BY uid) - INTERVAL 20 MINUTE
"""

SERIES_FOR_USERS = _with(_LOG) + """
SELECT uid, time, avg AS hr FROM live WHERE uid IN ('user_3_7', 'user_1_0', 'user_9_9')
"""

SERIES_WRITE_AUDIT = _with(_LOG) + """,
rows AS (SELECT writer, count(*)::BIGINT AS rows, count(DISTINCT batch_id)::BIGINT AS batches FROM series_log GROUP BY writer),
per AS (SELECT writer, count(*)::BIGINT AS distinct_rows, count(*) FILTER (WHERE vr > 1)::BIGINT AS overridden,
               count(*) FILTER (WHERE avg IS NULL)::BIGINT AS null_avg
        FROM ranked_versions GROUP BY writer)
SELECT writer, rows, distinct_rows, rows - distinct_rows AS replayed, batches, overridden, null_avg
FROM rows JOIN per USING (writer)
"""

# ----------------------------------------------------------------- directory

_NAMES = """
names AS (
  SELECT list_name, CAST(line_no - 1 AS INTEGER) AS position,
    CASE WHEN regexp_matches(line, '^[^,]*,"')
         THEN replace(regexp_extract(line, '^[^,]*,"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE regexp_extract(line, '^[^,]*,([^,]*)', 1) END AS name
  FROM name_lists WHERE line_no BETWEEN 1 AND 100
),
pool AS (
  SELECT CAST(f.position * 100 + s.position AS INTEGER) AS ordinal, f.name || ' ' || s.name AS name
  FROM names f JOIN names s ON f.list_name = 'firstname' AND s.list_name = 'surname'
),
aliases AS (
  SELECT ordinal, name, 'user_' || (ordinal // 1000 + 1) || '_' || (ordinal % 1000) AS uid FROM pool WHERE ordinal < 4000
),
directory AS (
  SELECT name, uid FROM aliases QUALIFY row_number() OVER (PARTITION BY name ORDER BY ordinal DESC) = 1
),
requests AS (
  SELECT request_id, subscriber, route, name, timezone('UTC', requested_at) AS requested_at FROM name_requests
)"""

NAME_LIST_SCAN = _with(_NAMES) + "\nSELECT list_name, position, name FROM names\n"

ALIAS_POOL = _with(_NAMES) + "\nSELECT ordinal, name FROM pool\n"

ASSIGN_ALIASES = _with(_NAMES) + "\nSELECT ordinal, name, uid FROM aliases\n"

NAME_DIRECTORY_BUILD = _with(_NAMES) + "\nSELECT name, uid FROM directory\n"

REQUEST_RESOLUTION = _with(_NAMES) + """
SELECT request_id, route, r.name, d.uid FROM requests r LEFT JOIN directory d ON r.name = d.name
"""

NAME_EXISTS = _with(_NAMES) + """
SELECT n.name, d.uid IS NOT NULL AS exists,
       CASE WHEN d.uid IS NOT NULL THEN 'Name Exists' ELSE 'Name Not Exists' END AS check
FROM (SELECT DISTINCT name FROM requests WHERE name IS NOT NULL) n LEFT JOIN directory d ON n.name = d.name
"""

REQUEST_HIT_RATE = _with(_NAMES) + """
SELECT route, date_trunc('hour', requested_at) AS hour_start, count(*)::BIGINT AS requests,
       count(d.uid)::BIGINT AS resolved,
       count(*) FILTER (WHERE r.name IS NULL OR r.name = '')::BIGINT AS null_names,
       count(DISTINCT r.name)::BIGINT AS distinct_names
FROM requests r LEFT JOIN directory d ON r.name = d.name GROUP BY ALL
"""

WATCHLIST_UNION = _with(_NAMES) + """,
preset AS (SELECT DISTINCT subscriber, name FROM watchlists),
searched AS (SELECT DISTINCT r.subscriber, r.name FROM requests r JOIN directory d ON r.name = d.name
             WHERE r.route IN ('/search', '/'))
SELECT subscriber, name, false AS added FROM preset
UNION ALL
SELECT subscriber, name, true AS added FROM searched
WHERE NOT EXISTS (SELECT 1 FROM preset p WHERE p.subscriber = searched.subscriber AND p.name = searched.name)
"""

WATCHLIST_SUBSCRIBE = _with(_NAMES) + """,
s AS (SELECT r.*, d.uid IS NOT NULL AS known FROM requests r LEFT JOIN directory d ON r.name = d.name
      WHERE r.route IN ('/search', '/')),
ordered AS (SELECT *, row_number() OVER (PARTITION BY subscriber, name, known ORDER BY requested_at, request_id) AS k
            FROM s)
SELECT request_id, subscriber, name,
  CASE WHEN NOT known THEN 'Name Not Exists'
       WHEN k > 1 OR EXISTS (SELECT 1 FROM watchlists w WHERE w.subscriber = ordered.subscriber AND w.name = ordered.name)
            THEN 'Already Subscribed'
       ELSE 'Subscribed' END AS status
FROM ordered
"""

WATCHED_LATEST = _with(_NAMES, """
vlog AS (
  SELECT DISTINCT uid, timezone('UTC', time) AS time, avg, timezone('UTC', written_at) AS written_at, writer, batch_id
  FROM series_log WHERE timezone('UTC', written_at) <= TIMESTAMP '2024-05-06 12:00:00'
),
win AS (SELECT * FROM vlog QUALIFY row_number() OVER (PARTITION BY uid, time ORDER BY written_at DESC, writer DESC, batch_id DESC) = 1),
lv AS (SELECT * FROM win WHERE written_at + INTERVAL 7200 SECOND > TIMESTAMP '2024-05-06 12:00:00'),
newest AS (SELECT uid, time, avg FROM lv QUALIFY row_number() OVER (PARTITION BY uid ORDER BY time DESC) = 1)""") + """
SELECT w.subscriber, w.name, d.uid, n.time, n.avg AS hr
FROM (SELECT DISTINCT subscriber, name FROM watchlists) w
LEFT JOIN directory d ON w.name = d.name LEFT JOIN newest n ON d.uid = n.uid
"""

_AS_OF_REQUEST = """
vlog AS (
  SELECT DISTINCT uid, timezone('UTC', time) AS time, avg, timezone('UTC', written_at) AS written_at, writer, batch_id
  FROM series_log
),
probes AS (SELECT r.request_id, r.requested_at, d.uid FROM requests r JOIN directory d ON r.name = d.name
           WHERE r.route = '{route}'),
seen AS (
  SELECT p.request_id, v.* FROM probes p JOIN vlog v ON v.uid = p.uid AND v.written_at <= p.requested_at
  QUALIFY row_number() OVER (PARTITION BY p.request_id, v.time ORDER BY v.written_at DESC, v.writer DESC, v.batch_id DESC) = 1
),
visible AS (SELECT s.* FROM seen s JOIN probes p USING (request_id)
            WHERE s.written_at + INTERVAL 7200 SECOND > p.requested_at)"""

HISTORY_BY_NAME = _with(_NAMES, _AS_OF_REQUEST.format(route="/hrini")) + """
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY time DESC) AS INTEGER) AS rank,
       uid, time, avg AS hr
FROM visible QUALIFY rank <= 400
"""

LATEST_BY_NAME = _with(_NAMES, _AS_OF_REQUEST.format(route="/hr")) + """
SELECT request_id, uid, time, avg AS hr FROM visible
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY time DESC) = 1
"""

# ---------------------------------------------------------------------- logs

_LOGS = """
toks AS (
  SELECT file_path, line_no, regexp_extract_all(line, '\\S+') AS t FROM sensor_logs
),
lines AS (
  SELECT file_path, line_no, TRY_CAST(regexp_extract(file_path, 'subject10([0-9])\\.dat$', 1) AS INTEGER) AS "group",
         CASE WHEN len(t) >= 3 THEN t[3] END AS token FROM toks
),
kinds AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') AND TRY_CAST(token AS INTEGER) IS NOT NULL THEN 'reading'
                 WHEN token = 'NaN' THEN 'missing' ELSE 'rejected' END AS kind,
         TRY_CAST(token AS INTEGER) AS hr,
         TIMESTAMP '2024-05-06 09:00:00' + line_no * INTERVAL 1 SECOND AS time
  FROM lines
)"""

LOG_READING_QUALITY = _with(_LOGS) + """
SELECT file_path, any_value("group") AS "group", count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'reading')::BIGINT AS readings,
       count(*) FILTER (WHERE kind = 'missing')::BIGINT AS missing,
       count(*) FILTER (WHERE kind = 'rejected')::BIGINT AS rejected,
       max(line_no)::BIGINT AS last_line_no
FROM kinds GROUP BY file_path
"""

SENSOR_LOG_INGEST = _with(_LOGS) + """
SELECT file_path, line_no, "group", hr, time FROM kinds WHERE kind = 'reading'
"""

LOG_REPLAY_WINDOWS = _with(_LOGS) + """,
r AS (SELECT "group", hr, time FROM kinds WHERE kind = 'reading' AND "group" IS NOT NULL),
w AS (SELECT "group", hr, date_trunc('minute', time) - k * INTERVAL 1 MINUTE AS window_start
      FROM r, (VALUES (0), (1)) v(k)),
g AS (SELECT "group", window_start, avg(hr)::DOUBLE AS avg_hr, max(hr) AS max_hr, min(hr) AS min_hr
      FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, 'user_' || "group" || '_' || n AS id,
       avg_hr, max_hr, min_hr
FROM g, range(1000) u(n)
"""

# ------------------------------------------------------------------ lateness

_LATE = """
flagged AS (
  SELECT v.*, EXISTS (SELECT 1 FROM valid q WHERE q.arrival_ts < v.arrival_ts
                      AND q.time > v.time + INTERVAL 120 SECOND) AS dropped
  FROM valid v
),
fw AS (SELECT id, hr, dropped, date_trunc('minute', time) - k * INTERVAL 1 MINUTE AS window_start
       FROM flagged, (VALUES (0), (1)) v(k))"""

WINDOW_STATS_WATERMARK = _with(_MSGS, _LATE) + """
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, id,
       avg(hr)::DOUBLE AS avg_hr, max(hr) AS max_hr, min(hr) AS min_hr
FROM fw WHERE NOT dropped
  AND window_start + INTERVAL 2 MINUTE <= (SELECT max(time) FROM valid) - INTERVAL 2 MINUTE
GROUP BY window_start, id
"""

LATE_ROW_IMPACT = _with(_MSGS, _LATE) + """
SELECT id, window_start, count(*) FILTER (WHERE dropped)::BIGINT AS dropped, avg(hr)::DOUBLE AS all_avg,
       (avg(hr) FILTER (WHERE NOT dropped))::DOUBLE AS kept_avg
FROM fw GROUP BY id, window_start HAVING count(*) FILTER (WHERE dropped) > 0
"""

# ------------------------------------------------------------------- anomaly

HR_ANOMALY_ZSCORE = _with(_MSGS) + """,
stats AS (
  SELECT v."partition", v."offset", v.id, v.time, v.hr,
         count(p.hr)::BIGINT AS n_prior, sum(p.hr)::HUGEINT AS s1, sum(p.hr::HUGEINT * p.hr) AS s2
  FROM valid v LEFT JOIN valid p ON p.id = v.id AND p.time >= v.time - INTERVAL 600 SECOND AND p.time < v.time
  GROUP BY ALL
),
spread AS (SELECT *, n_prior * s2 - s1 * s1 AS n2var FROM stats)
SELECT "partition", "offset", id, time, hr, n_prior,
       CASE WHEN n_prior >= 5 AND n2var > 0 THEN (hr::DOUBLE * n_prior - s1::DOUBLE) / sqrt(n2var::DOUBLE) END AS z,
       coalesce(n_prior >= 5 AND n2var > 0
                AND abs((hr::DOUBLE * n_prior - s1::DOUBLE) / sqrt(n2var::DOUBLE)) > 3, false) AS anomaly
FROM spread
"""

SESSION_GAPS = _with(_MSGS) + """,
marked AS (
  SELECT id, time, hr, CASE WHEN time - lag(time) OVER w <= INTERVAL 2 MINUTE THEN 0 ELSE 1 END AS opens
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY time, "partition", "offset")
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY time, opens DESC ROWS UNBOUNDED PRECEDING) AS span FROM marked
)
SELECT id, min(time) AS span_start, max(time) AS span_end, count(*)::BIGINT AS readings, avg(hr)::DOUBLE AS avg_hr
FROM numbered GROUP BY id, span
"""

HR_ZONE_MINUTES = _with(_MSGS) + """,
minutes AS (SELECT id, date_trunc('minute', time) AS minute, avg(hr) AS hr FROM valid GROUP BY ALL)
SELECT id, date_trunc('hour', minute) AS hour_start, count(*) FILTER (hr < 80) AS rest_minutes,
       count(*) FILTER (hr >= 80 AND hr < 100) AS moderate_minutes, count(*) FILTER (hr >= 100) AS vigorous_minutes
FROM minutes GROUP BY ALL
"""

SERIES_RETENTION_REPORT = """
WITH written AS (
  SELECT DISTINCT uid, timezone('UTC', time) AS time, avg, timezone('UTC', written_at) AS written_at, writer, batch_id FROM series_log
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, time ORDER BY written_at DESC, writer DESC, batch_id DESC) = 1 AS wins,
         written_at + INTERVAL 2 HOUR > TIMESTAMP '2024-05-06 12:00:00' AS alive FROM written
)
SELECT writer, date_trunc('hour', written_at) AS hour_start, count(*) FILTER (wins AND alive) AS live,
       count(*) FILTER (wins AND NOT alive) AS expired, count(*) FILTER (NOT wins) AS superseded
FROM ranked GROUP BY ALL
"""

SERIES_RECONCILIATION = _with(_MSGS, _LOG) + """,
expected AS (
  SELECT uid, date_trunc('hour', time) AS hour_start, count(*) AS n, avg(avg) AS mean FROM (
    SELECT id AS uid, time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS time,
           CAST(round(sum(hr) / count(*)) AS INTEGER) AS avg FROM usable GROUP BY ALL) GROUP BY ALL
),
stored AS (SELECT uid, date_trunc('hour', time) AS hour_start, count(*) AS n, avg(avg) AS mean FROM winners GROUP BY ALL)
SELECT uid, hour_start, coalesce(e.n, 0) AS expected, coalesce(s.n, 0) AS stored,
       coalesce(e.n, 0) - coalesce(s.n, 0) AS shortfall, e.mean AS expected_avg, s.mean AS stored_avg
FROM expected e FULL JOIN stored s USING (uid, hour_start)
"""

HEART_RATE_ALERTS = _with(_MSGS, _WINDOWS) + """,
means AS (SELECT id, window_start, avg(hr)::DOUBLE AS mean FROM wins GROUP BY ALL),
judged AS (SELECT *, CASE WHEN mean > 100 THEN 'high' ELSE 'low' END AS kind FROM means WHERE mean > 100 OR mean < 50),
runs AS (SELECT *, window_start - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY id, kind ORDER BY window_start) AS run FROM judged)
SELECT id, min(window_start) AS alert_start, max(window_start) + INTERVAL 2 MINUTE AS alert_end, kind,
       count(*)::BIGINT AS windows, CASE WHEN kind = 'high' THEN max(mean) ELSE min(mean) END AS peak_avg
FROM runs GROUP BY id, kind, run
"""

DASHBOARD_RECORDS = _with(_MSGS, _NAMES) + """,
points AS (SELECT id AS uid, time_bucket(INTERVAL 2 SECOND, arrival_ts) + INTERVAL 2 SECOND AS time,
                  CAST(round(sum(hr) / count(*)) AS INTEGER) AS hr FROM usable GROUP BY ALL),
asked AS (SELECT request_id, route, uid, requested_at FROM name_requests JOIN directory USING (name) WHERE route IN ('/hrini', '/hr')),
answers AS (SELECT request_id, time, hr FROM asked JOIN points USING (uid)
            WHERE time <= requested_at AND time > requested_at - INTERVAL 2 HOUR
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY time DESC) <= CASE WHEN route = '/hr' THEN 1 ELSE 400 END),
lists AS (SELECT request_id, list({'time': time, 'hr': hr} ORDER BY time DESC) AS records FROM answers GROUP BY request_id)
SELECT request_id, route, uid, coalesce(records, []) AS records FROM asked LEFT JOIN lists USING (request_id)
"""

BY_QUERY = {
    "session_gaps": SESSION_GAPS,
    "hr_zone_minutes": HR_ZONE_MINUTES,
    "series_retention_report": SERIES_RETENTION_REPORT,
    "series_reconciliation": SERIES_RECONCILIATION,
    "window_stats": WINDOW_STATS,
    "window_records": WINDOW_RECORDS,
    "message_decode": MESSAGE_DECODE,
    "typed_decode": TYPED_DECODE,
    "decode_rejects": DECODE_REJECTS,
    "batch_sum_count": BATCH_SUM_COUNT,
    "batch_average": BATCH_AVERAGE,
    "event_time_average": EVENT_TIME_AVERAGE,
    "user_activity_summary": USER_ACTIVITY_SUMMARY,
    "hourly_user_stats": HOURLY_USER_STATS,
    "active_users_per_window": ACTIVE_USERS_PER_WINDOW,
    "busiest_devices": BUSIEST_DEVICES,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "partition_throughput": PARTITION_THROUGHPUT,
    "stale_users": STALE_USERS,
    "arrival_vs_event_average": ARRIVAL_VS_EVENT_AVERAGE,
    "series_upsert": SERIES_UPSERT,
    "series_current": SERIES_CURRENT,
    "series_compaction": SERIES_COMPACTION,
    "series_history": SERIES_HISTORY,
    "series_latest": SERIES_LATEST,
    "series_trailing": SERIES_TRAILING,
    "series_for_users": SERIES_FOR_USERS,
    "series_write_audit": SERIES_WRITE_AUDIT,
    "name_list_scan": NAME_LIST_SCAN,
    "alias_pool": ALIAS_POOL,
    "assign_aliases": ASSIGN_ALIASES,
    "name_directory_build": NAME_DIRECTORY_BUILD,
    "request_resolution": REQUEST_RESOLUTION,
    "name_exists": NAME_EXISTS,
    "request_hit_rate": REQUEST_HIT_RATE,
    "watchlist_union": WATCHLIST_UNION,
    "watchlist_subscribe": WATCHLIST_SUBSCRIBE,
    "watched_latest": WATCHED_LATEST,
    "history_by_name": HISTORY_BY_NAME,
    "latest_by_name": LATEST_BY_NAME,
    "log_reading_quality": LOG_READING_QUALITY,
    "sensor_log_ingest": SENSOR_LOG_INGEST,
    "window_stats_watermark": WINDOW_STATS_WATERMARK,
    "late_row_impact": LATE_ROW_IMPACT,
    "hr_anomaly_zscore": HR_ANOMALY_ZSCORE,
}

STREAM_LATEST = _with(_NAMES, """
vlog AS (
  SELECT DISTINCT uid, timezone('UTC', time) AS time, avg, timezone('UTC', written_at) AS written_at, writer, batch_id
  FROM series_log
),
newest AS (SELECT uid, time, avg FROM vlog
           QUALIFY row_number() OVER (PARTITION BY uid ORDER BY time DESC, written_at DESC, writer DESC, batch_id DESC) = 1)""") + """
SELECT w.subscriber, w.name, d.uid, n.time, n.avg AS hr
FROM (SELECT DISTINCT subscriber, name FROM watchlists) w
JOIN directory d ON w.name = d.name JOIN newest n ON d.uid = n.uid
"""

BY_QUERY.update({
})
