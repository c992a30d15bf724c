"""Plain SQL statements of what the queries in ``queries.py`` return.

They run on DuckDB over the same Parquet tables, registered as views named
``access_lines``, ``edge_lines`` and ``log_files``, and restate the parsing
rules with DuckDB's own regular-expression engine (RE2).  Tests compare each
query's result with its statement; they share no Spark code.
"""

from __future__ import annotations

# One row per line of access_lines (copies of a line are identical rows),
# then the six typed fields.
ACCESS_LOG_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file, "offset", value FROM access_lines
), txt AS (
  SELECT file, "offset", value, regexp_replace(value, '\r\z', '') AS t FROM lines
), log AS (
  SELECT file, "offset", value,
    nullif(regexp_extract(t, '^([0-9A-Fa-f]*[.:][0-9A-Fa-f.:]+) ', 1), '') AS ip,
    nullif(regexp_extract(t, '^[^"]*\[\d{2}/[A-Za-z]{3}/\d{4}:((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), '')
      AS time_of_day,
    TRY_CAST(substr(nullif(regexp_extract(t,
      '^[^"]*\[\d{2}/[A-Za-z]{3}/\d{4}:((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), ''), 1, 2) AS INTEGER) AS hour,
    substr(nullif(regexp_extract(t, '^[^"]*"[A-Z]+ (/[^ "]*)', 1), ''), 2) AS url,
    TRY_CAST(nullif(regexp_extract(t, '^[^"]*"[^"]*"\D*(\d{3})(?: |\z)', 1), '') AS INTEGER) AS status,
    TRY_CAST(nullif(regexp_extract(t, '^[^"]*"[^"]*"\D*\d{3} (?:\d+|-) (\d+(?:\.\d+)?)', 1), '') AS DOUBLE)
      AS resp_time
  FROM txt
)
"""

# The same for edge_lines, whose lines are key=value text.
EDGE_LOG_SQL = r"""
WITH elines AS (
  SELECT DISTINCT file, "offset", value FROM edge_lines
), etxt AS (
  SELECT file, "offset", value, regexp_replace(value, '\r\z', '') AS t FROM elines
), elog AS (
  SELECT file, "offset",
    CASE WHEN nullif(regexp_extract(t, ' client=([^ ]*)', 1), '') = '-' THEN NULL
         ELSE nullif(regexp_extract(t, ' client=([^ ]*)', 1), '') END AS ip,
    nullif(regexp_extract(t, 'ts=\d{4}-\d{2}-\d{2}T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), '') AS time_of_day,
    TRY_CAST(substr(nullif(regexp_extract(t,
      'ts=\d{4}-\d{2}-\d{2}T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), ''), 1, 2) AS INTEGER) AS hour,
    substr(nullif(regexp_extract(t, 'req="[A-Z]+ (/[^ "]*)', 1), ''), 2) AS url,
    TRY_CAST(nullif(regexp_extract(t, ' status=(\d{3})(?:[^0-9]|\z)', 1), '') AS INTEGER) AS status,
    TRY_CAST(nullif(regexp_extract(t, ' rt=(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS resp_time
  FROM etxt
)
"""

HOURS_CTE = ", hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))"

STATUS_HITS_SQL = ACCESS_LOG_SQL + """
SELECT hour, status FROM log WHERE hour IS NOT NULL AND status IS NOT NULL
"""

IP_HITS_SQL = ACCESS_LOG_SQL + """
SELECT ip, hour FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL
"""

URL_HITS_SQL = ACCESS_LOG_SQL + """
SELECT url, time_of_day FROM log WHERE url IS NOT NULL AND time_of_day IS NOT NULL
"""

URL_TIMINGS_SQL = ACCESS_LOG_SQL + """
SELECT url, hour, resp_time FROM log WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL
"""

LOG_TABLE_SQL = ACCESS_LOG_SQL + """
SELECT file, "offset", ip, time_of_day, hour, url, status, resp_time FROM log
WHERE NOT (ip IS NULL AND time_of_day IS NULL AND hour IS NULL AND url IS NULL AND status IS NULL
           AND resp_time IS NULL)
"""

EDGE_LOG_TABLE_SQL = EDGE_LOG_SQL + """
SELECT file, "offset", ip, time_of_day, hour, url, status, resp_time FROM elog
WHERE NOT (ip IS NULL AND time_of_day IS NULL AND hour IS NULL AND url IS NULL AND status IS NULL
           AND resp_time IS NULL)
"""

STATUS_HOUR_COUNTS_SQL = ACCESS_LOG_SQL + """
SELECT hour, status, count(*) AS requests FROM log
WHERE hour IS NOT NULL AND status IS NOT NULL GROUP BY hour, status
"""

STATUS_COUNTS_SQL = ACCESS_LOG_SQL + """
SELECT status, count(*) AS requests FROM log
WHERE hour IS NOT NULL AND status IS NOT NULL GROUP BY status
"""

STATUS_PIVOT_SQL = ACCESS_LOG_SQL + """
SELECT hour, count(*) FILTER (WHERE status = 200) AS s200, count(*) FILTER (WHERE status = 400) AS s400,
       count(*) FILTER (WHERE status = 404) AS s404
FROM log WHERE hour IS NOT NULL AND status IS NOT NULL GROUP BY hour
"""

STATUS_TOTALS_SQL = ACCESS_LOG_SQL + """, codes AS (SELECT unnest([200, 400, 404]) AS status)
SELECT c.status, CAST(count(l.status) AS BIGINT) AS requests
FROM codes c LEFT JOIN (SELECT status FROM log WHERE hour IS NOT NULL AND status IS NOT NULL) l
  ON l.status = c.status
GROUP BY c.status
"""

STATUS_HOURLY_SQL = ACCESS_LOG_SQL + HOURS_CTE + """
SELECT h.hour,
  count(l.status) FILTER (WHERE l.status = 200) AS s200,
  count(l.status) FILTER (WHERE l.status = 400) AS s400,
  count(l.status) FILTER (WHERE l.status = 404) AS s404
FROM hours h LEFT JOIN (SELECT hour, status FROM log WHERE hour IS NOT NULL AND status IS NOT NULL) l
  ON l.hour = h.hour
GROUP BY h.hour
"""

WITH_TOTALS_STATUS_HOUR_SQL = ACCESS_LOG_SQL + """
SELECT status, hour, count(*) AS requests FROM log WHERE hour IS NOT NULL AND status IS NOT NULL
GROUP BY GROUPING SETS ((status, hour), (status))
"""

IP_HOUR_COUNTS_SQL = ACCESS_LOG_SQL + """
SELECT ip, hour, count(*) AS requests FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL GROUP BY ip, hour
"""

IP_TOTALS_SQL = ACCESS_LOG_SQL + """
SELECT ip, count(*) AS requests FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL GROUP BY ip
"""

DISTINCT_IPS_SQL = ACCESS_LOG_SQL + """
SELECT DISTINCT ip FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL
"""

IP_HOURLY_SQL = ACCESS_LOG_SQL + HOURS_CTE + """
, hits AS (SELECT ip, hour FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL)
, ips AS (SELECT DISTINCT ip FROM hits)
, counts AS (SELECT ip, hour, count(*) AS n FROM hits GROUP BY ip, hour)
SELECT i.ip, h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS requests
FROM ips i CROSS JOIN hours h LEFT JOIN counts c ON c.ip = i.ip AND c.hour = h.hour
"""

WITH_TOTALS_IP_HOUR_SQL = ACCESS_LOG_SQL + """
SELECT ip, hour, count(*) AS requests FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL
GROUP BY GROUPING SETS ((ip, hour), (ip))
"""

URL_SECOND_COUNTS_SQL = ACCESS_LOG_SQL + """
SELECT url, time_of_day, count(*) AS requests FROM log
WHERE url IS NOT NULL AND time_of_day IS NOT NULL GROUP BY url, time_of_day
"""

URL_TOTALS_SQL = ACCESS_LOG_SQL + """
SELECT url, count(*) AS requests FROM log WHERE url IS NOT NULL AND time_of_day IS NOT NULL GROUP BY url
"""

WITH_TOTALS_URL_SECOND_SQL = ACCESS_LOG_SQL + """
SELECT url, time_of_day, count(*) AS requests FROM log WHERE url IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY GROUPING SETS ((url, time_of_day), (url))
"""

_TIMINGS = "(SELECT url, hour, resp_time FROM log WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL)"

URL_HOUR_AVG_SQL = ACCESS_LOG_SQL + f"""
SELECT url, hour, avg(resp_time) AS avg_resp_time FROM {_TIMINGS} t GROUP BY url, hour
"""

URL_AVG_SQL = ACCESS_LOG_SQL + f"""
SELECT url, avg(resp_time) AS avg_resp_time FROM {_TIMINGS} t GROUP BY url
"""

URL_HOURLY_AVG_SQL = ACCESS_LOG_SQL + HOURS_CTE + f"""
, t AS {_TIMINGS}
, urls AS (SELECT DISTINCT url FROM t)
, means AS (SELECT url, hour, avg(resp_time) AS m FROM t GROUP BY url, hour)
SELECT u.url, h.hour, coalesce(m.m, 0.0) AS avg_resp_time
FROM urls u CROSS JOIN hours h LEFT JOIN means m ON m.url = u.url AND m.hour = h.hour
"""

WITH_TOTALS_URL_HOUR_AVG_SQL = ACCESS_LOG_SQL + f"""
SELECT url, hour, avg(resp_time) AS avg_resp_time FROM {_TIMINGS} t
GROUP BY GROUPING SETS ((url, hour), (url))
"""

MERGE_URL_HOUR_AVG_SQL = ACCESS_LOG_SQL + f"""
SELECT url, hour, count(*) AS requests, avg(resp_time) AS avg_resp_time FROM {_TIMINGS} t GROUP BY url, hour
"""

STATUS_REPORT_SQL = ACCESS_LOG_SQL + HOURS_CTE + """
, per_hour AS (
  SELECT h.hour,
    count(l.status) FILTER (WHERE l.status = 200) AS a,
    count(l.status) FILTER (WHERE l.status = 400) AS b,
    count(l.status) FILTER (WHERE l.status = 404) AS c,
    count(l.status) AS n
  FROM hours h LEFT JOIN (SELECT hour, status FROM log WHERE hour IS NOT NULL AND status IS NOT NULL) l
    ON l.hour = h.hour
  GROUP BY h.hour
), totals AS (SELECT sum(a) AS a, sum(b) AS b, sum(c) AS c FROM per_hour)
SELECT '1.txt' AS file, '' AS key, 0 AS seq, '200:' || CAST(a AS BIGINT) || chr(9) AS line FROM totals
UNION ALL SELECT '1.txt', '', 1, '400:' || CAST(b AS BIGINT) || chr(9) FROM totals
UNION ALL SELECT '1.txt', '', 2, '404:' || CAST(c AS BIGINT) || chr(9) FROM totals
UNION ALL
SELECT '1.txt', '', 3 + hour,
  hour || ':00-' || (hour + 1) || ':00' || chr(9) || '200:' || a || ' 400:' || b || ' 404:' || c
  || CASE WHEN n > 0 THEN ' ' ELSE '' END
FROM per_hour
"""

IP_REPORT_SQL = ACCESS_LOG_SQL + HOURS_CTE + """
, hits AS (SELECT ip, hour FROM log WHERE ip IS NOT NULL AND hour IS NOT NULL)
, totals AS (SELECT ip, count(*) AS n FROM hits GROUP BY ip)
, counts AS (SELECT ip, hour, count(*) AS n FROM hits GROUP BY ip, hour)
SELECT replace(ip, '/', '-') || '.txt' AS file, ip AS key, 0 AS seq, ip || ':' || n || chr(9) AS line
FROM totals
UNION ALL
SELECT replace(t.ip, '/', '-') || '.txt', t.ip, 1 + h.hour,
  h.hour || ':00-' || (h.hour + 1) || ':00' || chr(9) || chr(9) || coalesce(c.n, 0)
FROM totals t CROSS JOIN hours h LEFT JOIN counts c ON c.ip = t.ip AND c.hour = h.hour
"""

URL_REPORT_SQL = ACCESS_LOG_SQL + """
, hits AS (SELECT url, time_of_day FROM log WHERE url IS NOT NULL AND time_of_day IS NOT NULL)
SELECT replace(url, '/', '-') || '.txt' AS file, url AS key, 0 AS seq, url || ':' || count(*) || chr(9) AS line
FROM hits GROUP BY url
UNION ALL
SELECT replace(url, '/', '-') || '.txt', url,
  1 + 3600 * CAST(substr(time_of_day, 1, 2) AS INTEGER) + 60 * CAST(substr(time_of_day, 4, 2) AS INTEGER)
    + CAST(substr(time_of_day, 7, 2) AS INTEGER),
  time_of_day || chr(9) || count(*)
FROM hits GROUP BY url, time_of_day
"""

_JOB_COUNTS = """
  count(*) AS lines,
  count(*) FILTER (WHERE hour IS NOT NULL AND status IS NOT NULL) AS status_n,
  count(*) FILTER (WHERE ip IS NOT NULL AND hour IS NOT NULL) AS client_n,
  count(*) FILTER (WHERE url IS NOT NULL AND time_of_day IS NOT NULL) AS url_n,
  count(*) FILTER (WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL) AS latency_n
"""

JOB_INPUT_COUNTS_SQL = ACCESS_LOG_SQL + f"""
, c AS (SELECT {_JOB_COUNTS} FROM log)
SELECT 'status' AS job, lines, status_n AS counted FROM c
UNION ALL SELECT 'client', lines, client_n FROM c
UNION ALL SELECT 'url', lines, url_n FROM c
UNION ALL SELECT 'latency', lines, latency_n FROM c
"""

MALFORMED_LINES_SQL = ACCESS_LOG_SQL + """
, flagged AS (
  SELECT file, "offset", value, list_filter([
      CASE WHEN hour IS NULL OR status IS NULL THEN 'status' END,
      CASE WHEN ip IS NULL OR hour IS NULL THEN 'client' END,
      CASE WHEN url IS NULL OR time_of_day IS NULL THEN 'url' END,
      CASE WHEN url IS NULL OR hour IS NULL OR resp_time IS NULL THEN 'latency' END], lambda x: x IS NOT NULL)
    AS skipped_by
  FROM log
)
SELECT file, "offset", value, skipped_by FROM flagged WHERE len(skipped_by) > 0
"""

FILE_LINE_COUNTS_SQL = """
WITH d AS (
  SELECT file, sum(n) AS lines FROM (
    SELECT file, count(DISTINCT "offset") AS n FROM access_lines GROUP BY file
    UNION ALL SELECT file, count(DISTINCT "offset") AS n FROM edge_lines GROUP BY file
  ) GROUP BY file
)
SELECT coalesce(m.file, d.file) AS file, m.file IS NOT NULL AS listed, m.layout,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS lines
FROM log_files m FULL OUTER JOIN d ON m.file = d.file
"""

REPORT_FILE_COLLISIONS_SQL = ACCESS_LOG_SQL + """
, urls AS (
  SELECT DISTINCT url FROM log
  WHERE url IS NOT NULL AND (time_of_day IS NOT NULL OR (hour IS NOT NULL AND resp_time IS NOT NULL))
)
SELECT replace(url, '/', '-') || '.txt' AS file, list_sort(list(url)) AS urls
FROM urls GROUP BY 1 HAVING count(*) >= 2
"""

READ_LOGS_SQL = """
SELECT DISTINCT file, "offset", value FROM (
  SELECT file, "offset", value FROM access_lines UNION ALL SELECT file, "offset", value FROM edge_lines
) WHERE starts_with(file, '/logs/')
"""

EXTRACT_FIELDS_SQL = r"""
SELECT DISTINCT file, "offset",
  regexp_extract(value, ' pop=([a-z0-9]+) .* cache=([A-Z]+)', 1) AS pop,
  regexp_extract(value, ' pop=([a-z0-9]+) .* cache=([A-Z]+)', 2) AS cache
FROM edge_lines WHERE regexp_matches(value, ' pop=([a-z0-9]+) .* cache=([A-Z]+)')
"""

EDGE_STATUS_HOURLY_SQL = EDGE_LOG_SQL + HOURS_CTE + """
SELECT h.hour,
  count(l.status) FILTER (WHERE l.status = 200) AS s200,
  count(l.status) FILTER (WHERE l.status = 400) AS s400,
  count(l.status) FILTER (WHERE l.status = 404) AS s404
FROM hours h LEFT JOIN (SELECT hour, status FROM elog WHERE hour IS NOT NULL AND status IS NOT NULL) l
  ON l.hour = h.hour
GROUP BY h.hour
"""

EDGE_URL_AVG_SQL = EDGE_LOG_SQL + """
SELECT url, count(*) AS requests, avg(resp_time) AS avg_resp_time FROM elog
WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL GROUP BY url
"""

EDGE_IP_HOURLY_SQL = EDGE_LOG_SQL + HOURS_CTE + """
, hits AS (SELECT ip, hour FROM elog WHERE ip IS NOT NULL AND hour IS NOT NULL)
, ips AS (SELECT DISTINCT ip FROM hits)
, counts AS (SELECT ip, hour, count(*) AS n FROM hits GROUP BY ip, hour)
SELECT i.ip, h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS requests
FROM ips i CROSS JOIN hours h LEFT JOIN counts c ON c.ip = i.ip AND c.hour = h.hour
"""

CACHE_OUTCOME_HOURLY_SQL = r"""
WITH elines AS (SELECT DISTINCT file, "offset", regexp_replace(value, '\r\z', '') AS t FROM edge_lines),
rows AS (
  SELECT TRY_CAST(substr(nullif(regexp_extract(t,
           'ts=\d{4}-\d{2}-\d{2}T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), ''), 1, 2) AS INTEGER) AS hour,
         nullif(regexp_extract(t, ' cache=([A-Z]+)', 1), '') AS cache
  FROM elines
), hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour,
  count(r.cache) FILTER (WHERE r.cache = 'HIT') AS hit,
  count(r.cache) FILTER (WHERE r.cache = 'MISS') AS miss,
  count(r.cache) FILTER (WHERE r.cache = 'BYPASS') AS bypass,
  count(r.cache) FILTER (WHERE r.cache = 'EXPIRED') AS expired,
  CASE WHEN count(r.cache) = 0 THEN NULL
       ELSE (count(r.cache) FILTER (WHERE r.cache = 'HIT'))::DOUBLE / count(r.cache) END AS hit_ratio
FROM hours h LEFT JOIN (SELECT hour, cache FROM rows WHERE hour IS NOT NULL AND cache IS NOT NULL) r
  ON r.hour = h.hour
GROUP BY h.hour
"""

_BOTH = (
    ACCESS_LOG_SQL
    + EDGE_LOG_SQL.replace("WITH elines AS", ", elines AS", 1)
    + """, both_logs AS (
  SELECT ip, time_of_day, hour, url, status, resp_time FROM log
  UNION ALL SELECT ip, time_of_day, hour, url, status, resp_time FROM elog
)"""
)

ALL_SOURCES_STATUS_HOURLY_SQL = _BOTH + HOURS_CTE + """
SELECT h.hour,
  count(l.status) FILTER (WHERE l.status = 200) AS s200,
  count(l.status) FILTER (WHERE l.status = 400) AS s400,
  count(l.status) FILTER (WHERE l.status = 404) AS s404
FROM hours h LEFT JOIN (SELECT hour, status FROM both_logs WHERE hour IS NOT NULL AND status IS NOT NULL) l
  ON l.hour = h.hour
GROUP BY h.hour
"""

ALL_SOURCES_URL_TOTALS_SQL = _BOTH + """
SELECT url, count(*) AS requests FROM both_logs WHERE url IS NOT NULL AND time_of_day IS NOT NULL GROUP BY url
"""

CLOSED_FILES_STATUS_HOURLY_SQL = ACCESS_LOG_SQL + HOURS_CTE + """
, closed AS (
  SELECT file FROM log_files
  WHERE rotated_at IS NOT NULL AND rotated_at <= TIMESTAMPTZ '2025-03-20 00:00:00+00'
)
SELECT h.hour,
  count(l.status) FILTER (WHERE l.status = 200) AS s200,
  count(l.status) FILTER (WHERE l.status = 400) AS s400,
  count(l.status) FILTER (WHERE l.status = 404) AS s404
FROM hours h LEFT JOIN (
  SELECT hour, status FROM log WHERE hour IS NOT NULL AND status IS NOT NULL AND file IN (SELECT file FROM closed)
) l ON l.hour = h.hour
GROUP BY h.hour
"""

# The typed access log with its written instants (UTC) and response times in milliseconds.
TIMED_LOG_SQL = ACCESS_LOG_SQL + r""", stamped AS (
  SELECT file, "offset",
    regexp_extract(value, '^[^"]*\[(\d{2}/[A-Za-z]{3}/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?( [+-]\d{4})?',
      ['clock', 'decimals', 'utc']) AS s,
    nullif(regexp_extract(regexp_replace(value, '\r\z', ''), '^[^"]*"[^"]*"\D*\d{3} (?:\d+|-) (\d+(?:\.\d+)?)', 1), '') AS time
  FROM lines
), dated AS (
  SELECT t.file, t."offset", try_strptime(s.clock, '%d/%b/%Y:%H:%M:%S') + to_microseconds(CAST(
      round(coalesce(TRY_CAST('0' || s.decimals AS DOUBLE), 0) * 1000000) AS BIGINT)) AS clock,
    coalesce(nullif(trim(s.utc), ''), tz_offset) AS utc,
    CASE WHEN contains(time, '.') THEN TRY_CAST(time || 'e3' AS DOUBLE) ELSE TRY_CAST(time AS DOUBLE) END AS millis
  FROM stamped t LEFT JOIN log_files USING (file)
), timed AS (
  SELECT log.*, millis, clock - to_minutes(CAST(CASE WHEN utc LIKE '-%' THEN -1 ELSE 1 END
      * (60 * CAST(substr(utc, 2, 2) AS INTEGER) + CAST(substr(utc, -2) AS INTEGER)) AS BIGINT)) AS instant
  FROM log JOIN dated USING (file, "offset")
)
"""

_VISITS_CTE = """, begun AS (
  SELECT *, coalesce(instant - lag(instant) OVER (PARTITION BY ip ORDER BY instant, file, "offset") > INTERVAL 30 MINUTE, true) AS begins
  FROM timed WHERE ip IS NOT NULL AND instant IS NOT NULL
), visits AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ip ORDER BY instant, file, "offset") AS visit FROM begun
)
"""

VISITOR_SESSIONS_SQL = TIMED_LOG_SQL + _VISITS_CTE + """
SELECT ip, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS requests, count(DISTINCT url) AS urls
FROM visits GROUP BY ip, visit
"""

NEXT_PAGES_SQL = TIMED_LOG_SQL + _VISITS_CTE + r""", pages AS (
  SELECT ip, visit, instant, file, "offset", regexp_extract(url, '^[^?#]*') AS page FROM visits WHERE url IS NOT NULL
), steps AS (
  SELECT page, lead(page) OVER (PARTITION BY ip, visit ORDER BY instant, file, "offset") AS next_page FROM pages
)
SELECT page, next_page, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps GROUP BY page, next_page
"""

URL_LATENCY_PERCENTILES_SQL = TIMED_LOG_SQL + EDGE_LOG_SQL.replace("WITH", ",", 1) + r""", times AS (
  SELECT url, 'origin' AS source, millis FROM timed
  WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL
  UNION ALL
  SELECT url, 'edge', TRY_CAST(regexp_extract(t, ' rt=(\d+(?:\.\d+)?)', 1) || 'e3' AS DOUBLE)
  FROM elog JOIN etxt USING (file, "offset") WHERE url IS NOT NULL AND hour IS NOT NULL AND resp_time IS NOT NULL
)
SELECT url, source, count(*) AS requests, avg(millis) AS mean_ms, quantile_disc(millis, 0.5) AS p50_ms,
  quantile_disc(millis, 0.95) AS p95_ms, quantile_disc(millis, 0.99) AS p99_ms
FROM times GROUP BY url, source
"""

REBUILD_LOG_FILES_SQL = """
WITH lines AS (
  SELECT DISTINCT 'access' AS layout, file, "offset", strlen(value) + 1 AS size FROM access_lines
  UNION ALL
  SELECT DISTINCT 'edge', file, "offset", strlen(value) + 1 FROM edge_lines
), placed AS (
  SELECT *, coalesce(lag("offset" + size) OVER (PARTITION BY layout, file ORDER BY "offset"), 0) AS expected FROM lines
)
SELECT file, layout, count(*) AS lines, CAST(sum(size) AS BIGINT) AS bytes, count(*) FILTER (WHERE "offset" <> expected) AS gaps
FROM placed GROUP BY file, layout
"""

# Counts every request in every second it touches, then joins seconds with equal counts.
REQUESTS_IN_FLIGHT_SQL = TIMED_LOG_SQL + """, seconds AS (
  SELECT host, unnest(range(CAST(floor(epoch_us(instant) / 1000000) AS BIGINT),
    CAST(floor((epoch_us(instant) + floor(round(millis * 1000, 3))) / 1000000) AS BIGINT) + 1)) AS second
  FROM timed LEFT JOIN log_files USING (file)
  WHERE instant IS NOT NULL AND resp_time IS NOT NULL AND millis <= 2147483647
), counted AS (
  SELECT host, second, count(*) AS requests FROM seconds GROUP BY host, second
), stretches AS (
  SELECT *, second - row_number() OVER (PARTITION BY host, requests ORDER BY second) AS stretch FROM counted
)
SELECT host, make_timestamp(min(second) * 1000000) AS from_at, make_timestamp(max(second) * 1000000) AS to_at, requests
FROM stretches GROUP BY host, requests, stretch
"""

WEEKLY_CLIENTS_SQL = TIMED_LOG_SQL + """, clients AS (
  SELECT DISTINCT CAST(date_trunc('week', clock) AS DATE) AS week, ip FROM log JOIN dated USING (file, "offset")
  WHERE ip IS NOT NULL AND clock IS NOT NULL
)
SELECT now.week, count(*) AS clients, count(before.ip) AS returned
FROM clients now LEFT JOIN clients before ON before.ip = now.ip AND before.week = now.week - 7
GROUP BY now.week
"""

# Compares every miss with every request for its URL.
CACHE_MISS_ORIGIN_TIMES_SQL = TIMED_LOG_SQL + EDGE_LOG_SQL.replace("WITH", ",", 1) + r""", read AS (
  SELECT file, "offset", url, TRY_CAST(nullif(regexp_extract(t, ' rt=(\d+(?:\.\d+)?)', 1), '') || 'e3' AS DOUBLE) AS edge_ms,
    regexp_extract(t, 'ts=(\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?([+-]\d{2}:\d{2}|Z)?',
      ['clock', 'decimals', 'utc']) AS s
  FROM elog JOIN etxt USING (file, "offset") WHERE url IS NOT NULL AND regexp_extract(t, ' cache=([^ ]*)', 1) = 'MISS'
), misses AS (
  SELECT file, "offset", url, edge_ms, epoch_us(try_strptime(s.clock, '%Y-%m-%dT%H:%M:%S'))
    + CAST(round(coalesce(TRY_CAST('0' || s.decimals AS DOUBLE), 0) * 1000000) AS BIGINT)
    - CASE WHEN utc = 'Z' THEN 0 ELSE CASE WHEN utc LIKE '-%' THEN -60000000 ELSE 60000000 END
        * (60 * CAST(substr(utc, 2, 2) AS BIGINT) + CAST(substr(utc, -2) AS BIGINT)) END AS missed
  FROM (SELECT r.*, coalesce(nullif(s.utc, ''), tz_offset) AS utc FROM read r LEFT JOIN log_files USING (file))
), pairs AS (
  SELECT m.*, r.millis AS origin_ms, (epoch_us(r.instant) - missed) / 1000000 AS gap_s, row_number() OVER (
    PARTITION BY m.file, m."offset" ORDER BY abs(epoch_us(r.instant) - missed), r.instant, r.file, r."offset") AS place
  FROM misses m LEFT JOIN timed r ON r.url = m.url AND r.resp_time IS NOT NULL AND abs(epoch_us(r.instant) - missed) <= 3600000000
  WHERE missed IS NOT NULL
)
SELECT file, "offset", url, edge_ms, origin_ms, gap_s FROM pairs WHERE place = 1
"""

# Compares every old line of a URL with every new one.
SLOWER_URLS_SQL = TIMED_LOG_SQL + """, old AS (
  SELECT url, millis FROM timed WHERE url IS NOT NULL AND hour IS NOT NULL AND millis IS NOT NULL AND instant < TIMESTAMP '2025-03-20'
), new AS (
  SELECT url, millis FROM timed WHERE url IS NOT NULL AND hour IS NOT NULL AND millis IS NOT NULL AND instant >= TIMESTAMP '2025-03-20'
), pairs AS (
  SELECT o.url, avg(CASE WHEN n.millis > o.millis THEN 1.0 WHEN n.millis = o.millis THEN 0.5 ELSE 0.0 END) AS slower
  FROM old o JOIN new n USING (url) GROUP BY o.url
)
SELECT url, o.n AS old_requests, n.n AS new_requests, o.p50 AS old_p50_ms, n.p50 AS new_p50_ms, slower
FROM pairs JOIN (SELECT url, count(*) AS n, quantile_disc(millis, 0.5) AS p50 FROM old GROUP BY url) o USING (url)
JOIN (SELECT url, count(*) AS n, quantile_disc(millis, 0.5) AS p50 FROM new GROUP BY url) n USING (url)
"""

CHRONOLOGICAL_LOG_SQL = TIMED_LOG_SQL + """, placed AS (
  SELECT file, "offset", value, coalesce(
    last_value(instant IGNORE NULLS) OVER (PARTITION BY file ORDER BY "offset"),
    first_value(instant IGNORE NULLS) OVER (PARTITION BY file ORDER BY "offset" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
  ) AS logged_at FROM timed
)
SELECT file, "offset", row_number() OVER (ORDER BY logged_at NULLS LAST, file, "offset") AS line_no, logged_at, value FROM placed
"""

# Looks back from every single request.
RATE_LIMIT_TRIAL_SQL = TIMED_LOG_SQL + """, hits AS (
  SELECT ip, instant, row_number() OVER (PARTITION BY ip ORDER BY instant) AS place FROM timed WHERE ip IS NOT NULL AND instant IS NOT NULL
), judged AS (
  SELECT h.ip, h.instant, coalesce(h.instant - p.instant < INTERVAL 24 HOUR, false) AS refused
  FROM hits h LEFT JOIN hits p ON p.ip = h.ip AND p.place = h.place - 10
)
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE refused) AS refused, min(instant) FILTER (WHERE refused) AS first_refused_at
FROM judged GROUP BY ip HAVING count(*) FILTER (WHERE refused) > 0
"""

# Query name to statement.  Stored tables kept by batches or by a stream
# must end equal to the batch query over the whole table.
STATEMENTS = {
    "read_logs": READ_LOGS_SQL,
    "extract_fields": EXTRACT_FIELDS_SQL,
    "status_hits": STATUS_HITS_SQL,
    "ip_hits": IP_HITS_SQL,
    "url_hits": URL_HITS_SQL,
    "url_timings": URL_TIMINGS_SQL,
    "status_hour_counts": STATUS_HOUR_COUNTS_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "status_pivot": STATUS_PIVOT_SQL,
    "status_totals": STATUS_TOTALS_SQL,
    "status_hourly": STATUS_HOURLY_SQL,
    "with_totals_status_hour": WITH_TOTALS_STATUS_HOUR_SQL,
    "url_hour_avg": URL_HOUR_AVG_SQL,
    "url_avg": URL_AVG_SQL,
    "url_hourly_avg": URL_HOURLY_AVG_SQL,
    "with_totals_url_hour_avg": WITH_TOTALS_URL_HOUR_AVG_SQL,
    "edge_status_hourly": EDGE_STATUS_HOURLY_SQL,
    "edge_url_avg": EDGE_URL_AVG_SQL,
    "cache_outcome_hourly": CACHE_OUTCOME_HOURLY_SQL,
    "url_latency_percentiles": URL_LATENCY_PERCENTILES_SQL,
    "requests_in_flight": REQUESTS_IN_FLIGHT_SQL,
    "weekly_clients": WEEKLY_CLIENTS_SQL,
    "cache_miss_origin_times": CACHE_MISS_ORIGIN_TIMES_SQL,
    "slower_urls": SLOWER_URLS_SQL,
    "chronological_log_job": CHRONOLOGICAL_LOG_SQL,
    "rate_limit_trial": RATE_LIMIT_TRIAL_SQL,
}
