"""Reference SQL: what each named job returns, stated independently in DuckDB SQL.

Tests run these against the same parquet tables (registered as views under
their table names) and compare with the Spark jobs.  They restate the rules
directly — group-bys, predicates and, for panes, a recursive definition of
the deadlines — so they are slow but easy to check by eye.  Times are naive
UTC timestamps; windows use floor arithmetic on epoch milliseconds.
"""

from __future__ import annotations

from ledgerlane.functions.parse import decimal_digit_map


def _ws(ms: str, size_ms: int) -> str:
    """Epoch-aligned window start (floor) of a millisecond column."""
    return f"({ms} - ((({ms} % {size_ms}) + {size_ms}) % {size_ms}))"


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def _line(start: str, end: str, sender: str, total: str) -> str:
    return (f"strftime({start}, '%Y/%m/%d %H:%M:%S') || ' - ' || strftime({end}, '%Y/%m/%d %H:%M:%S')"
            f" || ' -> ' || {sender} || ':' || chr(9) || CAST({total} AS VARCHAR)")


def window_totals_sql(size_ms: int) -> str:
    """Per (window, sender) totals of ``transfer_stream``."""
    return f"""
SELECT {_ts('ws')} AS window_start, {_ts(f'ws + {size_ms}')} AS window_end,
       from_account_id, CAST(sum(amount) AS BIGINT) AS total_amount
FROM (SELECT from_account_id, amount, {_ws('timestamp_ms', size_ms)} AS ws FROM transfer_stream)
GROUP BY ws, from_account_id
"""


SENDER_AMOUNTS = "SELECT from_account_id, amount FROM transfer_stream"

WITH_EVENT_TIME = f"""
SELECT from_account_id, amount, timestamp_ms, {_ts('timestamp_ms')} AS event_time
FROM transfer_stream
"""

WINDOW_ASSIGNMENT = f"""
SELECT from_account_id, amount, {_ts('timestamp_ms')} AS event_time,
       {_ts(_ws('timestamp_ms', 600000))} AS window_start,
       {_ts(_ws('timestamp_ms', 600000) + ' + 600000')} AS window_end
FROM transfer_stream
"""

SENDER_TOTALS = """
SELECT from_account_id, CAST(sum(amount) AS BIGINT) AS total_amount
FROM transfer_stream GROUP BY from_account_id
"""

MINUTE_SENDER_TOTALS = window_totals_sql(60_000)
TEN_MINUTE_SENDER_TOTALS = window_totals_sql(600_000)
HOURLY_SENDER_TOTALS = window_totals_sql(3_600_000)
DAILY_SENDER_TOTALS = window_totals_sql(86_400_000)
WEEKLY_SENDER_TOTALS = window_totals_sql(7 * 86_400_000)

TOTALS_RECONCILIATION = f"""
WITH a AS (SELECT from_account_id, CAST(sum(amount) AS BIGINT) AS all_time_total
           FROM transfer_stream GROUP BY 1),
     t AS (SELECT from_account_id, CAST(sum(total_amount) AS BIGINT) AS s FROM ({TEN_MINUTE_SENDER_TOTALS}) GROUP BY 1),
     h AS (SELECT from_account_id, CAST(sum(total_amount) AS BIGINT) AS s FROM ({HOURLY_SENDER_TOTALS}) GROUP BY 1),
     d AS (SELECT from_account_id, CAST(sum(total_amount) AS BIGINT) AS s FROM ({DAILY_SENDER_TOTALS}) GROUP BY 1)
SELECT a.from_account_id, a.all_time_total, t.s AS ten_minute_sum, h.s AS hourly_sum, d.s AS daily_sum,
       (t.s = a.all_time_total AND h.s = a.all_time_total AND d.s = a.all_time_total) AS consistent
FROM a JOIN t USING (from_account_id) JOIN h USING (from_account_id) JOIN d USING (from_account_id)
"""

FORMAT_PERIODIC_LINES = f"""
SELECT window_start, from_account_id,
       {_line('window_start', 'window_end', 'from_account_id', 'total_amount')} AS value
FROM ({TEN_MINUTE_SENDER_TOTALS})
"""

FORMAT_GLOBAL_LINES = f"""
SELECT from_account_id, from_account_id || ':' || chr(9) || CAST(total_amount AS VARCHAR) AS value
FROM ({SENDER_TOTALS})
"""

WRITE_REPORT_TEXT = f"SELECT value FROM ({FORMAT_PERIODIC_LINES})"
WINDOWED_REPORT_FILES = f"SELECT window_start, value FROM ({FORMAT_PERIODIC_LINES})"

_ADMITTED_20M = f"""
SELECT *, {_ws('timestamp_ms', 1_200_000)} AS ws, (epoch_us(arrival_time) // 1000) AS a
FROM transfer_stream
"""

TOO_LATE_TRANSFERS = f"""
SELECT from_account_id, to_account_id, amount, timestamp_ms, arrival_time, {_ts('ws')} AS window_start
FROM ({_ADMITTED_20M}) WHERE a >= ws + 1200000 + 3600000
"""

LATE_CORRECTIONS = f"""
SELECT {_ts('ws')} AS window_start, from_account_id,
       CAST(sum(amount) FILTER (WHERE a < ws + 1200000) AS BIGINT) AS on_time_total,
       CAST(sum(amount) AS BIGINT) AS final_total,
       CAST(sum(amount) - coalesce(sum(amount) FILTER (WHERE a < ws + 1200000), 0) AS BIGINT) AS correction
FROM ({_ADMITTED_20M}) WHERE a < ws + 1200000 + 3600000
GROUP BY ws, from_account_id
HAVING count(*) FILTER (WHERE a >= ws + 1200000) > 0
"""


def admitted_totals_sql(size_ms: int, lateness_ms: int) -> str:
    """Per (window, sender) totals of rows arriving before window end + grace period."""
    return f"""
SELECT {_ts('ws')} AS window_start, {_ts(f'ws + {size_ms}')} AS window_end, from_account_id,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM (SELECT from_account_id, amount, {_ws('timestamp_ms', size_ms)} AS ws,
             (epoch_us(arrival_time) // 1000) AS a FROM transfer_stream)
WHERE a < ws + {size_ms + lateness_ms}
GROUP BY ws, from_account_id
"""


STREAM_PERIODIC_TOTALS = admitted_totals_sql(1_200_000, 3_600_000)
LATEST_TOTALS_UPSERT = STREAM_PERIODIC_TOTALS
TEN_SECOND_STREAM_TOTALS = admitted_totals_sql(10_000, 86_400_000)
STREAM_SENDER_TOTALS = SENDER_TOTALS

STREAM_READ_TRANSFERS = f"""
SELECT from_account_id, to_account_id, amount, timestamp_ms, arrival_time,
       {_ts('timestamp_ms')} AS event_time
FROM transfer_stream
"""


def pane_log_sql(size_ms: int, lateness_ms: int, early_ms: int, late_ms: int,
                 source: str = "transfer_stream") -> str:
    """Every pane of per-(window, sender) totals under the arrival clock, defined recursively.

    ``source`` is a table or parenthesised query with ``from_account_id,
    amount, timestamp_ms, arrival_time``.  Columns: window_start, window_end,
    from_account_id, total_amount, timing, pane_index, is_last.
    """
    return f"""
WITH RECURSIVE stamped AS (
    SELECT from_account_id AS k, amount, (epoch_us(arrival_time) // 1000) AS a,
           {_ws('timestamp_ms', size_ms)} + {size_ms} AS e
    FROM {source}
), kept AS (
    SELECT *, a >= e AS late, CASE WHEN a >= e THEN {late_ms} ELSE {early_ms} END AS delay
    FROM stamped WHERE a < e + {lateness_ms}
), due(k, e, late, t) AS (
    SELECT k, e, late, min(a + delay) FROM kept GROUP BY k, e, late
    UNION ALL
    SELECT d.k, d.e, d.late, (SELECT min(r.a + r.delay) FROM kept r
                              WHERE r.k = d.k AND r.e = d.e AND r.late = d.late AND r.a > d.t)
    FROM due d WHERE d.t IS NOT NULL AND d.t < d.e + {lateness_ms}
), panes(k, e, timing, t, is_last) AS (
    SELECT k, e, 'EARLY', t, false FROM due WHERE t IS NOT NULL AND NOT late AND t < e - 1
    UNION ALL
    SELECT DISTINCT k, e, 'ON_TIME', e - 1, false FROM kept WHERE NOT late
    UNION ALL
    SELECT k, e, 'LATE', t, t >= e + {lateness_ms} - 1 FROM due WHERE t IS NOT NULL AND late
)
SELECT {_ts(f'p.e - {size_ms}')} AS window_start, {_ts('p.e')} AS window_end,
       p.k AS from_account_id, CAST(sum(r.amount) AS BIGINT) AS total_amount, p.timing,
       CAST(row_number() OVER (PARTITION BY p.k, p.e ORDER BY p.t) - 1 AS BIGINT) AS pane_index,
       p.is_last
FROM panes p JOIN kept r ON r.k = p.k AND r.e = p.e AND r.a <= p.t
GROUP BY p.k, p.e, p.timing, p.t, p.is_last
"""


PANE_LOG = pane_log_sql(1_200_000, 3_600_000, 600_000, 300_000)
EARLY_PANES = (f"SELECT window_start, window_end, from_account_id, total_amount, pane_index "
               f"FROM ({PANE_LOG}) WHERE timing = 'EARLY'")
ON_TIME_PANES = (f"SELECT window_start, window_end, from_account_id, total_amount, pane_index "
                 f"FROM ({PANE_LOG}) WHERE timing = 'ON_TIME'")
LATE_PANES = (f"SELECT window_start, window_end, from_account_id, total_amount, pane_index, is_last "
              f"FROM ({PANE_LOG}) WHERE timing = 'LATE'")
FINAL_PANES = (f"SELECT window_start, window_end, from_account_id, total_amount, pane_index "
               f"FROM ({PANE_LOG}) WHERE is_last")

STREAM_PERIODIC_REPORT = f"""
SELECT window_start, window_end, from_account_id, pane_index, timing,
       {_line('window_start', 'window_end', 'from_account_id', 'total_amount')} AS value
FROM ({pane_log_sql(10_000, 86_400_000, 10_000, 5_000)})
"""

GLOBAL_PANES = """
WITH RECURSIVE kept AS (
    SELECT from_account_id AS k, amount, (epoch_us(arrival_time) // 1000) AS a FROM transfer_stream
), due(k, t) AS (
    SELECT k, min(a) + 600000 FROM kept GROUP BY k
    UNION ALL
    SELECT d.k, (SELECT min(r.a) + 600000 FROM kept r WHERE r.k = d.k AND r.a > d.t)
    FROM due d WHERE d.t IS NOT NULL
)
SELECT d.k AS from_account_id, CAST(sum(r.amount) AS BIGINT) AS total_amount, 'EARLY' AS timing,
       CAST(row_number() OVER (PARTITION BY d.k ORDER BY d.t) - 1 AS BIGINT) AS pane_index,
       false AS is_last
FROM due d JOIN kept r ON r.k = d.k AND r.a <= d.t
WHERE d.t IS NOT NULL
GROUP BY d.k, d.t
"""

STREAM_GLOBAL_REPORT = f"""
SELECT from_account_id, pane_index, from_account_id || ':' || chr(9) || CAST(total_amount AS VARCHAR) AS value
FROM ({GLOBAL_PANES})
"""

# -- events-derived transfers --------------------------------------------------------------

EVENTS_TO_TRANSFERS = """
SELECT event_id, CAST(user_id AS VARCHAR) AS from_account_id,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS to_account_id,
       amount, make_timestamp(ms * 1000) AS event_time,
       make_timestamp((ms + CASE WHEN event_id % 10 = 0 THEN 43200000
                                 WHEN event_id % 50 = 1 THEN 129600000 ELSE 0 END) * 1000) AS arrival_time
FROM (SELECT *, try_cast(round(value * 100) AS BIGINT) AS amount, (epoch_us(ts) // 1000) AS ms FROM events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL)
WHERE amount IS NOT NULL
"""


def _events_window_totals(size_ms: int) -> str:
    return f"""
SELECT {_ts('ws')} AS window_start, {_ts(f'ws + {size_ms}')} AS window_end, from_account_id,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM (SELECT from_account_id, amount, {_ws('(epoch_us(event_time) // 1000)', size_ms)} AS ws
      FROM ({EVENTS_TO_TRANSFERS}))
GROUP BY ws, from_account_id
"""


EVENTS_TEN_MINUTE_TOTALS = _events_window_totals(600_000)
# Daily panes of the events-derived transfers: grace 1 day, early 6 h, late 3 h.
EVENTS_PANE_LOG = pane_log_sql(
    86_400_000, 86_400_000, 21_600_000, 10_800_000,
    source=f"""(SELECT from_account_id, amount, (epoch_us(event_time) // 1000) AS timestamp_ms,
                      arrival_time FROM ({EVENTS_TO_TRANSFERS}))""")
EVENTS_DAILY_TOTALS = _events_window_totals(86_400_000)
EVENTS_SENDER_TOTALS = f"""
SELECT from_account_id, CAST(sum(amount) AS BIGINT) AS total_amount
FROM ({EVENTS_TO_TRANSFERS}) GROUP BY from_account_id
"""

# -- text lines ----------------------------------------------------------------------------


def _digits() -> tuple[str, str]:
    digits, values = decimal_digit_map()
    return digits.replace("'", "''"), values


def _checked_lines(table: str) -> str:
    """Lines with their fields, parsed amount and time, and the first failing check."""
    digits, values = _digits()
    return f"""
SELECT *,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN amt IS NULL THEN 'bad_amount'
            WHEN tm IS NULL THEN 'bad_time' END AS reason
FROM (SELECT *,
             CASE WHEN regexp_matches(translate(f[3], '{digits}', '{values}'), '^[+-]?[0-9]+$')
                  THEN try_cast(translate(f[3], '{digits}', '{values}') AS BIGINT) END AS amt,
             CASE WHEN regexp_matches(f[4], '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
                  THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS tm
      FROM (SELECT *, string_split(line, ',') AS f FROM {table}))
"""


PARSE_TRANSFER_LINES = f"""
SELECT line_id, f[1] AS from_account_id, f[2] AS to_account_id, amt AS amount,
       (epoch_us(tm) // 1000) AS timestamp_ms, tm AS event_time
FROM ({_checked_lines('transfer_lines')})
"""

VALIDATE_UPLOAD_LINES = f"""
SELECT line_id, file_name, line_no, reason FROM ({_checked_lines('upload_lines')})
WHERE reason IS NOT NULL
"""

UPLOAD_FILE_STATUS = f"""
SELECT file_name, count(*) AS n_lines, count(reason) AS n_malformed, count(reason) = 0 AS accepted
FROM ({_checked_lines('upload_lines')}) GROUP BY file_name
"""


def _line_report(table: str, where: str = "") -> str:
    return f"""
SELECT {_line(_ts('ws'), _ts('ws + 600000'), 'f[1]', 'CAST(sum(amt) AS BIGINT)')} AS value
FROM (SELECT *, {_ws('(epoch_us(tm) // 1000)', 600000)} AS ws FROM ({_checked_lines(table)}) {where})
GROUP BY ws, f[1]
"""


BATCH_PERIODIC_REPORT = _line_report("transfer_lines")

BATCH_GLOBAL_REPORT = f"""
SELECT f[1] || ':' || chr(9) || CAST(CAST(sum(amt) AS BIGINT) AS VARCHAR) AS value
FROM ({_checked_lines('transfer_lines')}) GROUP BY f[1]
"""

ACCEPTED_UPLOADS_REPORT = _line_report(
    "upload_lines",
    "WHERE file_name NOT IN (SELECT file_name FROM upload_lines u "
    "WHERE (SELECT count(*) FROM (" + _checked_lines("upload_lines") + ") c "
    "WHERE c.file_name = u.file_name AND c.reason IS NOT NULL) > 0)")

READ_TRANSFER_TEXT = "SELECT line AS value FROM transfer_lines"

ACCOUNT_DAILY_STATEMENT = f"""
WITH sides AS (
    SELECT CAST({_ts('timestamp_ms')} AS DATE) AS day, from_account_id AS account_id, amount AS sent, 0 AS received
    FROM transfer_stream
    UNION ALL
    SELECT CAST({_ts('timestamp_ms')} AS DATE), to_account_id, 0, amount
    FROM transfer_stream WHERE to_account_id IS NOT NULL),
daily AS (
    SELECT day, account_id, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received
    FROM sides GROUP BY day, account_id)
SELECT day, account_id, sent, received,
       CAST(sum(received - sent) OVER (PARTITION BY account_id ORDER BY day) AS BIGINT) AS net_to_date
FROM daily
"""

REPEATED_TRANSFER_REVIEW = """
SELECT from_account_id, to_account_id, amount, timestamp_ms, count(*) AS n_records,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       CAST(amount * (count(*) - 1) AS BIGINT) AS extra_amount
FROM transfer_stream GROUP BY from_account_id, to_account_id, amount, timestamp_ms HAVING count(*) > 1
"""

GRACE_PERIOD_PROFILE = f"""
WITH late AS (
    SELECT from_account_id AS sender, amount, {_ws('timestamp_ms', 600000)} AS ws,
           epoch_ms(arrival_time) - {_ws('timestamp_ms', 600000)} - 600000 AS ms
    FROM transfer_stream),
needs AS (SELECT *, CASE WHEN ms < 0 THEN 0 ELSE ms // 3600000 + 1 END AS need FROM late)
SELECT h.need AS grace_hours,
       count(*) FILTER (n.need = h.need) AS saved_transfers,
       CAST(sum(n.amount) FILTER (n.need = h.need) AS BIGINT) AS saved_amount,
       count(*) FILTER (n.need > h.need) AS dropped_transfers,
       CAST(coalesce(sum(n.amount) FILTER (n.need > h.need), 0) AS BIGINT) AS dropped_amount,
       count(DISTINCT (n.ws, n.sender)) FILTER (n.need > h.need) AS incomplete_totals
FROM (SELECT DISTINCT need FROM needs) h JOIN needs n ON n.need >= h.need
GROUP BY h.need
"""

# The stream's all-time panes on top of each sender's total in the exported lines.
HISTORY_SEEDED_PANES = f"""
SELECT from_account_id, pane_index, CAST(total_amount + coalesce(before, 0) AS BIGINT) AS total_amount
FROM ({GLOBAL_PANES}) LEFT JOIN (SELECT f[1] AS from_account_id, sum(amt) AS before
                                 FROM ({_checked_lines('transfer_lines')}) GROUP BY f[1]) USING (from_account_id)
"""

# Windows end (c) and their grace periods (g) just before the last branch has announced so.
BRANCH_PANE_LOG = f"""
WITH RECURSIVE ticks AS (
    SELECT branch_id, clock_ms, epoch_us(arrival_time) // 1000 AS a FROM branch_clocks
), last_arrival AS (
    SELECT max(a) AS a FROM (SELECT a FROM ticks UNION ALL SELECT epoch_us(arrival_time) // 1000 FROM branch_transfers)
), sent AS (
    SELECT from_account_id AS k, amount, epoch_us(arrival_time) // 1000 AS a, {_ws('timestamp_ms', 1_200_000)} + 1200000 AS e
    FROM branch_transfers
), reached AS (
    SELECT m, branch_id, min(a) AS a
    FROM (SELECT DISTINCT e AS m FROM sent UNION SELECT DISTINCT e + 3600000 FROM sent) JOIN ticks ON clock_ms >= m
    GROUP BY m, branch_id
), passed AS (
    SELECT m, max(a) - 1 AS a FROM reached GROUP BY m
    HAVING count(*) = (SELECT count(DISTINCT branch_id) FROM ticks)
), kept AS (
    SELECT k, e, amount, a, a > c AS late, CASE WHEN a > c THEN 300000 ELSE 600000 END AS delay, c, g
    FROM (SELECT s.*, least(coalesce(p.a, l.a), l.a) AS c, least(coalesce(q.a, l.a), l.a) AS g
          FROM sent s LEFT JOIN passed p ON p.m = s.e LEFT JOIN passed q ON q.m = s.e + 3600000, last_arrival l)
    WHERE a <= g
), due(k, e, late, c, g, t) AS (
    SELECT k, e, late, c, g, min(a + delay) FROM kept GROUP BY k, e, late, c, g
    UNION ALL
    SELECT d.k, d.e, d.late, d.c, d.g, (SELECT min(r.a + r.delay) FROM kept r
                                        WHERE r.k = d.k AND r.e = d.e AND r.late = d.late AND r.a > d.t)
    FROM due d WHERE d.t IS NOT NULL
), panes(k, e, timing, t, is_last) AS (
    SELECT k, e, 'EARLY', t, false FROM due WHERE t IS NOT NULL AND NOT late AND t < c
    UNION ALL
    SELECT DISTINCT k, e, 'ON_TIME', c, c >= g FROM kept WHERE NOT late
    UNION ALL
    SELECT k, e, 'LATE', t, t >= g FROM due WHERE t IS NOT NULL AND late
)
SELECT {_ts('p.e - 1200000')} AS window_start, {_ts('p.e')} AS window_end, p.k AS from_account_id,
       CAST(sum(r.amount) AS BIGINT) AS total_amount, p.timing,
       CAST(row_number() OVER (PARTITION BY p.k, p.e ORDER BY p.t) - 1 AS BIGINT) AS pane_index, p.is_last
FROM panes p JOIN kept r ON r.k = p.k AND r.e = p.e AND r.a <= p.t
GROUP BY p.k, p.e, p.timing, p.t, p.is_last
"""

NIGHTLY_REPORT_UPDATES = f"""
WITH added AS (
    SELECT CAST(strptime(regexp_extract(file_name, '([0-9]+/[0-9]+/[0-9]+)/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS run_day,
           {_ws('(epoch_us(tm) // 1000)', 600_000)} AS ws, f[1] AS sender, sum(amt) AS amount
    FROM ({_checked_lines('transfer_lines')}) GROUP BY ALL
)
SELECT run_day, {_ts('ws')} AS window_start, {_ts('ws + 600000')} AS window_end, sender AS from_account_id,
       CAST(sum(amount) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS previous_total,
       CAST(sum(amount) OVER runs AS BIGINT) AS total_amount
FROM added WINDOW runs AS (PARTITION BY ws, sender ORDER BY run_day)
"""

ROLLING_DAY_PEAKS = f"""
SELECT from_account_id, {_ts("best['ends_at']")} AS peak_end, CAST(best['amount'] AS BIGINT) AS peak_amount, best['n'] AS n_transfers
FROM (SELECT from_account_id, max({{'amount': amount, 'before': -ends_at, 'ends_at': ends_at, 'n': n}}) AS best
      FROM (SELECT from_account_id, timestamp_ms AS ends_at, sum(amount) OVER day AS amount, count(*) OVER day AS n
            FROM transfer_stream
            WINDOW day AS (PARTITION BY from_account_id ORDER BY timestamp_ms
                           RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW))
      GROUP BY from_account_id)
"""

# Named jobs whose result these statements define.
BY_JOB = {
    "sender_amounts": SENDER_AMOUNTS,
    "with_event_time": WITH_EVENT_TIME,
    "window_assignment": WINDOW_ASSIGNMENT,
    "sender_totals": SENDER_TOTALS,
    "minute_sender_totals": MINUTE_SENDER_TOTALS,
    "ten_minute_sender_totals": TEN_MINUTE_SENDER_TOTALS,
    "hourly_sender_totals": HOURLY_SENDER_TOTALS,
    "daily_sender_totals": DAILY_SENDER_TOTALS,
    "weekly_sender_totals": WEEKLY_SENDER_TOTALS,
    "totals_reconciliation": TOTALS_RECONCILIATION,
    "format_periodic_lines": FORMAT_PERIODIC_LINES,
    "format_global_lines": FORMAT_GLOBAL_LINES,
    "write_report_text": WRITE_REPORT_TEXT,
    "windowed_report_files": WINDOWED_REPORT_FILES,
    "too_late_transfers": TOO_LATE_TRANSFERS,
    "late_corrections": LATE_CORRECTIONS,
    "grace_period_profile": GRACE_PERIOD_PROFILE,
    "account_daily_statement": ACCOUNT_DAILY_STATEMENT,
    "repeated_transfer_review": REPEATED_TRANSFER_REVIEW,
    "text_stream_report": BATCH_PERIODIC_REPORT,
    "stream_read_transfers": STREAM_READ_TRANSFERS,
    "stream_sender_totals": STREAM_SENDER_TOTALS,
    "stream_periodic_totals": STREAM_PERIODIC_TOTALS,
    "ten_second_stream_totals": TEN_SECOND_STREAM_TOTALS,
    "latest_totals_upsert": LATEST_TOTALS_UPSERT,
    "pane_log": PANE_LOG,
    "pane_log_backfill": PANE_LOG,
    "global_panes_backfill": GLOBAL_PANES,
    "early_panes": EARLY_PANES,
    "on_time_panes": ON_TIME_PANES,
    "late_panes": LATE_PANES,
    "final_panes": FINAL_PANES,
    "global_panes": GLOBAL_PANES,
    "stream_periodic_report": STREAM_PERIODIC_REPORT,
    "stream_global_report": STREAM_GLOBAL_REPORT,
    "events_to_transfers": EVENTS_TO_TRANSFERS,
    "events_ten_minute_totals": EVENTS_TEN_MINUTE_TOTALS,
    "events_daily_totals": EVENTS_DAILY_TOTALS,
    "events_sender_totals": EVENTS_SENDER_TOTALS,
    "parse_transfer_lines": PARSE_TRANSFER_LINES,
    "validate_upload_lines": VALIDATE_UPLOAD_LINES,
    "upload_file_status": UPLOAD_FILE_STATUS,
    "batch_periodic_report": BATCH_PERIODIC_REPORT,
    "batch_global_report": BATCH_GLOBAL_REPORT,
    "accepted_uploads_report": ACCEPTED_UPLOADS_REPORT,
    "read_transfer_text": READ_TRANSFER_TEXT,
    "history_seeded_panes": HISTORY_SEEDED_PANES,
    "branch_pane_log": BRANCH_PANE_LOG,
    "nightly_report_updates": NIGHTLY_REPORT_UPDATES,
    "rolling_day_peaks": ROLLING_DAY_PEAKS,
}
