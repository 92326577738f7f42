"""What each query returns, stated in plain SQL for DuckDB.

Every constant is one complete query over the tables registered as views
under their own names (``readings``, ``sensor_catalog``, ``messages``,
``feed_messages``, ``series_points``, ``late_marks``, ``move_totals``), with
the session time zone set to UTC. The tests run each constant and compare it
with the Spark query of the same name. The shared fragments below are common
table expressions the constants start from.
"""

from __future__ import annotations

# Two-decimal rounding, ties to even on the exact binary value of a double
# (printf formats the exact value), without negative zero.
_R2 = "(CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0)"
# Exact mean of decimal sums, rounded half-even: scaled integer division.
_MEAN = (
    "(round_even(CAST(CAST(CAST({s} * 1000000 AS HUGEINT) * 1000000 // {n} AS HUGEINT) AS DECIMAL(24,0))"
    " * CAST(0.000000000001 AS DECIMAL(14,12)), 2)::DOUBLE + 0.0)"
)

_READINGS = "r AS (SELECT DISTINCT site, feed, sensor, ts, value, seq FROM readings)"
_CATALOG = (
    "c AS (SELECT site, sensor, any_value(aggregate) AS aggregate, any_value(resource) AS resource,"
    " any_value(role) AS role FROM sensor_catalog GROUP BY site, sensor)"
)
_MARKED = """m AS (
  SELECT site, sensor, seq, ts, value,
         max(ts) OVER (PARTITION BY site, sensor ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM r WHERE feed = 'min15')"""
_FLAGGED = """f AS (
  SELECT site, sensor, seq, coalesce(ts, mark) AS ts, value, mark,
         coalesce(coalesce(ts, mark) < mark - INTERVAL 172800 SECOND, false) AS is_rejected
  FROM m WHERE coalesce(ts, mark) IS NOT NULL),
fl AS (
  SELECT site, sensor, seq, ts, value,
         CASE WHEN is_rejected THEN mark ELSE greatest(mark, ts) END AS high_water, is_rejected, mark
  FROM f)"""
_ADMITTED = """adm AS (
  SELECT fl.site, fl.sensor, fl.seq, CAST(fl.ts AS DATE) AS day, fl.value, c.aggregate
  FROM fl JOIN c ON fl.site = c.site AND fl.sensor = c.sensor
  WHERE NOT fl.is_rejected AND fl.value IS NOT NULL
    AND fl.high_water < date_trunc('day', fl.ts)
        + to_days(CASE WHEN c.aggregate = 'sum' THEN 3 ELSE 1 END))"""
_AVG = f"""av AS (
  SELECT site, sensor, day,
         round_even(sum(CAST(value AS DECIMAL(18,6))), 2)::DOUBLE + 0.0 AS total,
         count(*)::BIGINT AS n,
         {_MEAN.format(s='sum(CAST(value AS DECIMAL(18,6)))', n='count(*)')} AS mean
  FROM adm WHERE aggregate = 'avg' GROUP BY site, sensor, day)"""
_SUM = """sm AS (
  SELECT site, sensor, day, round_even(sum(CAST(value AS DECIMAL(18,6))), 2)::DOUBLE + 0.0 AS total
  FROM adm WHERE aggregate = 'sum' GROUP BY site, sensor, day)"""
_MAX = """mr AS (
  SELECT r.site, r.sensor, r.seq, r.ts, r.value
  FROM r JOIN c ON r.site = c.site AND r.sensor = c.sensor
  WHERE r.feed = 'day' AND c.aggregate = 'max' AND r.ts IS NOT NULL AND r.value IS NOT NULL),
ms AS (
  SELECT *, max(ts) OVER (PARTITION BY site, sensor ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM mr),
mx AS (
  SELECT site, sensor, CAST(ts AS DATE) AS day, greatest(max(value), 0.0) AS max_value,
         arg_max(ts, seq) AS last_ts
  FROM ms WHERE seen IS NULL OR seen < date_trunc('day', ts) + INTERVAL 1 DAY
  GROUP BY site, sensor, CAST(ts AS DATE))"""
_DIFF = """dl AS (
  SELECT *, lag(day) OVER (PARTITION BY site, sensor ORDER BY day) AS prev_day,
            lag(max_value) OVER (PARTITION BY site, sensor ORDER BY day) AS prev_value
  FROM mx),
df AS (
  SELECT site, sensor, day, max_value AS reading,
         CASE WHEN prev_day IS NULL THEN max_value ELSE max_value - prev_value END AS delta, last_ts
  FROM dl WHERE prev_day IS NULL OR prev_day = day - 1)"""
_DELTAS = """md AS (
  SELECT df.site, c.resource, df.day, sum(df.delta) AS delta
  FROM df JOIN c ON df.site = c.site AND df.sensor = c.sensor
  WHERE c.role = 'meter' AND c.resource IN ('Energy', 'Water')
  GROUP BY df.site, c.resource, df.day)"""
_TOTALS = """dev AS (
  SELECT site, sensor, resource FROM c WHERE role = 'device' AND resource IN ('Energy', 'Water')),
expct AS (SELECT site, resource, count(*)::BIGINT AS expected FROM dev GROUP BY site, resource),
tot AS (
  SELECT sm.site, dev.resource, sm.day,
         round_even(sum(CAST(sm.total AS DECIMAL(18,6))), 2)::DOUBLE + 0.0 AS total,
         count(*)::BIGINT AS n_devices
  FROM sm JOIN dev ON sm.site = dev.site AND sm.sensor = dev.sensor
  GROUP BY sm.site, dev.resource, sm.day),
tx AS (
  SELECT tot.*, coalesce(expct.expected, 0)::BIGINT AS expected
  FROM tot LEFT JOIN expct ON tot.site = expct.site AND tot.resource = expct.resource),
cd AS (SELECT site, resource, day, total, n_devices FROM tx WHERE n_devices = expected)"""
_LEAKS = """lk AS (
  SELECT md.site, md.resource, cd.day, {r2} AS leak
  FROM md JOIN cd ON md.site = cd.site AND md.resource = cd.resource AND md.day = cd.day + {off})"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_BASE = (_READINGS, _CATALOG, _MARKED, _FLAGGED)
_DAILY = (*_BASE, _ADMITTED, _AVG, _SUM)
_METER = (_READINGS, _CATALOG, _MAX, _DIFF, _DELTAS)
_BALANCE = (*_DAILY, _MAX, _DIFF, _DELTAS, _TOTALS)


def _leaks(offset: int) -> str:
    return _LEAKS.format(r2=_R2.format(x="md.delta - cd.total"), off=offset)


FLAG_LATE = _with(*_BASE) + "SELECT site, sensor, seq, ts, value, high_water, is_rejected FROM fl"

ACCEPTED_READINGS = _with(*_BASE) + "SELECT site, sensor, seq, ts, value, high_water FROM fl WHERE NOT is_rejected"

LATE_REJECTED = (
    _with(*_BASE)
    + "SELECT site, sensor, seq, ts, value, 'LateRejected_' || sensor AS sensor_name FROM fl WHERE is_rejected"
)

RESUME_LATE_FLAGS = (
    _with(
        _READINGS,
        """lm AS (SELECT site, sensor, any_value(high_water) AS start, any_value(seq) AS saved
               FROM late_marks GROUP BY site, sensor)""",
        """m AS (
  SELECT r.site, r.sensor, r.seq, r.ts, r.value,
         greatest(lm.start, max(r.ts) OVER (PARTITION BY r.site, r.sensor ORDER BY r.seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM r LEFT JOIN lm ON r.site = lm.site AND r.sensor = lm.sensor
  WHERE r.feed = 'min15' AND (lm.saved IS NULL OR r.seq > lm.saved))""",
        _FLAGGED,
    )
    + "SELECT site, sensor, seq, ts, value, high_water, is_rejected FROM fl"
)

ASSIGN_EVENT_TIME = (
    _with(_READINGS)
    + """SELECT site, sensor, seq, coalesce(ts, prior) AS event_ts, ts IS NULL AND prior IS NOT NULL AS filled
FROM (SELECT *, max(ts) OVER (PARTITION BY site, sensor ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)"""
)

CLASSIFY_SENSORS = (
    _with(_READINGS, _CATALOG)
    + """SELECT r.site, r.sensor, r.seq, c.aggregate, c.resource, c.role
FROM r LEFT JOIN c ON r.site = c.site AND r.sensor = c.sensor"""
)

WITHIN_GRACE = (
    _with(*_BASE)
    + """, cc AS (SELECT site, sensor, any_value(aggregate) AS aggregate FROM sensor_catalog GROUP BY site, sensor)
SELECT fl.site, fl.sensor, fl.seq, CAST(fl.ts AS DATE) AS day,
       fl.high_water < date_trunc('day', fl.ts) + to_days(CASE WHEN cc.aggregate = 'sum' THEN 3 ELSE 1 END)
         AS admitted
FROM fl LEFT JOIN cc ON fl.site = cc.site AND fl.sensor = cc.sensor
WHERE NOT fl.is_rejected"""
)

DAILY_AVG = _with(*_DAILY) + "SELECT site, sensor, day, total, n, mean FROM av"

DAILY_SUM = _with(*_DAILY) + "SELECT site, sensor, day, total FROM sm"

DAILY_AGGREGATES = (
    _with(*_DAILY)
    + """SELECT site, sensor, day, 'avg' AS kind, total AS added_values, n AS count, mean AS avg_measurement,
       CAST(NULL AS DOUBLE) AS sum FROM av
UNION ALL
SELECT site, sensor, day, 'sum', NULL, NULL, NULL, total FROM sm"""
)

FINAL_WINDOWS = (
    _with(*_DAILY)
    + """, hw AS (SELECT site, sensor, max(high_water) AS mark FROM fl WHERE NOT is_rejected GROUP BY site, sensor)
SELECT sm.site, sm.sensor, sm.day, sm.total
FROM sm JOIN hw ON sm.site = hw.site AND sm.sensor = hw.sensor
WHERE hw.mark >= CAST(sm.day AS TIMESTAMPTZ) + INTERVAL 3 DAY"""
)

LATE_RATE_BY_SITE = (
    _with(*_BASE)
    + """, k AS (
  SELECT site, CAST(coalesce(mark, ts) AS DATE) AS day,
         CASE WHEN is_rejected THEN 'rejected'
              WHEN mark IS NOT NULL AND ts < mark THEN 'late' ELSE 'on_time' END AS kind
  FROM fl)
SELECT site, day,
       count(*) FILTER (WHERE kind = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (WHERE kind = 'late')::BIGINT AS late_accepted,
       count(*) FILTER (WHERE kind = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE kind = 'rejected') / count(*) AS reject_share
FROM k GROUP BY site, day"""
)

DAILY_MAX = _with(_READINGS, _CATALOG, _MAX) + "SELECT site, sensor, day, max_value, last_ts FROM mx"

DAILY_DIFF = _with(_READINGS, _CATALOG, _MAX, _DIFF) + "SELECT site, sensor, day, reading, delta, last_ts FROM df"

HOPPING_DIFF = (
    _with(_READINGS, _CATALOG, _MAX)
    + """, w AS (
  SELECT site, sensor, day - 1 AS window_start, max_value, last_ts, day FROM mx
  UNION ALL
  SELECT site, sensor, day AS window_start, max_value, last_ts, day FROM mx)
SELECT site, sensor, window_start,
       arg_max(max_value, day) AS reading,
       CASE WHEN count(*) = 2 THEN arg_max(max_value, day) - arg_min(max_value, day)
            ELSE arg_max(max_value, day) END AS delta,
       arg_max(last_ts, day) AS diff_ts
FROM w GROUP BY site, sensor, window_start"""
)

METER_GAP_REPORT = (
    _with(_READINGS, _CATALOG, _MAX)
    + """, g AS (
  SELECT *, lead(day) OVER (PARTITION BY site, sensor ORDER BY day) AS next_day,
            lead(max_value) OVER (PARTITION BY site, sensor ORDER BY day) AS next_value
  FROM mx)
SELECT site, sensor, day + 1 AS gap_start, next_day - 1 AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS missing_days,
       max_value AS before_value, next_value AS after_value
FROM g WHERE next_day - day > 1"""
)

METER_DELTAS = _with(*_METER) + "SELECT site, resource, day, delta FROM md"

ENERGY_DEVICE_TOTAL = (
    _with(*_DAILY, _TOTALS) + "SELECT site, day, total, n_devices, expected FROM tx WHERE resource = 'Energy'"
)

WATER_DEVICE_TOTAL = (
    _with(*_DAILY, _TOTALS) + "SELECT site, day, total, n_devices, expected FROM tx WHERE resource = 'Water'"
)

COMPLETE_DAYS = _with(*_DAILY, _TOTALS) + "SELECT site, resource, day, total, n_devices FROM cd"

ENERGY_LEAK = _with(*_BALANCE, _leaks(0)) + "SELECT site, resource, day, leak FROM lk WHERE resource = 'Energy'"

WATER_LEAK = _with(*_BALANCE, _leaks(0)) + "SELECT site, resource, day, leak FROM lk WHERE resource = 'Water'"

MET_LEAKS = _with(*_BALANCE, _leaks(0)) + "SELECT site, resource, day, leak FROM lk"

LEAKS = _with(*_BALANCE, _leaks(0)) + "SELECT site, resource AS leak_type, day, leak FROM lk"

LEAK_NEXT_DAY_METER = _with(*_BALANCE, _leaks(1)) + "SELECT site, resource, day, leak FROM lk"

DEVICE_SILENCE_REPORT = (
    _with(*_BALANCE)
    + """SELECT tx.site, tx.resource, tx.day, dev.sensor
FROM tx JOIN dev ON tx.site = dev.site AND tx.resource = dev.resource
WHERE tx.n_devices < tx.expected
  AND NOT EXISTS (SELECT 1 FROM sm WHERE sm.site = tx.site AND sm.sensor = dev.sensor AND sm.day = tx.day)"""
)

TOP_LEAKING_SITES = (
    _with(*_BALANCE, _leaks(0))
    + """SELECT leak_type, day, rank, site, leak FROM (
  SELECT resource AS leak_type, day, site, leak,
         CAST(row_number() OVER (PARTITION BY resource, day ORDER BY leak DESC, site ASC) AS INTEGER) AS rank
  FROM lk) WHERE rank <= 10"""
)

RAW_FEED = (
    _with(*_BASE)
    + """SELECT site, seq, 'min15' AS feed, sensor AS sensor_name, ts, value FROM fl WHERE NOT is_rejected
UNION ALL
SELECT site, seq, feed, sensor, ts, value FROM r WHERE feed IN ('day', 'movementSensor') AND ts IS NOT NULL"""
)

ENRICH_READINGS = (
    _with(*_BASE)
    + """SELECT site, seq, sensor AS sensor_name, ts, value FROM fl WHERE NOT is_rejected
UNION ALL
SELECT site, seq, sensor, ts, value FROM r WHERE feed IN ('day', 'movementSensor') AND ts IS NOT NULL"""
)

RUNNING_MOVES = (
    _with(_READINGS)
    + """SELECT site, seq, ts, count(*) OVER (PARTITION BY site ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_moves
FROM r WHERE feed = 'movementSensor'"""
)

MOTION_COUNT_JOB = (
    _with(_READINGS)
    + """SELECT site, ts, seq, count(*) OVER (PARTITION BY site ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_moves
FROM r WHERE feed = 'movementSensor'"""
)

RESUME_RUNNING_MOVES = (
    _with(_READINGS, "mt AS (SELECT site, any_value(total_moves) AS base, any_value(seq) AS saved FROM move_totals GROUP BY site)")
    + """SELECT r.site, r.ts, r.seq,
       (coalesce(mt.base, 0) + count(*) OVER (PARTITION BY r.site ORDER BY r.seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_moves
FROM r LEFT JOIN mt ON r.site = mt.site
WHERE r.feed = 'movementSensor' AND (mt.saved IS NULL OR r.seq > mt.saved)"""
)

SITE_DAILY_SUMMARY = (
    _with(*_BALANCE, _leaks(0))
    + """, mv AS (SELECT site, CAST(ts AS DATE) AS day, count(*)::BIGINT AS moves
           FROM r WHERE feed = 'movementSensor' AND ts IS NOT NULL GROUP BY site, CAST(ts AS DATE)),
keys AS (SELECT site, day FROM av UNION SELECT site, day FROM tx UNION SELECT site, day FROM md
         UNION SELECT site, day FROM lk UNION SELECT site, day FROM mv),
mt AS (SELECT site, day, sum(CAST(mean AS DECIMAL(18,6))) AS s, count(*) AS n FROM av GROUP BY site, day)
SELECT k.site, k.day,
       CASE WHEN mt.n > 0 THEN """
    + _MEAN.format(s="mt.s", n="mt.n")
    + """ END AS mean_temp,
       (SELECT total FROM tx WHERE tx.site = k.site AND tx.day = k.day AND tx.resource = 'Energy') AS energy_devices,
       (SELECT total FROM tx WHERE tx.site = k.site AND tx.day = k.day AND tx.resource = 'Water') AS water_devices,
       (SELECT delta FROM md WHERE md.site = k.site AND md.day = k.day AND md.resource = 'Energy') AS energy_delta,
       (SELECT delta FROM md WHERE md.site = k.site AND md.day = k.day AND md.resource = 'Water') AS water_delta,
       (SELECT leak FROM lk WHERE lk.site = k.site AND lk.day = k.day AND lk.resource = 'Energy') AS energy_leak,
       (SELECT leak FROM lk WHERE lk.site = k.site AND lk.day = k.day AND lk.resource = 'Water') AS water_leak,
       coalesce(mv.moves, 0)::BIGINT AS moves
FROM keys k LEFT JOIN mt ON k.site = mt.site AND k.day = mt.day
LEFT JOIN mv ON k.site = mv.site AND k.day = mv.day"""
)

DAY_START = _with(_READINGS) + "SELECT site, sensor, seq, date_trunc('day', ts) AS day_ts FROM r"

DAY_KEY = _with(_READINGS) + "SELECT site, sensor, seq, strftime(date_trunc('day', ts), '%Y-%m-%d %H:%M:%S') AS day_key FROM r"

ROUND2 = _with(_READINGS) + f"SELECT site, sensor, seq, {_R2.format(x='value')} AS rounded FROM r WHERE value IS NOT NULL"

EPOCH_MILLIS = (
    _with(_READINGS)
    + """SELECT site, sensor, seq, millis, make_timestamptz(millis * 1000) AS back
FROM (SELECT *, (epoch_us(ts) - ((epoch_us(ts) % 1000 + 1000) % 1000)) // 1000 AS millis FROM r)"""
)

CLEAN_SENSOR_KEY = """SELECT DISTINCT site, topic, partition, "offset", replace(decode(key), '"', '') AS sensor FROM messages"""

_POINTS_LAST = """p AS (
  SELECT site, measurement, tag_key, tag_value, field, time,
         arg_max(value, (batch_id, value)) AS value, max(batch_id) AS batch_id
  FROM series_points GROUP BY ALL)"""

SCAN_SERIES = (
    _with(_POINTS_LAST)
    + "SELECT site, tag_key, tag_value, field, time, value FROM p WHERE measurement = 'Water_leak'"
)

LIST_MEASUREMENTS = """SELECT measurement, count(*)::BIGINT AS points, count(DISTINCT site)::BIGINT AS sites
FROM (SELECT DISTINCT site, measurement, tag_key, tag_value, field, time FROM series_points)
GROUP BY measurement"""

APPLY_RETENTION = """SELECT DISTINCT site, measurement, tag_key, tag_value, field, value, time, batch_id
FROM series_points WHERE time >= TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 1 DAY"""

COMPACT_POINT_STORE = """WITH p AS (SELECT site, measurement, tag_key, tag_value, field, time, count(*) AS n
  FROM series_points GROUP BY ALL)
SELECT time::DATE AS day, sum(n)::BIGINT AS stored, (sum(n) - count(*))::BIGINT AS superseded,
  count(*) FILTER (time < TIMESTAMP '2024-03-19') AS expired, count(*) FILTER (time >= TIMESTAMP '2024-03-19') AS remaining
FROM p GROUP BY 1"""

LATE_MARK_SNAPSHOT = (
    _with(*_BASE) + "SELECT site, sensor, max(high_water) AS high_water, max(seq) AS seq FROM fl GROUP BY site, sensor"
)

MOVE_TOTAL_SNAPSHOT = (
    _with(_READINGS)
    + """SELECT site, count(*)::BIGINT AS total_moves, max(seq) AS seq
FROM r WHERE feed = 'movementSensor' GROUP BY site"""
)

MISSING_SLOT_REPORT = (
    _with(*_BASE)
    + """SELECT fl.site, fl.sensor, CAST(fl.ts AS DATE) AS day,
       count(DISTINCT floor(epoch(fl.ts) / 900))::BIGINT AS slots,
       (96 - count(DISTINCT floor(epoch(fl.ts) / 900)))::BIGINT AS missing
FROM fl JOIN c ON fl.site = c.site AND fl.sensor = c.sensor
WHERE NOT fl.is_rejected AND c.aggregate IN ('avg', 'sum')
GROUP BY fl.site, fl.sensor, CAST(fl.ts AS DATE)"""
)

METER_REGRESSIONS = (
    _with(_READINGS, _CATALOG, _MAX, _DIFF) + "SELECT site, sensor, day, reading, delta FROM df WHERE delta < 0"
)

LEAK_ROLLING_WEEK = (
    _with(*_BALANCE, _leaks(0))
    + """SELECT site, resource, day, leak, """
    + _R2.format(x="avg(leak) OVER w")
    + """ AS week_mean, count(*) OVER w AS week_days
FROM lk
WINDOW w AS (PARTITION BY site, resource ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
)

# Query name -> its plain SQL.
BY_QUERY = {
    "flag_late": FLAG_LATE,
    "accepted_readings": ACCEPTED_READINGS,
    "late_rejected": LATE_REJECTED,
    "resume_late_flags": RESUME_LATE_FLAGS,
    "assign_event_time": ASSIGN_EVENT_TIME,
    "classify_sensors": CLASSIFY_SENSORS,
    "within_grace": WITHIN_GRACE,
    "daily_avg": DAILY_AVG,
    "daily_sum": DAILY_SUM,
    "daily_aggregates": DAILY_AGGREGATES,
    "final_windows": FINAL_WINDOWS,
    "late_rate_by_site": LATE_RATE_BY_SITE,
    "daily_max": DAILY_MAX,
    "daily_diff": DAILY_DIFF,
    "hopping_diff": HOPPING_DIFF,
    "meter_gap_report": METER_GAP_REPORT,
    "meter_deltas": METER_DELTAS,
    "energy_device_total": ENERGY_DEVICE_TOTAL,
    "water_device_total": WATER_DEVICE_TOTAL,
    "complete_days": COMPLETE_DAYS,
    "energy_leak": ENERGY_LEAK,
    "water_leak": WATER_LEAK,
    "meter_leak_job": MET_LEAKS,
    "leaks": LEAKS,
    "leak_next_day_meter": LEAK_NEXT_DAY_METER,
    "device_silence_report": DEVICE_SILENCE_REPORT,
    "top_leaking_sites": TOP_LEAKING_SITES,
    "raw_feed": RAW_FEED,
    "enrich_readings": ENRICH_READINGS,
    "running_moves": RUNNING_MOVES,
    "motion_count_job": MOTION_COUNT_JOB,
    "resume_running_moves": RESUME_RUNNING_MOVES,
    "site_daily_summary": SITE_DAILY_SUMMARY,
    "day_start": DAY_START,
    "day_key": DAY_KEY,
    "round2": ROUND2,
    "epoch_millis": EPOCH_MILLIS,
    "clean_sensor_key": CLEAN_SENSOR_KEY,
    "scan_series": SCAN_SERIES,
    "list_measurements": LIST_MEASUREMENTS,
    "apply_retention": APPLY_RETENTION,
    "compact_point_store": COMPACT_POINT_STORE,
    "late_mark_snapshot": LATE_MARK_SNAPSHOT,
    "move_total_snapshot": MOVE_TOTAL_SNAPSHOT,
    "missing_slot_report": MISSING_SLOT_REPORT,
    "meter_regressions": METER_REGRESSIONS,
    "leak_rolling_week": LEAK_ROLLING_WEEK,
}
