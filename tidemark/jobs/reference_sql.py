"""DuckDB statements of what the jobs return, for comparison on small tables.

The statement of a job is the constant with its name and ``_SQL``, over views named like the
catalog tables. They share common table expressions (ranges, valid policies, classification,
period arithmetic) and none of the Spark code.
"""

from __future__ import annotations

CLOCK = "TIMESTAMP '2026-06-20 10:30:00'"
TODAY = "TIMESTAMP '2026-06-20 00:00:00'"


def _decode(k: str) -> str:
    """Timestamp of an integer date key by digit width, NULL when not a real time."""
    s = f"CAST({k} AS VARCHAR)"
    return f"""(CASE WHEN {k} >= 0 AND length({s}) IN (6, 8, 10, 12) THEN TRY_CAST(
        substr({s}, 1, 4) || '-' || substr({s}, 5, 2) || '-' ||
        (CASE WHEN length({s}) >= 8 THEN substr({s}, 7, 2) ELSE '01' END) || ' ' ||
        (CASE WHEN length({s}) >= 10 THEN substr({s}, 9, 2) ELSE '00' END) || ':' ||
        (CASE WHEN length({s}) >= 12 THEN substr({s}, 11, 2) ELSE '00' END) || ':00' AS TIMESTAMP) END)"""


def _pstart(t: str, u: str) -> str:
    return f"""(CASE {u} WHEN 'YEAR' THEN date_trunc('year', {t}) WHEN 'QUARTER' THEN date_trunc('quarter', {t})
        WHEN 'MONTH' THEN date_trunc('month', {t})
        WHEN 'WEEK' THEN CAST(CAST({t} AS DATE) - CAST(dayofweek({t}) AS INTEGER) AS TIMESTAMP)
        WHEN 'DAY' THEN date_trunc('day', {t}) WHEN 'HOUR' THEN date_trunc('hour', {t}) END)"""


def _padd(t: str, u: str, n: str) -> str:
    return f"""(CASE {u} WHEN 'YEAR' THEN {t} + to_months(CAST(12 * ({n}) AS INTEGER))
        WHEN 'QUARTER' THEN {t} + to_months(CAST(3 * ({n}) AS INTEGER)) WHEN 'MONTH' THEN {t} + to_months(CAST({n} AS INTEGER))
        WHEN 'WEEK' THEN {t} + to_days(CAST(7 * ({n}) AS INTEGER)) WHEN 'DAY' THEN {t} + to_days(CAST({n} AS INTEGER))
        WHEN 'HOUR' THEN {t} + to_hours(CAST({n} AS BIGINT)) END)"""


def _pindex(t: str, u: str) -> str:
    days = f"(CAST({t} AS DATE) - DATE '1899-12-31')"
    return f"""(CASE {u} WHEN 'YEAR' THEN year({t}) WHEN 'QUARTER' THEN 4 * year({t}) + quarter({t})
        WHEN 'MONTH' THEN 12 * year({t}) + month({t}) WHEN 'WEEK' THEN CAST(floor({days} / 7) AS BIGINT)
        WHEN 'DAY' THEN {days} WHEN 'HOUR' THEN 24 * {days} + hour({t}) END)"""


def _label(t: str, u: str) -> str:
    week = f"((dayofyear({t}) + dayofweek(date_trunc('year', {t})) - 1) // 7 + 1)"
    return f"""(CASE {u} WHEN 'YEAR' THEN strftime({t}, '%Y') WHEN 'QUARTER' THEN strftime({t}, '%Y') || '_Q' || quarter({t})
        WHEN 'MONTH' THEN strftime({t}, '%Y_%m') WHEN 'WEEK' THEN strftime({t}, '%Y') || '_W' || lpad(CAST({week} AS VARCHAR), 2, '0')
        WHEN 'DAY' THEN strftime({t}, '%Y_%m_%d') WHEN 'HOUR' THEN strftime({t}, '%Y_%m_%d_%H') END)"""


VALS = f"""vals AS (
  SELECT database_name, layout, value, max(value_key) AS value_key FROM (
    SELECT database_name, layout,
      coalesce(boundary, CASE WHEN length(CAST(boundary_key AS VARCHAR)) IN (6, 8, 10) THEN {_decode('boundary_key')} END) AS value,
      CASE WHEN boundary IS NULL THEN boundary_key END AS value_key
    FROM layout_boundaries) WHERE value IS NOT NULL GROUP BY ALL)"""

RANGES = VALS + """,
ranges AS (
  SELECT *, CASE WHEN lo IS NULL THEN 0 ELSE CAST(strftime(lo, '%Y%m%d%H%M') AS BIGINT) END AS part_id FROM (
    SELECT database_name, layout, CAST(row_number() OVER w AS INTEGER) AS partition_number, lag(value) OVER w AS lo, value AS hi,
           lag(value_key) OVER w AS lo_key, value_key AS hi_key
    FROM vals WINDOW w AS (PARTITION BY database_name, layout ORDER BY value)
    UNION ALL
    SELECT database_name, layout, CAST(count(*) + 1 AS INTEGER), max(value), NULL, arg_max(value_key, value), NULL
    FROM vals GROUP BY database_name, layout))"""

POLICIES = """pol AS (
  SELECT p.*, upper(trim(p.unit)) AS unit_norm,
    CASE WHEN NOT p.is_active THEN 'inactive'
         WHEN upper(trim(p.unit)) NOT IN ('YEAR','QUARTER','MONTH','WEEK','DAY','HOUR') OR p.unit IS NULL THEN 'bad_unit'
         WHEN p.days_to_keep < 0 THEN 'negative_days'
         WHEN p.future_partitions < 0 THEN 'negative_future'
         WHEN NOT EXISTS (SELECT 1 FROM layout_boundaries b WHERE b.database_name = p.database_name AND b.layout = p.layout) THEN 'no_boundaries'
         WHEN NOT EXISTS (SELECT 1 FROM layout_tables t WHERE t.database_name = p.database_name AND t.layout = p.layout
                          AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\') THEN 'no_tables'
         WHEN EXISTS (SELECT 1 FROM layout_tables t WHERE t.database_name = p.database_name AND t.layout = p.layout
                      AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\'
                      AND lower(t.key_type) NOT IN ('datetime','datetime2','smalldatetime','date','int','bigint')) THEN 'bad_key_type'
         WHEN p.is_archive AND (p.archive_path IS NULL OR trim(p.archive_path) = '') THEN 'no_archive_path'
    END AS reason
  FROM retention_policies p),
valid AS (SELECT * FROM pol WHERE reason IS NULL)"""

CLASSIFIED = f"""cls0 AS (
  SELECT r.*, CAST(DATE '2026-06-20' - CAST(v.days_to_keep AS INTEGER) AS TIMESTAMP) AS cutoff
  FROM ranges r JOIN valid v USING (database_name, layout)),
cls AS (
  SELECT *, hi IS NOT NULL AND hi < cutoff AS expired,
         coalesce(hi IS NOT NULL AND hi < cutoff AND hi = max(CASE WHEN hi IS NOT NULL AND hi < cutoff THEN hi END)
                  OVER (PARTITION BY database_name, layout), false) AS newest_expired
  FROM cls0)"""

MARKS = f"""pv AS (
  SELECT v.*, vl.value, vl.value_key, {TODAY} AS today,
    CAST(DATE '2026-06-20' - CAST(v.days_to_keep AS INTEGER) AS TIMESTAMP) AS cutoff,
    {_pstart(CLOCK, 'v.unit_norm')} AS floor_clock,
    {_padd(_pstart(CLOCK, 'v.unit_norm'), 'v.unit_norm', 'v.future_partitions')} AS required
  FROM valid v JOIN vals vl USING (database_name, layout)),
pvs AS (SELECT *, value > {CLOCK} + INTERVAL 1000 DAY AND value > required AS is_sentinel FROM pv),
fpol AS (
  SELECT v.database_name, v.layout, v.unit_norm, v.future_partitions,
    {_padd(_pstart(CLOCK, 'v.unit_norm'), 'v.unit_norm', 'v.future_partitions')} AS required,
    coalesce((SELECT max(value) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout
                AND value > {TODAY} AND NOT is_sentinel),
             {_padd(_pstart(CLOCK, 'v.unit_norm'), 'v.unit_norm', '1')}) AS seed,
    (SELECT max(length(CAST(boundary_key AS VARCHAR))) FROM layout_boundaries b
       WHERE b.database_name = v.database_name AND b.layout = v.layout) AS key_width
  FROM valid v WHERE v.is_split AND v.future_partitions > 0),
fut AS (
  SELECT database_name, layout, nb AS boundary,
    CASE key_width WHEN 6 THEN CAST(strftime(nb, '%Y%m') AS BIGINT) WHEN 8 THEN CAST(strftime(nb, '%Y%m%d') AS BIGINT)
      WHEN 10 THEN CAST(strftime(nb, '%Y%m%d%H') AS BIGINT) WHEN 12 THEN CAST(strftime(nb, '%Y%m%d%H%M') AS BIGINT) END AS new_key
  FROM (SELECT f.*, {_padd('f.seed', 'f.unit_norm', 'k.k')} AS nb, {_padd('f.seed', 'f.unit_norm', 'k.k - 1')} AS prev
        FROM fpol f, LATERAL (SELECT unnest(generate_series(1, greatest({_pindex('f.required', 'f.unit_norm')} - {_pindex('f.seed', 'f.unit_norm')} + 1, 0))) AS k) k)
  WHERE prev < required)"""

METER = "database_name = 'iot_core' AND layout = 'pf_meter_daily'"
LEDGER = "database_name = 'fin_books' AND layout = 'pf_ledger_monthly'"

PLACED = f"""mr AS (SELECT * FROM ranges WHERE {METER}),
placed_readings AS (
  SELECT x.*, r.partition_number, r.part_id, r.lo, r.hi FROM meter_readings x JOIN mr r
    ON (x.read_at IS NULL AND r.partition_number = 1)
    OR (x.read_at IS NOT NULL AND (r.lo IS NULL OR x.read_at >= r.lo) AND (r.hi IS NULL OR x.read_at < r.hi))),
placed_alerts AS (
  SELECT x.*, r.partition_number, r.part_id, r.lo, r.hi FROM meter_alerts x JOIN mr r
    ON (x.raised_at IS NULL AND r.partition_number = 1)
    OR (x.raised_at IS NOT NULL AND (r.lo IS NULL OR x.raised_at >= r.lo) AND (r.hi IS NULL OR x.raised_at < r.hi))),
lr AS (SELECT * FROM ranges WHERE {LEDGER}),
placed_ledger AS (
  SELECT x.*, r.partition_number, r.lo_key, r.hi_key FROM ledger_entries x JOIN lr r
    ON (x.date_key IS NULL AND r.partition_number = 1)
    OR (x.date_key IS NOT NULL AND (r.lo_key IS NULL OR x.date_key >= r.lo_key) AND (r.hi_key IS NULL OR x.date_key < r.hi_key))),
stats AS (
  SELECT 'meter_readings' AS table_name, r.partition_number, r.lo, r.hi, count(p.partition_number) AS rows,
         min(p.read_at) AS min_key, max(p.read_at) AS max_key
  FROM mr r LEFT JOIN placed_readings p USING (partition_number) GROUP BY ALL
  UNION ALL
  SELECT 'meter_alerts', r.partition_number, r.lo, r.hi, count(p.partition_number), min(p.raised_at), max(p.raised_at)
  FROM mr r LEFT JOIN placed_alerts p USING (partition_number) GROUP BY ALL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LOG_DISTINCT = """ld AS (
  SELECT run_id, insert_time, operation, database_name, schema_name, table_name, layout, file_group, data_file,
         partition_number, partition_boundary, rows, size_mb, error, command, min(log_id) AS log_id
  FROM maintenance_log GROUP BY ALL),
runs AS (
  SELECT run_id, min(database_name) AS database_name, min(layout) AS layout, min(insert_time) AS first_at,
    max(insert_time) AS last_at, min(insert_time) FILTER (WHERE operation = 'Start') AS started_at,
    min(insert_time) FILTER (WHERE operation = 'End') AS ended_at,
    count(*) FILTER (WHERE operation = 'Start') > 0 AS has_start, count(*) FILTER (WHERE operation = 'End') > 0 AS has_end,
    arg_max(operation, (insert_time, log_id)) AS last_operation,
    count(*) FILTER (WHERE operation <> 'Start') AS steps,
    count(*) FILTER (WHERE operation NOT IN ('Start', 'End')) AS actions,
    sum(rows) FILTER (WHERE operation NOT IN ('Start', 'End')) AS rows_total,
    count(error) > 0 AS has_error, count(DISTINCT error) AS errors,
    arg_min(error, (insert_time, log_id)) FILTER (WHERE error IS NOT NULL) AS first_error
  FROM ld GROUP BY run_id)"""

MESSAGE = "nullif(trim(regexp_extract({e}, '<Message>(.*?)</Message>', 1), ' \t\n\r'), '')"


PARTITION_RANGES_SQL = _with(RANGES) + "SELECT database_name, layout, partition_number, lo, hi, part_id FROM ranges"

VALIDATE_POLICIES_SQL = _with(POLICIES) + (
    "SELECT id, database_name, layout, unit_norm, reason IS NULL AS valid, reason FROM pol"
)

CLASSIFY_RETENTION_RANGES_SQL = _with(RANGES, POLICIES, CLASSIFIED) + (
    "SELECT database_name, layout, partition_number, lo, hi, cutoff, expired, newest_expired FROM cls"
)

SENTINEL_BOUNDARIES_SQL = _with(VALS) + f"""SELECT database_name, layout, value AS boundary,
  CAST(floor((epoch_us(value) - epoch_us({CLOCK})) / 86400000000.0) AS BIGINT) AS days_ahead
  FROM vals WHERE value > {CLOCK} + INTERVAL 1000 DAY"""

BOUNDARY_ALIGNMENT_CHECK_SQL = _with(VALS, POLICIES, f"""x AS (
  SELECT v.database_name, v.layout, vl.value AS boundary, {_pstart('vl.value', 'v.unit_norm')} AS period_start
  FROM valid v JOIN vals vl USING (database_name, layout))""") + """SELECT database_name, layout, boundary, period_start,
    CAST(floor((epoch_us(boundary) - epoch_us(period_start)) / 1000000.0) AS BIGINT) AS offset_seconds
  FROM x WHERE boundary <> period_start"""

FIRST_TABLE = """ft AS (SELECT database_name, layout, arg_min(table_name, table_id) AS first_table FROM layout_tables
  WHERE NOT lower(table_name) LIKE '%\\_empty' ESCAPE '\\' GROUP BY ALL)"""

PERIOD_LABELS_SQL = _with(VALS, POLICIES, FIRST_TABLE) + f"""SELECT database_name, layout, boundary, label,
  fg AS file_group, regexp_replace(fg, '^FG_', '') AS data_file FROM (
  SELECT v.database_name, v.layout, vl.value AS boundary, {_label('vl.value', 'v.unit_norm')} AS label,
    replace('FG_' || ft.first_table || '_' || {_label('vl.value', 'v.unit_norm')}, ' ', '') AS fg
  FROM valid v JOIN vals vl USING (database_name, layout) LEFT JOIN ft USING (database_name, layout))"""

FUTURE_BOUNDARIES_SQL = _with(VALS, POLICIES, MARKS) + "SELECT database_name, layout, boundary, new_key FROM fut"

FUTURE_STORAGE_NAMES_SQL = _with(VALS, POLICIES, MARKS, FIRST_TABLE) + f"""SELECT database_name, layout, boundary, label,
  fg AS file_group, regexp_replace(fg, '^FG_', '') AS data_file FROM (
  SELECT f.database_name, f.layout, f.boundary, {_label('f.boundary', 'v.unit_norm')} AS label,
    replace('FG_' || ft.first_table || '_' || {_label('f.boundary', 'v.unit_norm')}, ' ', '') AS fg
  FROM fut f JOIN valid v USING (database_name, layout) LEFT JOIN ft USING (database_name, layout))"""

WINDOW_COVERAGE_SQL = _with(VALS, POLICIES, MARKS) + """SELECT v.database_name, v.layout,
  (SELECT count(*) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout) AS boundaries,
  (SELECT count(*) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout AND value < cutoff) AS expired_boundaries,
  (SELECT count(*) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout AND value > today AND NOT is_sentinel) AS head_boundaries,
  (SELECT count(*) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout AND is_sentinel) AS sentinels,
  v.future_partitions AS wanted,
  (SELECT count(*) FROM fut WHERE fut.database_name = v.database_name AND fut.layout = v.layout) AS shortfall,
  (SELECT min(value) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout AND NOT is_sentinel) AS oldest,
  (SELECT max(value) FROM pvs WHERE pvs.database_name = v.database_name AND pvs.layout = v.layout AND NOT is_sentinel) AS newest
  FROM valid v"""

FIND_BOUNDARY_GAPS_SQL = _with(VALS, POLICIES, MARKS) + f"""SELECT database_name, layout, unit_norm AS unit,
  value AS lo_boundary, nxt AS hi_boundary, step,
  CASE WHEN nxt < cutoff THEN 'tail' WHEN value > today THEN 'head' ELSE 'live' END AS region
  FROM (SELECT *, lead(value) OVER (PARTITION BY database_name, layout ORDER BY value) AS nxt FROM pvs WHERE NOT is_sentinel) s,
  LATERAL (SELECT CAST({_pindex('s.nxt', 's.unit_norm')} - {_pindex('s.value', 's.unit_norm')} AS BIGINT) AS step) st
  WHERE nxt IS NOT NULL AND step <> 1"""

PERIOD_CALENDAR_SQL = _with(VALS, POLICIES, MARKS, f"""sp AS (
  SELECT database_name, layout, unit_norm, {_pstart('min(value)', 'unit_norm')} AS st,
         max(value) FILTER (WHERE NOT is_sentinel) AS en FROM pvs GROUP BY database_name, layout, unit_norm)""") + f"""SELECT database_name, layout,
  CAST(k + 1 AS INTEGER) AS period_index, ps AS period_start, {_padd('ps', 'unit_norm', '1')} AS period_end
  FROM (SELECT sp.*, k.k, {_padd('sp.st', 'sp.unit_norm', 'k.k')} AS ps FROM sp,
        LATERAL (SELECT unnest(generate_series(0, greatest(coalesce({_pindex('sp.en', 'sp.unit_norm')} - {_pindex('sp.st', 'sp.unit_norm')}, 0), 0))) AS k) k)
  WHERE k = 0 OR ps < en"""

ARCHIVE_NAMES = f"""an AS (
  SELECT c.database_name, c.layout, t.table_name, c.partition_number, c.hi,
    t.table_name || '_' || coalesce(CAST(c.hi_key AS VARCHAR), strftime(c.hi, '%Y%m%d_%H%M%S') || lpad(CAST(microsecond(c.hi) // 1000 AS VARCHAR), 3, '0')) AS archive_name,
    v.archive_path, v.is_archive
  FROM cls c JOIN layout_tables t ON t.database_name = c.database_name AND t.layout = c.layout AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\'
  JOIN valid v ON v.database_name = c.database_name AND v.layout = c.layout
  WHERE c.expired)"""

ARCHIVE_NAMES_SQL = _with(RANGES, POLICIES, CLASSIFIED, ARCHIVE_NAMES) + """SELECT database_name, layout, table_name,
  partition_number, hi, archive_name, archive_path || archive_name || '.bcp' AS archive_file FROM an"""

ARCHIVE_BACKLOG_SQL = _with(RANGES, POLICIES, CLASSIFIED, ARCHIVE_NAMES) + """SELECT database_name, layout, table_name,
  partition_number, hi, archive_name FROM an a WHERE is_archive AND NOT EXISTS (SELECT 1 FROM archive_manifest m
  WHERE m.database_name = a.database_name AND m.table_name = a.table_name AND m.archive_name = a.archive_name)"""

KEY_TYPE_MISMATCH_SQL = """WITH k AS (SELECT database_name, layout,
  CASE WHEN count(boundary) > 0 THEN 'temporal' WHEN count(boundary_key) > 0 THEN 'integer' END AS layout_kind
  FROM layout_boundaries GROUP BY ALL)
SELECT t.table_id, t.database_name, t.layout, t.table_name, t.key_type, k.layout_kind
FROM layout_tables t LEFT JOIN k USING (database_name, layout)
WHERE NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\' AND (
  (lower(t.key_type) IN ('int', 'bigint') AND k.layout_kind = 'temporal')
  OR (lower(t.key_type) IN ('datetime', 'datetime2', 'smalldatetime', 'date') AND k.layout_kind = 'integer')
  OR lower(t.key_type) NOT IN ('datetime', 'datetime2', 'smalldatetime', 'date', 'int', 'bigint'))"""

REGISTRY_CHECK_SQL = _with(VALS) + """, names AS (
  SELECT database_name, layout FROM retention_policies UNION SELECT database_name, layout FROM layout_boundaries
  UNION SELECT database_name, layout FROM layout_tables)
SELECT n.database_name, n.layout,
  EXISTS (SELECT 1 FROM retention_policies p WHERE p.database_name = n.database_name AND p.layout = n.layout) AS has_policy,
  EXISTS (SELECT 1 FROM layout_boundaries b WHERE b.database_name = n.database_name AND b.layout = n.layout) AS has_boundaries,
  (SELECT count(*) FROM layout_tables t WHERE t.database_name = n.database_name AND t.layout = n.layout AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\') AS tables,
  (SELECT count(*) FROM layout_tables t WHERE t.database_name = n.database_name AND t.layout = n.layout AND lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\') AS staging_tables,
  (SELECT count(*) FROM layout_tables t WHERE t.database_name = n.database_name AND t.layout = n.layout AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\'
     AND lower(t.key_type) NOT IN ('datetime', 'datetime2', 'smalldatetime', 'date', 'int', 'bigint')) AS bad_key_tables,
  (SELECT count(boundary_key) > 0 FROM layout_boundaries b WHERE b.database_name = n.database_name AND b.layout = n.layout HAVING count(*) > 0) AS integer_key,
  (SELECT count(*) FROM vals v WHERE v.database_name = n.database_name AND v.layout = n.layout) AS boundaries
FROM names n"""

ASSIGN_PARTITIONS_READINGS_SQL = _with(RANGES, PLACED) + "SELECT reading_id, read_at, partition_number, part_id, lo, hi FROM placed_readings"
ASSIGN_PARTITIONS_LEDGER_SQL = _with(RANGES, PLACED) + "SELECT entry_id, date_key, partition_number, lo_key, hi_key FROM placed_ledger"
PARTITION_STATS_SQL = _with(RANGES, PLACED) + "SELECT table_name, partition_number, lo, hi, rows, rows = 0 AS is_empty, min_key, max_key FROM stats"

EXPIRED_ROWS_PER_PARTITION_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED) + f"""SELECT c.partition_number, c.lo, c.hi, s.rows
  FROM cls c JOIN stats s ON s.table_name = 'meter_readings' AND s.partition_number = c.partition_number
  WHERE c.{METER.replace(" AND layout", " AND c.layout")} AND c.expired"""

RETENTION_WHAT_IF_SQL = _with(RANGES, PLACED) + """SELECT d.days_to_keep, d.cutoff,
  count(*) FILTER (WHERE s.hi IS NOT NULL AND s.hi < d.cutoff) AS expired_ranges,
  coalesce(sum(s.rows) FILTER (WHERE s.hi IS NOT NULL AND s.hi < d.cutoff), 0) AS rows_purged,
  coalesce(sum(s.rows) FILTER (WHERE NOT (s.hi IS NOT NULL AND s.hi < d.cutoff)), 0) AS rows_kept
FROM (SELECT CAST(k AS INTEGER) AS days_to_keep, CAST(DATE '2026-06-20' - CAST(k AS INTEGER) AS TIMESTAMP) AS cutoff
      FROM (VALUES (30), (60), (90), (120), (180), (365), (730)) t(k)) d, stats s
WHERE s.table_name = 'meter_readings' GROUP BY ALL"""

FACT_KEPT = f"""fk AS (
  SELECT 'meter_readings' AS table_name, p.partition_number, p.read_at AS ts, c.expired, c.cutoff FROM placed_readings p
    JOIN cls c ON c.{METER.replace(" AND layout", " AND c.layout")} AND c.partition_number = p.partition_number
  UNION ALL
  SELECT 'meter_alerts', p.partition_number, p.raised_at, c.expired, c.cutoff FROM placed_alerts p
    JOIN cls c ON c.{METER.replace(" AND layout", " AND c.layout")} AND c.partition_number = p.partition_number
  UNION ALL
  SELECT 'ledger_entries', p.partition_number, {_decode('p.date_key')}, c.expired, c.cutoff FROM placed_ledger p
    JOIN cls c ON c.{LEDGER.replace(" AND layout", " AND c.layout")} AND c.partition_number = p.partition_number)"""

RETENTION_PREVIEW_BY_TABLE_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED, FACT_KEPT) + f"""SELECT table_name,
  count(*) AS rows_total, count(*) FILTER (WHERE expired) AS rows_purged, count(*) FILTER (WHERE NOT expired) AS rows_kept,
  CASE table_name WHEN 'ledger_entries' THEN (SELECT count(*) FROM cls WHERE {LEDGER} AND expired)
    ELSE (SELECT count(*) FROM cls WHERE {METER} AND expired) END AS expired_ranges,
  min(ts) FILTER (WHERE NOT expired) AS oldest_kept
FROM fk GROUP BY table_name"""

RETENTION_COMPLIANCE_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED, FACT_KEPT) + """SELECT table_name,
  CAST(CAST(ts AS DATE) AS TIMESTAMP) AS day, count(*) AS stale_rows
FROM fk WHERE NOT expired AND ts < cutoff GROUP BY ALL"""

LEDGER_EXPIRED_PARTITIONS_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED) + f"""SELECT c.partition_number, c.lo_key, c.hi_key,
  count(p.entry_id) AS rows, count(DISTINCT p.account_id) AS accounts,
  CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38, 4)) AS amount_total
FROM cls c LEFT JOIN placed_ledger p ON p.partition_number = c.partition_number
WHERE c.{LEDGER.replace(" AND layout", " AND c.layout")} AND c.expired GROUP BY ALL"""

ROWS_BEYOND_HEAD_SQL = _with(VALS, POLICIES, MARKS) + f"""SELECT CAST(CAST(read_at AS DATE) AS TIMESTAMP) AS day,
  count(*) AS rows, count(DISTINCT device_id) AS devices,
  coalesce(CAST(read_at AS DATE) >= (SELECT min(value) FROM pvs WHERE {METER} AND is_sentinel), false) AS beyond_sentinel
FROM meter_readings WHERE read_at >= (SELECT max(value) FROM pvs WHERE {METER} AND NOT is_sentinel) GROUP BY ALL"""

FIND_DATA_GAPS_SQL = _with(VALS, POLICIES, MARKS, f"""sp AS (
  SELECT CAST(min(value) AS DATE) AS f, CAST(max(value) - INTERVAL 1 MICROSECOND AS DATE) AS l
  FROM pvs WHERE {METER} AND NOT is_sentinel),
pd AS (SELECT DISTINCT CAST(read_at AS DATE) AS day, false AS edge FROM meter_readings, sp
       WHERE read_at >= (SELECT min(value) FROM pvs WHERE {METER} AND NOT is_sentinel)
         AND read_at < (SELECT max(value) FROM pvs WHERE {METER} AND NOT is_sentinel)
       UNION ALL SELECT f - 1, true FROM sp UNION ALL SELECT l + 1, true FROM sp),
g AS (SELECT day, edge, lead(day) OVER (ORDER BY day) AS nxt, lead(edge) OVER (ORDER BY day) AS nxt_edge FROM pd)""") + """SELECT
  CAST(CASE WHEN edge THEN day + 1 ELSE day END AS TIMESTAMP) AS lo_day,
  CAST(CASE WHEN nxt_edge THEN nxt - 1 ELSE nxt END AS TIMESTAMP) AS hi_day,
  CAST(nxt - day - 1 AS INTEGER) AS missing_days
FROM g WHERE nxt IS NOT NULL AND nxt - day > 1"""

REPEATED_READINGS_SQL = """SELECT reading_id, read_at, count(*) AS copies FROM meter_readings GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL", "GROUP BY reading_id, device_id, read_at, metric, value, quality, site, payload, ingested_at"
)

UNITS_CTE = "units AS (SELECT * FROM (VALUES ('YEAR'), ('QUARTER'), ('MONTH'), ('WEEK'), ('DAY'), ('HOUR')) t(unit))"

WITH_PERIOD_SQL = _with(UNITS_CTE) + f"""SELECT reading_id, read_at, unit, ps AS period_start, {_padd('ps', 'unit', '1')} AS period_end
FROM (SELECT r.reading_id, r.read_at, u.unit, {_pstart('r.read_at', 'u.unit')} AS ps
      FROM meter_readings r, units u WHERE r.read_at IS NOT NULL)"""

PERIOD_ROW_COUNTS_SQL = _with(UNITS_CTE) + f"""SELECT u.unit, {_pstart('r.read_at', 'u.unit')} AS period_start,
  count(*) AS rows, count(DISTINCT r.device_id) AS devices, min(r.read_at) AS first_read, max(r.read_at) AS last_read
FROM meter_readings r, units u GROUP BY ALL"""

ENCODE_DATE_KEY_SQL = """SELECT reading_id, read_at,
  CAST(strftime(read_at, '%Y%m') AS BIGINT) AS key6, CAST(strftime(read_at, '%Y%m%d') AS BIGINT) AS key8,
  CAST(strftime(read_at, '%Y%m%d%H') AS BIGINT) AS key10, CAST(strftime(read_at, '%Y%m%d%H%M') AS BIGINT) AS key12
FROM meter_readings"""

DECODE_DATE_KEY_SQL = f"""SELECT entry_id, date_key, CAST(length(CAST(abs(date_key) AS VARCHAR)) AS INTEGER) AS width,
  {_decode('date_key')} AS key_ts FROM ledger_entries"""

PROFILE_KEY_SQL = f"""SELECT 'meter_readings' AS table_name, 'temporal' AS family, CAST(NULL AS INTEGER) AS width, count(*) AS rows,
  count(*) FILTER (WHERE read_at IS NULL) AS nulls, 0 AS undecodable, min(read_at) AS min_key, max(read_at) AS max_key FROM meter_readings
UNION ALL
SELECT 'meter_alerts', 'temporal', NULL, count(*), count(*) FILTER (WHERE raised_at IS NULL), 0, min(raised_at), max(raised_at) FROM meter_alerts
UNION ALL
SELECT 'ledger_entries', 'integer', CAST(length(CAST(abs(date_key) AS VARCHAR)) AS INTEGER), count(*),
  count(*) FILTER (WHERE date_key IS NULL), count(*) FILTER (WHERE date_key IS NOT NULL AND {_decode('date_key')} IS NULL),
  min({_decode('date_key')}), max({_decode('date_key')})
FROM ledger_entries GROUP BY 3"""

KEY_QUARANTINE_SQL = f"""SELECT 'meter_readings' AS table_name, reading_id AS row_id, CAST(NULL AS VARCHAR) AS raw_key, 'null_key' AS reason
FROM meter_readings WHERE read_at IS NULL
UNION ALL SELECT 'meter_alerts', alert_id, NULL, 'null_key' FROM meter_alerts WHERE raised_at IS NULL
UNION ALL SELECT 'ledger_entries', entry_id, CAST(date_key AS VARCHAR), CASE WHEN date_key IS NULL THEN 'null_key' ELSE 'undecodable' END
FROM ledger_entries WHERE date_key IS NULL OR {_decode('date_key')} IS NULL"""

PARTITION_SKEW_SQL = _with(RANGES, PLACED, """pd AS (SELECT partition_number, device_id, count(*) AS n FROM placed_readings GROUP BY ALL),
pt AS (SELECT partition_number, sum(n) AS rows, arg_max(device_id, (n, -device_id)) AS top_device, max(n) AS top_n FROM pd GROUP BY ALL)""") + """SELECT
  partition_number, CAST(rows AS BIGINT) AS rows, top_device, top_n / rows AS top_share,
  rows / (SELECT median(rows) FROM pt) AS ratio_to_median FROM pt"""

FORECAST_PARTITION_ROWS_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) - 1 AS t
  FROM generate_series(DATE '2026-04-24', DATE '2026-06-18', INTERVAL 1 DAY) g(d)),
h AS (SELECT t, (SELECT count(*) FROM meter_readings WHERE CAST(read_at AS DATE) = days.day) AS y FROM days),
fit AS (SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM h),
s AS (SELECT sqrt(sum(power(y - a - b * t, 2)) / 54) AS s FROM h, fit)
SELECT CAST(DATE '2026-04-24' + CAST(t AS INTEGER) AS TIMESTAMP) AS day, a + b * t AS predicted_rows,
  a + b * t - 1.96 * s AS lower, a + b * t + 1.96 * s AS upper
FROM fit, s, (SELECT unnest(generate_series(56, 62)) AS t)"""

PARTITION_VOLUME_ANOMALIES_SQL = _with(RANGES, PLACED, """dr AS (SELECT partition_number, lo, rows FROM stats
  WHERE table_name = 'meter_readings' AND lo IS NOT NULL AND hi IS NOT NULL AND hi = lo + INTERVAL 1 DAY),
pr AS (SELECT a.partition_number, a.lo, a.rows, b.rows AS p FROM dr a JOIN dr b ON b.lo < a.lo AND b.lo >= a.lo - INTERVAL 28 DAY),
m AS (SELECT partition_number, lo, rows, count(*) AS n, median(p) AS m FROM pr GROUP BY ALL),
d AS (SELECT pr.partition_number, median(abs(pr.p - m.m)) AS d FROM pr JOIN m USING (partition_number) GROUP BY ALL),
sc AS (SELECT m.partition_number, m.lo, m.rows, CAST(m.m AS DOUBLE) AS median_prior,
  CASE WHEN d.d <> 0 THEN (m.rows - m.m) / (1.4826 * d.d) END AS score FROM m JOIN d USING (partition_number) WHERE m.n >= 14)""") + (
    "SELECT partition_number, lo, rows, median_prior, score FROM sc WHERE abs(score) > 3"
)

FAILURE_SUMMARY_SQL = _with(LOG_DISTINCT) + f"""SELECT run_id, database_name, layout, first_at AS started_at, errors, first_error,
  {MESSAGE.format(e='first_error')} AS message,
  (SELECT string_agg(database_name || '.' || layout, ', ' ORDER BY first_at, run_id) FROM runs WHERE has_error) AS failed_list
FROM runs WHERE has_error"""

UNFINISHED_RUNS_SQL = _with(LOG_DISTINCT) + """SELECT run_id, database_name, layout, started_at, last_at, last_operation, steps,
  has_error FROM runs WHERE has_start AND NOT has_end"""

RUN_DURATIONS_SQL = _with(LOG_DISTINCT) + """SELECT run_id, database_name, layout, started_at, ended_at,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS seconds, actions, CAST(rows_total AS BIGINT) AS rows_total, has_error AS failed
FROM runs WHERE has_start AND has_end"""

MAINTENANCE_LAG_SQL = _with(LOG_DISTINCT) + f"""SELECT p.id, p.database_name, p.layout,
  max(r.ended_at) FILTER (WHERE r.has_end AND NOT r.has_error AND r.ended_at <= {CLOCK}) AS last_success,
  CAST(floor((epoch_us({CLOCK}) - epoch_us(max(r.ended_at) FILTER (WHERE r.has_end AND NOT r.has_error AND r.ended_at <= {CLOCK}))) / 86400000000.0) AS BIGINT) AS lag_days,
  count(r.run_id) FILTER (WHERE r.has_end AND NOT r.has_error) AS successful_runs,
  count(r.run_id) FILTER (WHERE r.has_error) AS failed_runs
FROM retention_policies p LEFT JOIN runs r USING (database_name, layout) GROUP BY p.id, p.database_name, p.layout"""

PURGE_HISTORY_MONTHLY_SQL = _with(LOG_DISTINCT) + """SELECT database_name, table_name, operation,
  CAST(date_trunc('month', insert_time) AS TIMESTAMP) AS month, count(*) AS actions, count(DISTINCT partition_boundary) AS partitions,
  CAST(sum(rows) AS BIGINT) AS rows_total, CAST(sum(size_mb) AS BIGINT) AS mb_total
FROM ld WHERE error IS NULL AND operation IN ('TRUNCATE PARTITION', 'TRUNCATE', 'SWITCH', 'BCP') GROUP BY ALL"""

LOG_REPEATED_ROWS_SQL = """SELECT run_id, operation, insert_time, count(*) AS copies, min(log_id) AS keep_log_id,
  list_sort(list(log_id))[2:] AS drop_log_ids
FROM maintenance_log GROUP BY run_id, insert_time, operation, database_name, schema_name, table_name, layout, file_group, data_file,
  partition_number, partition_boundary, rows, size_mb, error, command HAVING count(*) > 1"""

ERROR_MESSAGE_COUNTS_SQL = _with(LOG_DISTINCT) + f"""SELECT database_name, layout, operation,
  coalesce({MESSAGE.format(e='error')} , trim(error, ' \t\n\r')) AS message,
  CAST(date_trunc('month', insert_time) AS TIMESTAMP) AS month, count(*) AS failures, count(DISTINCT run_id) AS runs,
  min(insert_time) AS first_at, max(insert_time) AS last_at
FROM ld WHERE error IS NOT NULL GROUP BY ALL"""

LOG_CATALOG_CONSISTENCY_SQL = _with(LOG_DISTINCT, VALS) + """SELECT s.database_name, s.layout, s.partition_boundary, s.splits, s.last_at,
  CASE WHEN EXISTS (SELECT 1 FROM vals v WHERE v.database_name = s.database_name AND v.layout = s.layout AND v.value = s.partition_boundary) THEN 'present'
       WHEN s.partition_boundary < (SELECT min(value) FROM vals v WHERE v.database_name = s.database_name AND v.layout = s.layout) THEN 'merged'
       ELSE 'missing' END AS status
FROM (SELECT database_name, layout, partition_boundary, count(*) AS splits, max(insert_time) AS last_at FROM ld
      WHERE operation = 'SPLIT' AND error IS NULL AND partition_boundary IS NOT NULL GROUP BY ALL) s"""

OVERLAPPING_RUNS_SQL = _with(LOG_DISTINCT) + """SELECT a.database_name, a.layout, a.run_id AS run_a, b.run_id AS run_b,
  greatest(a.first_at, b.first_at) AS overlap_start, least(a.last_at, b.last_at) AS overlap_end
FROM runs a JOIN runs b ON a.database_name = b.database_name AND a.layout = b.layout AND a.run_id < b.run_id
WHERE greatest(a.first_at, b.first_at) <= least(a.last_at, b.last_at)"""

RESUME_INTERRUPTED_RUNS_SQL = _with(LOG_DISTINCT, POLICIES) + """SELECT l.database_name, l.layout, l.run_id, l.started_at, l.last_operation,
  EXISTS (SELECT 1 FROM valid v WHERE v.database_name = l.database_name AND v.layout = l.layout) AS runnable
FROM (SELECT database_name, layout, arg_max(run_id, (started_at, run_id)) AS run_id FROM runs WHERE has_start GROUP BY ALL) x
JOIN runs l ON l.run_id = x.run_id WHERE NOT l.has_end"""

STORAGE = """pss AS (
  SELECT fr.database_name, fr.layout, f.table_name, fr.partition_number, count(DISTINCT f.file_id) AS files,
    sum(f.bytes) AS bytes, CAST(floor(sum(f.bytes) / 1048576) AS BIGINT) AS size_mb, count(*) FILTER (WHERE f.read_only) AS read_only_files
  FROM file_ranges fr JOIN data_files f USING (file_id) GROUP BY ALL)"""

RECLAIM = """rec AS (
  SELECT f.*, x.n AS expired_ranges FROM data_files f JOIN (
    SELECT fr.file_id, count(*) AS n, count(*) FILTER (WHERE c.expired) AS e, count(*) FILTER (WHERE NOT coalesce(c.expired, false)) AS k
    FROM file_ranges fr LEFT JOIN cls c USING (database_name, layout, partition_number) GROUP BY fr.file_id) x USING (file_id)
  WHERE x.e > 0 AND x.k = 0)"""

PARTITION_STORAGE_STATS_SQL = _with(STORAGE) + "SELECT * FROM pss"
RECLAIMABLE_FILES_SQL = _with(RANGES, POLICIES, CLASSIFIED, RECLAIM) + (
    "SELECT file_id, database_name, table_name, physical_name, bytes, read_only, expired_ranges FROM rec"
)
READ_ONLY_EXPIRED_FILES_SQL = _with(RANGES, POLICIES, CLASSIFIED, RECLAIM) + (
    "SELECT file_id, database_name, table_name, file_group, physical_name, bytes FROM rec WHERE read_only"
)
ORPHAN_FILES_SQL = """SELECT file_id, database_name, table_name, physical_name, bytes, read_only, modified_at FROM data_files f
WHERE NOT EXISTS (SELECT 1 FROM file_ranges fr WHERE fr.file_id = f.file_id)"""
EXPIRED_STORAGE_BY_LAYOUT_SQL = _with(RANGES, POLICIES, CLASSIFIED, RECLAIM) + """SELECT o.database_name, o.layout, count(*) AS files,
  sum(r.bytes) AS bytes, count(*) FILTER (WHERE r.read_only) AS read_only_files, coalesce(sum(r.bytes) FILTER (WHERE r.read_only), 0) AS read_only_bytes,
  CAST(floor(sum(r.bytes) / 1048576) AS BIGINT) AS size_mb
FROM (SELECT DISTINCT file_id, database_name, layout FROM file_ranges) o JOIN rec r USING (file_id) GROUP BY ALL"""
ESTIMATE_NEXT_SIZE_SQL = _with(STORAGE) + """SELECT l.database_name, l.layout, l.table_name, CAST(l.last_nonempty AS INTEGER) AS last_nonempty,
  CASE WHEN l.last_nonempty IS NULL OR l.last_nonempty <= 1 THEN 64 ELSE coalesce(p.size_mb, 0) + 64 END AS estimate_mb
FROM (SELECT database_name, layout, table_name, max(partition_number) FILTER (WHERE bytes > 0) AS last_nonempty FROM pss GROUP BY ALL) l
LEFT JOIN pss p ON p.database_name = l.database_name AND p.layout = l.layout AND p.table_name = l.table_name AND p.partition_number = l.last_nonempty - 1"""

GROUP_INVENTORY_SQL = _with(RANGES, POLICIES, PLACED, STORAGE, """given AS (
  SELECT 'iot_core' AS database_name, table_name, partition_number, rows FROM stats
  UNION ALL SELECT 'fin_books', 'ledger_entries', r.partition_number, count(p.entry_id) FROM lr r LEFT JOIN placed_ledger p USING (partition_number) GROUP BY ALL)""") + """SELECT
  v.database_name, v.layout, t.table_name, r.partition_number, r.lo, r.hi, g.rows, coalesce(s.bytes, 0) AS bytes
FROM valid v JOIN layout_tables t ON t.database_name = v.database_name AND t.layout = v.layout AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\'
JOIN ranges r ON r.database_name = v.database_name AND r.layout = v.layout
LEFT JOIN given g ON g.database_name = v.database_name AND g.table_name = t.table_name AND g.partition_number = r.partition_number
LEFT JOIN pss s ON s.database_name = v.database_name AND s.layout = v.layout AND s.table_name = t.table_name AND s.partition_number = r.partition_number"""

ARCHIVE_MANIFEST_DUPLICATES_SQL = """SELECT database_name, table_name, archive_name, count(*) AS entries, count(DISTINCT rows) AS distinct_counts,
  count(DISTINCT rows) = 1 AS agree, min(written_at) AS first_written, max(written_at) AS last_written, list_sort(list(manifest_id)) AS manifest_ids
FROM archive_manifest GROUP BY ALL HAVING count(*) > 1"""

ARCHIVE_MANIFEST_RECONCILE_SQL = _with(RANGES, PLACED) + """SELECT m.manifest_id, m.table_name, m.archive_name, m.boundary, m.rows,
  s.rows AS live_rows, CASE WHEN s.rows IS NULL THEN 'gone' WHEN s.rows = m.rows THEN 'match' ELSE 'differs' END AS status
FROM archive_manifest m LEFT JOIN stats s ON s.table_name = m.table_name AND s.hi = m.boundary
WHERE m.database_name = 'iot_core' AND m.table_name IN ('meter_readings', 'meter_alerts')"""

SLIDE_WINDOW_DRY_RUN_SQL = _with(RANGES, POLICIES, CLASSIFIED, MARKS, PLACED, """given AS (
  SELECT 'iot_core' AS database_name, table_name, partition_number, rows FROM stats
  UNION ALL SELECT 'fin_books', 'ledger_entries', r.partition_number, count(p.entry_id) FROM lr r LEFT JOIN placed_ledger p USING (partition_number) GROUP BY ALL),
pt AS (
  SELECT c.database_name, c.layout, t.table_name, c.hi, v.is_archive, g.rows,
    v.is_archive AND g.rows > 0 AND coalesce((SELECT bool_and(m.rows <> g.rows) FROM archive_manifest m
      WHERE m.database_name = c.database_name AND m.table_name = t.table_name AND m.archive_name = t.table_name || '_' ||
        CASE WHEN c.hi_key IS NOT NULL THEN CAST(c.hi_key AS VARCHAR)
             ELSE strftime(c.hi, '%Y%m%d_%H%M%S') || lpad(CAST(microsecond(c.hi) // 1000 % 1000 AS VARCHAR), 3, '0') END), false) AS conflicts
  FROM cls c
  JOIN valid v USING (database_name, layout)
  JOIN layout_tables t ON t.database_name = c.database_name AND t.layout = c.layout AND NOT lower(t.table_name) LIKE '%\\_empty' ESCAPE '\\'
  LEFT JOIN given g ON g.database_name = c.database_name AND g.table_name = t.table_name AND g.partition_number = c.partition_number
  WHERE c.expired)""") + """SELECT database_name, layout, table_name, 'archive' AS action, hi AS boundary, rows FROM pt WHERE is_archive
UNION ALL SELECT database_name, layout, table_name, 'purge', hi, rows FROM pt WHERE conflicts IS NOT TRUE
UNION ALL SELECT c.database_name, c.layout, NULL, 'merge', c.hi, NULL FROM cls c JOIN valid v USING (database_name, layout)
  WHERE c.expired AND NOT c.newest_expired AND v.is_merge AND NOT EXISTS (SELECT 1 FROM pt
    WHERE pt.database_name = c.database_name AND pt.layout = c.layout AND pt.hi = c.hi AND pt.conflicts)
UNION ALL SELECT database_name, layout, NULL, 'split', boundary, NULL FROM fut"""

METER_COLS = "reading_id, device_id, read_at, metric, value, quality, site, payload, ingested_at"

WRITE_PARTITIONED_READINGS_SQL = _with(RANGES, PLACED) + f"SELECT {METER_COLS}, part_id FROM placed_readings"
READ_PARTITION_WINDOW_SQL = f"""SELECT {METER_COLS} FROM meter_readings
WHERE read_at >= TIMESTAMP '2026-06-01 00:00:00' AND read_at < TIMESTAMP '2026-06-08 00:00:00'"""
COPY_PARTITIONS_LIKE_SQL = _with(RANGES, PLACED) + f"""SELECT {METER_COLS}, partition_number FROM placed_readings
WHERE lo >= TIMESTAMP '2026-06-01 00:00:00' AND lo <= TIMESTAMP '2026-06-18 00:00:00'"""
SWITCH_OUT_PARTITIONS_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED) + f"""SELECT {", ".join("p." + c.strip() for c in METER_COLS.split(","))}, p.partition_number
FROM placed_readings p JOIN cls c ON c.{METER.replace(" AND layout", " AND c.layout")} AND c.partition_number = p.partition_number WHERE c.expired"""
RESTORE_PARTITIONS_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED) + f"""SELECT s.partition_number, s.rows AS rows_restored, s.rows AS rows_after
FROM stats s JOIN cls c ON c.{METER.replace(" AND layout", " AND c.layout")} AND c.partition_number = s.partition_number
WHERE s.table_name = 'meter_readings' AND c.expired"""

ARCHIVE_STATUS = f"""ast AS (
  SELECT s.table_name, s.partition_number, s.hi, s.rows,
    s.table_name || '_' || strftime(s.hi, '%Y%m%d_%H%M%S') || lpad(CAST(microsecond(s.hi) // 1000 AS VARCHAR), 3, '0') AS archive_name
  FROM stats s JOIN cls c ON c.{METER.replace(" AND layout", " AND c.layout")} AND c.partition_number = s.partition_number WHERE c.expired),
stat AS (
  SELECT a.*, CASE WHEN a.rows = 0 THEN 'empty'
    WHEN EXISTS (SELECT 1 FROM archive_manifest m WHERE m.database_name = 'iot_core' AND m.table_name = a.table_name AND m.archive_name = a.archive_name AND m.rows = a.rows) THEN 'exists'
    WHEN EXISTS (SELECT 1 FROM archive_manifest m WHERE m.database_name = 'iot_core' AND m.table_name = a.table_name AND m.archive_name = a.archive_name) THEN 'conflict'
    ELSE 'archived' END AS status FROM ast a)"""

ARCHIVE_EXPIRED_PARTITIONS_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED, ARCHIVE_STATUS) + (
    "SELECT table_name, partition_number, hi, archive_name, rows, status FROM stat"
)
PURGE_EXPIRED_PARTITIONS_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED, ARCHIVE_STATUS) + (
    "SELECT table_name, partition_number, hi, rows, status <> 'conflict' AS purged FROM stat"
)
MERGED = f"""removed AS (
  SELECT c.hi AS boundary FROM cls c WHERE c.{METER.replace(" AND layout", " AND c.layout")} AND c.expired AND NOT c.newest_expired
    AND NOT EXISTS (SELECT 1 FROM stat s WHERE s.partition_number = c.partition_number AND s.status = 'conflict')),
kept AS (SELECT value AS boundary FROM vals WHERE {METER} AND value NOT IN (SELECT boundary FROM removed))"""
MERGE_EXPIRED_RANGES_SQL = _with(RANGES, POLICIES, CLASSIFIED, PLACED, ARCHIVE_STATUS, MERGED) + """SELECT boundary,
  CAST(row_number() OVER (ORDER BY boundary) AS INTEGER) AS boundary_ordinal, false AS removed FROM kept
UNION ALL SELECT boundary, NULL, true FROM removed"""


def _final_state(purge: bool) -> str:
    """Rows per table and range of a final boundary list (values in CTE fv)."""
    keep_row = "true"
    if purge:
        keep_row = "NOT (ec.expired AND coalesce(st.status, '') <> 'conflict')"
    return f""", fr AS (
  SELECT CAST(row_number() OVER (ORDER BY boundary) AS INTEGER) AS partition_number, lag(boundary) OVER (ORDER BY boundary) AS lo, boundary AS hi FROM fv
  UNION ALL SELECT CAST(count(*) + 1 AS INTEGER), max(boundary), NULL FROM fv),
rows_left AS (
  SELECT 'meter_readings' AS table_name, p.read_at AS k FROM placed_readings p
    LEFT JOIN cls ec ON ec.{METER.replace(" AND layout", " AND ec.layout")} AND ec.partition_number = p.partition_number
    LEFT JOIN stat st ON st.table_name = 'meter_readings' AND st.partition_number = p.partition_number WHERE {keep_row}
  UNION ALL
  SELECT 'meter_alerts', p.raised_at FROM placed_alerts p
    LEFT JOIN cls ec ON ec.{METER.replace(" AND layout", " AND ec.layout")} AND ec.partition_number = p.partition_number
    LEFT JOIN stat st ON st.table_name = 'meter_alerts' AND st.partition_number = p.partition_number WHERE {keep_row})
SELECT t.table_name, r.partition_number, r.lo, r.hi, count(x.table_name) AS rows
FROM (VALUES ('meter_readings'), ('meter_alerts')) t(table_name) CROSS JOIN fr r
LEFT JOIN rows_left x ON x.table_name = t.table_name AND (
  (x.k IS NULL AND r.partition_number = 1) OR (x.k IS NOT NULL AND (r.lo IS NULL OR x.k >= r.lo) AND (r.hi IS NULL OR x.k < r.hi)))
GROUP BY ALL"""


SPLIT_FUTURE_RANGES_SQL = _with(
    RANGES, POLICIES, CLASSIFIED, MARKS, PLACED, ARCHIVE_STATUS,
    f"fv AS (SELECT value AS boundary FROM vals WHERE {METER} UNION SELECT boundary FROM fut WHERE {METER})",
) + _final_state(purge=False)
MAINTAIN_LAYOUT_SQL = _with(
    RANGES, POLICIES, CLASSIFIED, MARKS, PLACED, ARCHIVE_STATUS, MERGED,
    f"fv AS (SELECT boundary FROM kept UNION SELECT boundary FROM fut WHERE {METER})",
) + _final_state(purge=True)
# Daily runs from 06-10 to 06-20 remove what one run on 06-20 removes, and each day's
# horizon adds its own next day, so every day from 06-19 to 06-27 ends up a boundary.
REPLAY_DAILY_MAINTENANCE_SQL = _with(
    RANGES, POLICIES, CLASSIFIED, MARKS, PLACED, ARCHIVE_STATUS, MERGED,
    """fv AS (SELECT boundary FROM kept UNION
      SELECT unnest(generate_series(TIMESTAMP '2026-06-19', TIMESTAMP '2026-06-27', INTERVAL 1 DAY)) AS boundary)""",
) + _final_state(purge=True)
