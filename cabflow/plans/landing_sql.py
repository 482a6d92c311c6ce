"""DuckDB statements stating what the landing and load-history jobs return."""

from cabflow import schemas as S

PAD = "' ' || chr(9) || chr(13)"
RAW_LIST = "[" + ", ".join(f"'{c}'" for c in S.RAW_CSV_COLUMNS) + "]"

LIST_LANDING_CSV_FILES_SQL = """
SELECT file_path, file_size, last_modified FROM landing_files WHERE lower(file_path) LIKE '%.csv'"""

SELECT_UNLOADED_FILES_SQL = """
SELECT f.file_path, f.file_size, f.last_modified FROM landing_files f
WHERE f.file_path LIKE '%.csv' AND NOT EXISTS (
    SELECT 1 FROM taxi_trips_raw r
    WHERE r.source_file = f.file_path AND r.source_file_size = f.file_size AND r.source_file_modified = f.last_modified)"""

RECENT_LOAD_HISTORY_SQL = """
SELECT DISTINCT file_name FROM load_history
WHERE last_load_time >= TIMESTAMP '2016-02-27 00:00:00' AND last_load_time <= TIMESTAMP '2016-03-05 00:00:00'"""

LOAD_ERROR_SUMMARY_SQL = """
SELECT status, first_error_column_name, COUNT(*) AS attempts, COUNT(DISTINCT file_name) AS files,
       CAST(SUM(row_count) AS BIGINT) AS rows_loaded, CAST(SUM(error_count) AS BIGINT) AS rows_rejected
FROM load_history GROUP BY status, first_error_column_name"""

OVERWRITTEN_LANDING_FILES_SQL = """
WITH versions AS (
    SELECT DISTINCT source_file, source_file_size, source_file_modified FROM taxi_trips_raw
)
SELECT f.file_path, f.file_size, f.last_modified,
       arg_max(v.source_file_size, v.source_file_modified) AS loaded_size,
       MAX(v.source_file_modified) AS loaded_modified
FROM landing_files f JOIN versions v ON v.source_file = f.file_path
GROUP BY f.file_path, f.file_size, f.last_modified
HAVING NOT bool_or(v.source_file_size = f.file_size AND v.source_file_modified = f.last_modified)"""

FILE_LINEAGE_RECONCILE_SQL = """
WITH held AS (SELECT source_file, COUNT(*) AS raw_rows FROM taxi_trips_raw GROUP BY source_file),
reported AS (
    SELECT file_name, CAST(COALESCE(SUM(row_count) FILTER (WHERE status IN ('LOADED', 'PARTIALLY_LOADED')), 0) AS BIGINT) AS reported_rows,
           COUNT(*) AS attempts
    FROM load_history GROUP BY file_name)
SELECT h.source_file, h.raw_rows, CAST(COALESCE(r.reported_rows, 0) AS BIGINT) AS reported_rows,
       CAST(COALESCE(r.attempts, 0) AS BIGINT) AS attempts, h.raw_rows = COALESCE(r.reported_rows, 0) AS matches
FROM held h LEFT JOIN reported r ON r.file_name = h.source_file"""

_BOUND = f"""
WITH lines AS (
    SELECT file_path, line_number, line FROM landing_lines WHERE file_path LIKE '%.csv'
),
headers AS (
    SELECT file_path, list_transform(string_split(line, ','), lambda x: lower(trim(x, {PAD}))) AS names
    FROM lines WHERE line_number = 1
),
bound AS (
    SELECT l.file_path, l.line_number, l.line, string_split(l.line, ',') AS fields, len(h.names) AS header_fields, h.names
    FROM lines l JOIN headers h USING (file_path) WHERE l.line_number > 1
)"""


def _field(col: str) -> str:
    return f"CASE WHEN list_position(names, '{col}') IS NOT NULL THEN trim(fields[list_position(names, '{col}')], {PAD}) END"


PARSE_LANDING_CSV_BY_HEADER_SQL = (
    _BOUND
    + "\nSELECT file_path, CAST(line_number AS INTEGER) AS line_number, "
    + ", ".join(f"{_field(c)} AS {c}" for c in S.RAW_CSV_COLUMNS)
    + "\nFROM bound WHERE len(fields) = header_fields"
)


def _bad_time(col: str) -> str:
    v = _field(col)
    return f"(({v}) IS NOT NULL AND ({v}) NOT IN ('', '\\N', 'NULL', 'null') AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NULL)"


QUARANTINE_BAD_CSV_ROWS_SQL = (
    _BOUND
    + f"""
SELECT file_path, CAST(line_number AS INTEGER) AS line_number,
    CASE WHEN len(fields) <> header_fields THEN 'field_count' ELSE 'bad_timestamp' END AS reason, line
FROM bound
WHERE len(fields) <> header_fields OR {' OR '.join(_bad_time(c) for c in S.RAW_TIME_COLUMNS)}"""
)

VALIDATE_LANDING_HEADERS_SQL = f"""
WITH headers AS (
    SELECT file_path, list_transform(string_split(line, ','), lambda x: lower(trim(x, {PAD}))) AS names
    FROM landing_lines WHERE line_number = 1 AND file_path LIKE '%.csv'
),
known AS (
    SELECT *, list_filter(names, lambda n: list_contains({RAW_LIST}, n)) AS known,
              list_filter({RAW_LIST}, lambda c: list_contains(names, c)) AS in_order
    FROM headers
)
SELECT file_path, CAST(len(names) AS INTEGER) AS field_count,
       list_filter({RAW_LIST}, lambda c: NOT list_contains(names, c)) AS missing,
       list_filter(names, lambda n: NOT list_contains({RAW_LIST}, n)) AS unknown,
       known <> in_order AS reordered,
       len(known) = len(list_distinct(known)) AS loadable
FROM known"""
