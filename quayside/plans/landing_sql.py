"""DuckDB SQL queries for the reports on a landing store's object listing."""

from quayside.plans.shared_sql import (
    FILE_EXTENSION,
    SUPPORTED_FORMATS_SQL,
    VISIBLE_FILE_FILTER,
    dataset_files,
    to_utc,
    try_parse_date,
)

_FILES = f"({dataset_files('bucket_listing')})"
_RUNS = "(SELECT *, coalesce(requested_interval, '2026-01-01') AS data_interval FROM ingest_runs)"
_DATED_BATCHES = f"""(
    SELECT table_name, {try_parse_date("data_interval")} AS day, sum(size_bytes)::BIGINT AS total_bytes
    FROM {_FILES} WHERE in_batch AND day IS NOT NULL GROUP BY ALL)"""

LANDED_TABLES = f"""
    SELECT DISTINCT data_interval, table_name, 'landing/' || data_interval || '/' || table_name || '/' AS landing_path,
           'ingest_raw_' || table_name AS job_name
    FROM {_FILES}"""

FOLDER_FORMATS = f"""
    SELECT data_interval, table_name, min(object_key) AS first_key, source_format,
           source_format IN {SUPPORTED_FORMATS_SQL} AS supported,
           count(*) FILTER ({FILE_EXTENSION} <> source_format) AS other_format_files
    FROM (
        SELECT *, arg_min({FILE_EXTENSION}, object_key) OVER (PARTITION BY data_interval, table_name) AS source_format
        FROM {_FILES}
    ) GROUP BY ALL"""

FOLDER_INVENTORY = f"""
    SELECT data_interval, table_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           count(*) FILTER (size_bytes = 0) AS empty_files, max(size_bytes) AS largest_bytes,
           {to_utc("min(modified_at)")} AS first_landed, {to_utc("max(modified_at)")} AS last_landed
    FROM {_FILES} GROUP BY ALL"""

RUN_VALIDATION_RESULTS = f"""
    SELECT run_id, r.data_interval,
           CASE WHEN {try_parse_date("r.data_interval")} IS NULL THEN 'bad_date'
                WHEN count(table_name) = 0 THEN 'nothing_landed' ELSE 'ok' END AS verdict,
           count(DISTINCT table_name) AS table_count
    FROM {_RUNS} AS r LEFT JOIN {_FILES} AS f ON f.data_interval = r.data_interval AND modified_at <= triggered_at
    GROUP BY run_id, r.data_interval"""

BATCHES_TO_LOAD = f"""
    SELECT data_interval, table_name, CASE WHEN loaded IS NULL THEN 'never_loaded' ELSE 'late_files' END AS reason,
           {to_utc("loaded")} AS last_success, count(*) FILTER (pending) AS pending_files,
           (sum(size_bytes) FILTER (pending))::BIGINT AS pending_bytes, sum(size_bytes)::BIGINT AS batch_bytes
    FROM (
        SELECT *, loaded IS NULL OR modified_at > loaded AS pending
        FROM {_FILES} LEFT JOIN (
            SELECT data_interval, max(triggered_at) AS loaded FROM {_RUNS} WHERE run_state = 'success' GROUP BY ALL
        ) USING (data_interval)
        WHERE in_batch
    ) GROUP BY ALL HAVING pending_files > 0"""

DELIVERY_GAPS = f"""
    WITH deliveries AS (FROM {_DATED_BATCHES} WHERE total_bytes > 0),
    expected AS (
        SELECT table_name,
               unnest(generate_series(min(day), (SELECT max(day) FROM deliveries), INTERVAL 1 DAY))::DATE AS day
        FROM deliveries GROUP BY table_name
    ), missed AS (
        SELECT *, day - (row_number() OVER (PARTITION BY table_name ORDER BY day))::INTEGER AS stretch
        FROM expected ANTI JOIN deliveries USING (table_name, day)
    )
    SELECT table_name, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days,
           max(day) = (SELECT max(day) FROM deliveries) AS still_open
    FROM missed GROUP BY table_name, stretch"""

DUPLICATE_FILES = f"""
    SELECT object_key, table_name, first(object_key) OVER copies AS original_key, size_bytes,
           data_interval = first(data_interval) OVER copies AS same_interval
    FROM {_FILES} WHERE in_batch AND size_bytes > 0
    WINDOW copies AS (PARTITION BY table_name, etag, size_bytes ORDER BY modified_at, object_key)
    QUALIFY object_key <> original_key"""

UNREAD_FILES = f"""
    SELECT object_key, CASE
               WHEN NOT ({VISIBLE_FILE_FILTER}) THEN 'hidden' WHEN len(path) < 4 THEN 'no_table' WHEN len(path) > 4 THEN 'subfolder'
               WHEN NOT supported THEN 'unsupported_format' WHEN {FILE_EXTENSION} <> source_format THEN 'other_format'
           END AS reason, size_bytes
    FROM (SELECT *, string_split(object_key, '/') AS path FROM bucket_listing)
    LEFT JOIN ({FOLDER_FORMATS}) ON data_interval = path[2] AND table_name = path[3]
    WHERE object_key LIKE 'landing/%' AND object_key NOT LIKE '%/' AND reason IS NOT NULL"""

VOLUME_CHECK_RESULTS = f"""
    SELECT *, CASE WHEN usual_bytes IS NULL THEN 'no_history' WHEN total_bytes < usual_bytes / 2 THEN 'low'
                   WHEN total_bytes > usual_bytes * 2 THEN 'high' ELSE 'normal' END AS verdict
    FROM (
        SELECT table_name, day AS data_interval, total_bytes,
               CASE WHEN count(*) OVER recent >= 3 THEN median(total_bytes) OVER recent END AS usual_bytes
        FROM {_DATED_BATCHES}
        WINDOW recent AS (PARTITION BY table_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )"""
