"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from quayside.plans.shared_sql import (
    EVENT_COLUMNS,
    PRODUCT_STATES,
    csv_cells,
    csv_records,
    dataset_files,
    json_records,
    text_fields,
    to_utc,
    try_parse_date,
    try_parse_timestamp,
)

_TIMESTAMPED_EVENTS = f"(SELECT *, {try_parse_timestamp()} AS event_time FROM user_events WHERE event_time IS NOT NULL)"

STREAMED_EVENTS = f"""
    SELECT {text_fields("user_id", "action", "timestamp", "session_id", "device")}, _corrupt_record,
           data_interval AS ingested_date
    FROM ({json_records("table_name = 'dataset_a'")})"""

STREAMED_COLUMN_FILL = f"""
    WITH cells AS ({csv_cells("table_name = 'dataset_c'")}),
    grid AS (
        SELECT data_interval, count(*) AS row_count,
               unnest((SELECT list(DISTINCT column_name) FROM cells WHERE column_name <> 'ingested_date'))
                   AS column_name
        FROM ({csv_records("table_name = 'dataset_c'")}) GROUP BY data_interval
    )
    SELECT data_interval AS ingested_date, column_name, row_count, count(value) AS filled_count,
           min(value) AS min_value, max(value) AS max_value
    FROM grid LEFT JOIN cells USING (data_interval, column_name) GROUP BY ALL"""

HOURLY_LANDINGS = f"""
    SELECT table_name, date_trunc('hour', {to_utc("modified_at")}) AS hour_start, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes,
           count(*) FILTER ({to_utc("modified_at")}::DATE - {try_parse_date("data_interval")} >= 2) AS late_files
    FROM ({dataset_files("bucket_listing")}) GROUP BY ALL"""

UNIQUE_EVENTS = (
    f"SELECT DISTINCT {EVENT_COLUMNS}, event_time FROM {_TIMESTAMPED_EVENTS}"
)

HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', event_time) AS hour_start,
           coalesce(nullif(lower(trim(action, ' ')), ''), 'unknown') AS action, count(*) AS row_count,
           count(*) FILTER (coalesce(session_id, '') = '') AS rows_without_session
    FROM {_TIMESTAMPED_EVENTS} GROUP BY ALL"""

HOUR_STATUS = f"""
    SELECT hour_start, count(*) FILTER (closes_at > data_interval) AS on_time_rows,
           count(*) FILTER (closes_at <= data_interval) AS late_rows,
           closes_at <= (SELECT max(data_interval) FROM user_events) AS is_closed
    FROM (
        SELECT *, date_trunc('hour', event_time) AS hour_start, hour_start + INTERVAL 3 HOUR AS closes_at
        FROM {_TIMESTAMPED_EVENTS}
    ) GROUP BY hour_start, closes_at"""

LATEST_PRODUCTS = f"""
    SELECT * FROM ({PRODUCT_STATES}) QUALIFY data_interval = max(data_interval) OVER (PARTITION BY product_id)"""
