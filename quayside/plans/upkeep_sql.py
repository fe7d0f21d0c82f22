"""DuckDB SQL for the expected table contents after late files, type widening, redelivery and data erasure."""

from quayside.plans.shared_sql import (
    EVENT_COLUMNS,
    dataset_files,
    json_number,
    json_records,
    loads,
    text_fields,
    to_utc,
    try_parse_timestamp,
)

_EARLY_FILES_FILTER = f"{to_utc('modified_at')} < TIMESTAMP '2026-01-06'"
_CHANGED_BATCHES_FILTER = f"""data_interval || '/' || table_name IN (
    SELECT data_interval || '/' || table_name FROM ({dataset_files("landing_files")}) WHERE NOT {_EARLY_FILES_FILTER})"""

PARTITIONS_AFTER_CATCH_UP = f"""
    SELECT table_name, data_interval AS ingested_date, max(pass_no) = 2 AS loaded,
           coalesce(max(stored_rows) FILTER (pass_no = 1), 0) AS rows_before, arg_max(stored_rows, pass_no) AS row_count
    FROM ({loads(_EARLY_FILES_FILTER, _CHANGED_BATCHES_FILTER)}) WHERE stored_rows > 0 GROUP BY ALL"""

_CATALOG_FILTER = "table_name = 'dataset_b'"
_INTEGER_PRICES_FIRST = "coalesce(len([1 FOR c IN landed IF c.name = 'price' AND c.type = 'bigint']), 0) DESC"

PRICES_AS_LANDED = f"""
    SELECT batch.data_interval AS ingested_date, outcome, {text_fields("product_id")},
           {json_number("record -> 'price'")} AS price
    FROM ({loads(_CATALOG_FILTER, source_format="'json'", order=f"{_INTEGER_PRICES_FIRST}, data_interval")}) AS batch
    LEFT JOIN ({json_records(_CATALOG_FILTER)}) AS landed ON landed.data_interval = batch.data_interval AND stored_rows > 0"""

_EVENTS_FILTER = "table_name = 'dataset_a'"

DAILY_ACTIONS_AROUND_REDELIVERY = f"""
    WITH landed AS (
        SELECT data_interval, {text_fields("user_id", "action", "timestamp", "session_id", "device")}
        FROM ({json_records(_EVENTS_FILTER)})
        WHERE data_interval IN (
            SELECT data_interval FROM ({loads(_EVENTS_FILTER, source_format="'json'")}) WHERE stored_rows > 0
        )
    ), states AS (
        SELECT false AS is_after, {EVENT_COLUMNS} FROM user_events
        UNION ALL
        SELECT true, {EVENT_COLUMNS} FROM user_events WHERE data_interval::VARCHAR NOT IN (SELECT data_interval FROM landed)
        UNION ALL
        SELECT true, {EVENT_COLUMNS} FROM landed
    ), clean AS (
        SELECT DISTINCT is_after, user_id, lower(trim(action, ' ')) AS action, {try_parse_timestamp()} AS event_time,
               nullif(session_id, ''), nullif(lower(trim(device, ' ')), '')
        FROM states WHERE user_id <> '' AND trim(action, ' ') <> '' AND event_time IS NOT NULL
    )
    SELECT event_time::DATE AS event_date, action,
           count(*) FILTER (NOT is_after) AS events_before,
           count(DISTINCT user_id) FILTER (NOT is_after) AS users_before,
           count(*) FILTER (is_after) AS events_after, count(DISTINCT user_id) FILTER (is_after) AS users_after
    FROM clean GROUP BY ALL"""

PARTITIONS_AFTER_ERASURE = """
    SELECT table_name, data_interval::VARCHAR AS ingested_date,
           count(*) FILTER (dormant) AS erased_rows, count(*) FILTER (NOT dormant) AS row_count
    FROM (
        SELECT *, user_id IS NOT NULL
                  AND max(data_interval) OVER (PARTITION BY user_id) <= max(data_interval) OVER () - 7 AS dormant
        FROM (
            SELECT 'dataset_a' AS table_name, user_id, data_interval FROM user_events
            UNION ALL SELECT 'dataset_c', user_id, data_interval FROM product_reviews
            UNION ALL SELECT 'dataset_d', user_id, data_interval FROM purchase_orders
        )
    ) GROUP BY ALL"""
