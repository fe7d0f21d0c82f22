"""DuckDB SQL queries for the expected output of the incremental, validated and nested-data loads."""

from quayside.plans.shared_sql import (
    batch_lines,
    json_boolean,
    json_number,
    json_records,
    json_string,
    text_fields,
    try_parse_timestamp,
)

_EVENT_RECORDS = json_records("table_name = 'dataset_a'")
_PRODUCT_RECORDS = json_records("table_name = 'dataset_b'")

REPLAYED_PARTITIONS = f"""
    WITH writes AS (
        SELECT data_interval, run_id, triggered_at,
               count(*) FILTER (modified_at <= triggered_at) AS row_count,
               count(*) FILTER (modified_at > triggered_at) AS unloaded_rows
        FROM ({batch_lines("table_name = 'dataset_a'")})
        JOIN ingest_runs ON data_interval = coalesce(requested_interval, '2026-01-01') AND run_state = 'success'
        GROUP BY ALL HAVING row_count > 0
    )
    SELECT data_interval AS ingested_date, run_id, count(*) OVER (PARTITION BY data_interval) AS times_written,
           row_count, unloaded_rows
    FROM writes QUALIFY row_number() OVER (PARTITION BY data_interval ORDER BY triggered_at DESC, run_id DESC) = 1"""

APPENDED_EVENTS = f"""
    SELECT object_key AS source_key, line_no,
           CASE WHEN modified_at < TIMESTAMPTZ '2026-01-03 00:00:00+00' THEN 1
                WHEN modified_at < TIMESTAMPTZ '2026-01-06 00:00:00+00' THEN 2 ELSE 3 END AS load_no,
           {text_fields("user_id", "action", "timestamp", "session_id", "device")}, data_interval AS ingested_date
    FROM ({_EVENT_RECORDS})"""

DECLARED_PRODUCTS = f"""
    SELECT product_id, name, price, category, in_stock,
           coalesce(list_sort([
               k FOR k IN json_keys(record) IF json_type(record -> k) <> 'NULL' AND CASE k
                   WHEN 'product_id' THEN product_id IS NULL WHEN 'name' THEN name IS NULL
                   WHEN 'price' THEN price IS NULL WHEN 'category' THEN category IS NULL
                   WHEN 'in_stock' THEN in_stock IS NULL ELSE true END
           ]), []) AS rescued_fields,
           record IS NULL AS is_corrupt, data_interval AS ingested_date
    FROM (
        SELECT *, {json_string("record -> 'product_id'")} AS product_id, {json_string("record -> 'name'")} AS name,
               {json_number("record -> 'price'")} AS price, {json_string("record -> 'category'")} AS category,
               {json_boolean("record -> 'in_stock'")} AS in_stock
        FROM ({_PRODUCT_RECORDS})
    )"""

QUARANTINED_EVENTS = f"""
    SELECT object_key AS source_key, line_no, line AS raw_line,
           CASE WHEN record IS NULL THEN 'corrupt'
                WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN {try_parse_timestamp()} IS NULL THEN 'bad_time'
                WHEN lower(trim(coalesce(action, ''), ' ')) NOT IN ('view', 'scroll', 'click', 'purchase')
                THEN 'bad_action' END AS reason,
           data_interval AS ingested_date
    FROM (SELECT *, {text_fields("user_id", "action", "timestamp")} FROM ({_EVENT_RECORDS}))
    WHERE reason IS NOT NULL"""

SNAPSHOT_AUDITS = """
    SELECT *, (sum(CASE WHEN published THEN row_count ELSE 0 END) OVER (ORDER BY ingested_date))::BIGINT AS table_rows
    FROM (
        SELECT data_interval::VARCHAR AS ingested_date, count(*) AS row_count,
               count(*) - count(*) FILTER (product_id <> '' AND price BETWEEN 5 AND 500) AS bad_rows,
               bad_rows * 20 <= row_count AS published
        FROM product_snapshots GROUP BY data_interval
    )"""

REDELIVERY_DIFFERENCES = f"""
    WITH landed AS (
        SELECT data_interval AS ingested_date, {text_fields("product_id", "name")},
               {json_number("record -> 'price'")} AS price
        FROM ({_PRODUCT_RECORDS}) WHERE record IS NOT NULL
    )
    SELECT ingested_date, product_id, name, price,
           count(*) FILTER (side = 'stored') AS stored_count, count(*) FILTER (side = 'landed') AS landed_count
    FROM (
        SELECT *, 'landed' AS side FROM landed
        UNION ALL
        SELECT data_interval::VARCHAR, product_id, name, price, 'stored' FROM product_snapshots
        WHERE data_interval::VARCHAR IN (SELECT ingested_date FROM landed)
    ) GROUP BY ALL HAVING stored_count <> landed_count"""

NESTED_LOG_FIELDS = f"""
    SELECT {text_fields("user_id", "severity")},
           {json_string("record -> '$.context.os.name'")} AS os_name,
           {json_string("record -> '$.context.os.version'")} AS os_version,
           {json_number("record -> '$.context.network.rtt_ms'", "BIGINT")} AS rtt_ms,
           [{json_number("json_extract(e, '$.code')", "BIGINT")} FOR e IN errors] AS error_codes,
           [{json_boolean("json_extract(e, '$.retried')")} FOR e IN errors] AS error_retried,
           data_interval AS ingested_date
    FROM (
        SELECT *, CASE WHEN json_type(record -> 'errors') = 'ARRAY' THEN record -> '$.errors[*]' END AS errors
        FROM ({json_records("table_name = 'client_logs'", "uploads")})
    )"""
