"""DuckDB SQL queries for the expected output of the table and interval load jobs."""

from quayside.plans.shared_sql import (
    EVENT_COLUMNS,
    batch_lines,
    csv_records,
    csv_values,
    json_boolean,
    json_number,
    json_records,
    loads,
    text_fields,
)

_FIRST_TWO_DAYS_FILTER = "data_interval IN ('2026-01-01', '2026-01-02')"
_EVENT_FIELDS = text_fields("user_id", "action", "timestamp", "session_id", "device")
_METADATA_COLUMNS = "_corrupt_record, data_interval AS ingested_date"


def _accepted_batches_filter(condition: str) -> str:
    return f"data_interval IN (SELECT data_interval FROM ({loads(condition)}) WHERE stored_rows > 0)"


def _stored_json_records(condition: str) -> str:
    return f"({json_records(condition)}) WHERE {_accepted_batches_filter(condition)}"


INTERVAL_REPORT = f"""
    SELECT data_interval AS ingested_date, table_name, source_format,
           CASE WHEN outcome IN ('created', 'overwritten', 'skipped') THEN outcome ELSE 'failed' END AS outcome,
           stored_rows AS partition_rows,
           (sum(stored_rows) OVER (PARTITION BY table_name ORDER BY data_interval))::BIGINT AS table_rows
    FROM ({loads(_FIRST_TWO_DAYS_FILTER)})"""

BACKFILL_REPORT = f"""
    SELECT data_interval AS ingested_date, table_name, outcome, stored_rows AS partition_rows,
           (len("columns") + sign(len("columns")))::INTEGER AS table_columns
    FROM ({loads("true")})"""

COLUMN_LOG = f"""
    SELECT table_name, c.name AS column_name, c.type AS data_type, c.added_in,
           CASE WHEN c.added_in = min(c.added_in) OVER (PARTITION BY table_name) THEN 'created' ELSE 'added' END
               AS origin
    FROM (
        SELECT DISTINCT table_name, unnest("columns") AS c
        FROM ({loads("table_name IN ('dataset_a', 'dataset_b', 'dataset_c', 'dataset_e')")})
    )"""

FIRST_EVENT_BATCH = f"""
    SELECT {text_fields("user_id", "action", "timestamp")}, {_METADATA_COLUMNS}
    FROM ({json_records("table_name = 'dataset_a' AND data_interval = '2026-01-01'")})"""

EVOLVED_EVENTS = f"""
    SELECT {_EVENT_FIELDS}, {text_fields("app_version")},
           {json_number("record -> 'screen width'", "BIGINT")} AS screen_width,
           {json_number("record -> 'scroll_depth'")} AS scroll_depth, {text_fields("campaign")}, {_METADATA_COLUMNS}
    FROM {_stored_json_records("table_name = 'dataset_a'")}"""

EVOLVED_PRODUCTS = f"""
    SELECT {text_fields("product_id", "name")}, {json_number("record -> 'price'")} AS price,
           {text_fields("category")}, {json_boolean("record -> 'in_stock'")} AS in_stock, {_METADATA_COLUMNS}
    FROM {_stored_json_records("table_name = 'dataset_b' AND data_interval IN ('2026-01-01', '2026-01-02', '2026-01-03')")}"""

EVOLVED_REVIEWS = f"""
    SELECT {csv_values("review_id", "product_id", "user_id", "rating", "timestamp", "verified", "reviewer_id")},
           data_interval AS ingested_date
    FROM ({csv_records("table_name = 'dataset_c'")})"""

EVENTS_AFTER_RERUNS = f"""
    SELECT {_EVENT_FIELDS}, {_METADATA_COLUMNS} FROM ({json_records(f"table_name = 'dataset_a' AND {_FIRST_TWO_DAYS_FILTER}")})"""

EVENTS_AFTER_REDELIVERY = f"""
    WITH batch AS (
        SELECT {_EVENT_FIELDS}, {_METADATA_COLUMNS}
        FROM ({json_records("table_name = 'dataset_a' AND data_interval = '2026-01-04'")})
    )
    SELECT * FROM batch
    UNION ALL
    SELECT {EVENT_COLUMNS}, NULL, data_interval::VARCHAR FROM user_events
    WHERE data_interval::VARCHAR NOT IN (SELECT ingested_date FROM batch)"""

COUNTS_AFTER_EMPTY_BATCHES = f"""
    SELECT table_name, data_interval AS ingested_date, count(*) AS row_count FROM (
        SELECT * FROM (
            SELECT 'dataset_b' AS table_name, data_interval::VARCHAR AS data_interval, 1 AS load FROM product_snapshots
            UNION ALL
            SELECT 'dataset_c', data_interval::VARCHAR, 1 FROM product_reviews
            UNION ALL
            SELECT table_name, data_interval, 2
            FROM ({batch_lines("table_name = 'dataset_b' AND data_interval = '2026-01-04'")})
            UNION ALL
            SELECT table_name, data_interval, 2
            FROM ({csv_records("table_name || data_interval IN ('dataset_c2026-01-04', 'dataset_e2026-01-02')")})
        ) QUALIFY load = max(load) OVER (PARTITION BY table_name, data_interval)
    ) GROUP BY ALL"""

PARTITION_COUNTS = """
    SELECT table_name, data_interval::VARCHAR AS ingested_date, count(*) AS row_count FROM (
        SELECT 'dataset_a' AS table_name, data_interval FROM user_events
        UNION ALL SELECT 'dataset_b', data_interval FROM product_snapshots
        UNION ALL SELECT 'dataset_c', data_interval FROM product_reviews
        UNION ALL SELECT 'dataset_d', data_interval FROM purchase_orders
    ) GROUP BY ALL"""
