"""DuckDB SQL for the expected results of the batch schema reports."""

from quayside.plans.shared_sql import (
    batch_lines,
    csv_cells,
    json_columns,
    json_records,
    try_parse_timestamp,
)

_JSON_DATASETS_FILTER = "table_name IN ('dataset_a', 'dataset_b')"
_CSV_CELLS = csv_cells("table_name IN ('dataset_c', 'dataset_e')")

JSON_BATCH_COLUMNS = f"""
    SELECT * FROM ({json_columns(_JSON_DATASETS_FILTER)})
    JOIN (SELECT data_interval, table_name, count(*) AS batch_records FROM ({batch_lines(_JSON_DATASETS_FILTER)}) GROUP BY ALL)
        USING (data_interval, table_name)"""

COLUMN_DIFFERENCES = f"""
    WITH landed AS (
        SELECT data_interval, table_name, column_name, data_type AS batch_type FROM ({json_columns(_JSON_DATASETS_FILTER)})
        UNION
        SELECT data_interval, table_name, column_name, 'string' FROM ({_CSV_CELLS}) WHERE table_name = 'dataset_c'
    ), stored AS (
        SELECT data_interval, table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS table_type
        FROM (
            SELECT 'dataset_a' AS table_name, * FROM (DESCRIBE user_events)
            UNION ALL SELECT 'dataset_b', * FROM (DESCRIBE product_snapshots)
            UNION ALL SELECT 'dataset_c', * FROM (DESCRIBE product_reviews)
        ) JOIN (
            SELECT data_interval, table_name FROM landed
            UNION SELECT data_interval, table_name FROM ({batch_lines(_JSON_DATASETS_FILTER)})
        ) USING (table_name)
    )
    SELECT data_interval, table_name, column_name, table_type, batch_type,
           CASE WHEN table_type IS NULL THEN 'new' WHEN batch_type IS NULL THEN 'missing'
                WHEN table_type = batch_type THEN 'same' ELSE 'type_differs' END AS status
    FROM landed FULL JOIN stored USING (data_interval, table_name, column_name)
    WHERE column_name NOT IN ('data_interval', 'ingested_date', '_corrupt_record')"""

JSON_PATHS = f"""
    WITH RECURSIVE nodes AS (
        SELECT object_key, line_no, data_interval, NULL::VARCHAR AS field_path, record AS node
        FROM ({json_records("table_name = 'client_logs'", "uploads")})
        UNION ALL
        SELECT object_key, line_no, data_interval,
               CASE WHEN json_type(node) = 'ARRAY' THEN field_path || '[]'
                    ELSE concat_ws('.', field_path, child.key) END,
               child.value
        FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
    SELECT field_path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(node), 'NULL')) END AS kind,
           count(*) AS value_count, count(DISTINCT (object_key, line_no)) AS record_count,
           min(data_interval) AS first_interval, max(data_interval) AS last_interval
    FROM nodes WHERE field_path IS NOT NULL GROUP BY ALL"""

SUGGESTED_TYPES = rf"""
    WITH fits AS (
        SELECT table_name, column_name, count(*) AS value_count, [
            ('boolean', count(*) FILTER (lower(value) IN ('true', 'false'))),
            ('bigint', count(*) FILTER (regexp_full_match(value, '-?\d{{1,18}}'))),
            ('double', count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?'))),
            ('timestamp', count({try_parse_timestamp("value")})),
            ('string', count(*))
        ] AS candidates
        FROM ({_CSV_CELLS}) WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT table_name, column_name, value_count, best[1] AS suggested_type, value_count - best[2] AS misfit_count
    FROM (SELECT *, [c FOR c IN candidates IF c[2] * 20 >= value_count * 19][1] AS best FROM fits)"""

RENAME_CANDIDATES = f"""
    WITH batch_columns AS (
        SELECT table_name, data_interval, column_name, list_distinct(list(value)) AS seen
        FROM ({_CSV_CELLS}) GROUP BY ALL
    ), numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY data_interval) AS step,
               list(column_name) OVER (PARTITION BY table_name, data_interval) AS header
        FROM batch_columns
    )
    SELECT n.table_name, n.data_interval, o.column_name AS old_name, n.column_name AS new_name,
           len(o.seen) AS old_values, len(n.seen) AS new_values, len(list_intersect(o.seen, n.seen)) AS shared_values,
           lower(old_name) = lower(new_name)
               OR (shared_values > 0 AND shared_values * 10 >= least(old_values, new_values)) AS likely_rename
    FROM numbered AS o JOIN numbered AS n ON n.table_name = o.table_name AND n.step = o.step + 1
    WHERE o.column_name NOT IN n.header AND n.column_name NOT IN o.header"""
