"""DuckDB SQL for the expected table contents before and after a redelivery."""

from quayside.plans.shared_sql import json_columns, json_records, text_fields


def _before_and_after_redelivery(
    feed: str, dataset: str, interval: str, key_column: str
) -> str:
    """Build a query for a feed table's ``key_column`` values and column names before and after a redelivery."""
    batch_filter = f"table_name = '{dataset}' AND data_interval = '{interval}'"
    return f"""
        WITH old_rows AS (SELECT data_interval::VARCHAR AS ingested_date, {key_column} FROM {feed}),
        batch AS (SELECT data_interval AS ingested_date, {text_fields(key_column)} FROM ({json_records(batch_filter)})),
        old_names AS (SELECT replace(column_name, 'data_interval', 'ingested_date') AS name FROM (DESCRIBE {feed})),
        new_names AS (SELECT name FROM old_names UNION SELECT column_name FROM ({json_columns(batch_filter)}))
        SELECT false AS is_new, *, (SELECT list(name ORDER BY name) FROM old_names) AS column_names FROM old_rows
        UNION ALL
        SELECT true, *, (SELECT list(name ORDER BY name) FROM new_names)
        FROM (FROM batch UNION ALL FROM old_rows ANTI JOIN batch USING (ingested_date))"""


STATES_AROUND_ROLLBACK = f"""
    SELECT table_state, ingested_date, count(*) AS row_count, count(DISTINCT product_id) AS distinct_products,
           column_names
    FROM ({_before_and_after_redelivery("product_snapshots", "dataset_b", "2026-01-06", "product_id")})
    JOIN (VALUES ('before', false), ('loaded', true), ('restored', false)) AS states(table_state, is_new) USING (is_new)
    GROUP BY ALL"""

STATES_SEEN_BY_READERS = f"""
    SELECT opened, ingested_date, count(*) AS row_count, count(user_id) AS rows_with_user, column_names
    FROM ({_before_and_after_redelivery("user_events", "dataset_a", "2026-01-05", "user_id")})
    JOIN (VALUES ('before_load', false), ('during_load', false), ('after_load', true)) AS readers(opened, is_new)
        USING (is_new)
    GROUP BY ALL"""
