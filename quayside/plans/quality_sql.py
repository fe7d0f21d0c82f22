"""DuckDB SQL queries for the column profiles and data quality reports."""

from quayside.plans.shared_sql import EVENT_COLUMNS, try_parse_timestamp

_TEXT_COLUMNS = {
    "user_events": ("user_id", "action", "timestamp", "session_id", "device"),
    "product_snapshots": ("product_id", "name", "category"),
    "product_reviews": ("review_id", "product_id", "user_id", "rating", "timestamp"),
}
_LENGTH_EXPRESSIONS = [
    *(
        (table, name, f'length("{name}")')
        for table, column_names in _TEXT_COLUMNS.items()
        for name in column_names
    ),
    ("product_snapshots", "price", "NULL::INTEGER"),
    ("product_snapshots", "in_stock", "NULL::INTEGER"),
]

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, data_interval, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count("{name}") AS null_count, count(*) FILTER ({length_expr} = 0) AS empty_count,
           count(DISTINCT "{name}") AS distinct_count, max({length_expr})::INTEGER AS max_length
    FROM {table} GROUP BY data_interval"""
    for table, name, length_expr in _LENGTH_EXPRESSIONS
)

SEEN_VALUES = """
    SELECT column_name, seen_value, min(data_interval) AS first_interval, max(data_interval) AS last_interval,
           count(*) AS row_count, seen_value IN words AS expected
    FROM (
        SELECT 'action' AS column_name, action AS seen_value, ['click', 'view', 'scroll', 'purchase'] AS words,
               data_interval
        FROM user_events
        UNION ALL SELECT 'device', device, ['mobile', 'desktop', 'tablet'], data_interval FROM user_events
        UNION ALL SELECT 'category', category, ['electronics', 'apparel', 'home', 'books'], data_interval
        FROM product_snapshots
    ) WHERE seen_value IS NOT NULL GROUP BY ALL"""


def _unique_key_condition(key_column: str) -> str:
    return f"count({key_column}) OVER (PARTITION BY data_interval, {key_column}) = 1"


_RULES = [
    ("user_events", "event_user", "regexp_full_match(user_id, 'u_[0-9]{4,}')"),
    ("user_events", "event_time", f"{try_parse_timestamp()} IS NOT NULL"),
    (
        "product_snapshots",
        "product_key",
        "regexp_full_match(product_id, 'p_[0-9]{5,}')",
    ),
    ("product_snapshots", "product_once", _unique_key_condition("product_id")),
    ("product_snapshots", "product_price", "price BETWEEN 5 AND 500"),
    ("product_reviews", "review_once", _unique_key_condition("review_id")),
    ("product_reviews", "review_rating", "rating IN ('1', '2', '3', '4', '5')"),
    ("product_reviews", "review_time", f"{try_parse_timestamp()} IS NOT NULL"),
]

RULE_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, data_interval, count(*) AS checked_rows,
           count(*) FILTER (holds IS NOT TRUE) AS failed_rows
    FROM (SELECT data_interval, {condition} AS holds FROM {table}) GROUP BY data_interval"""
    for table, rule_name, condition in _RULES
)

ARRIVAL_LAGS = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, data_interval) AS share FROM (
        SELECT table_name, data_interval, (data_interval - ({try_parse_timestamp()})::DATE)::INTEGER AS lag_days,
               count(*) AS row_count
        FROM (
            SELECT 'user_events' AS table_name, data_interval, "timestamp" FROM user_events
            UNION ALL SELECT 'product_reviews', data_interval, "timestamp" FROM product_reviews
        ) GROUP BY ALL
    )"""

RESENT_EVENTS = f"""
    SELECT data_interval, count(*) AS row_count, count(*) FILTER (copy_no = 1 AND is_first) AS new_events,
           count(*) FILTER (copy_no = 1 AND NOT is_first) AS resent_events,
           count(*) FILTER (copy_no > 1) AS extra_copies
    FROM (
        SELECT data_interval, row_number() OVER (PARTITION BY {EVENT_COLUMNS}, data_interval) AS copy_no,
               data_interval = min(data_interval) OVER (PARTITION BY {EVENT_COLUMNS}) AS is_first
        FROM user_events
    ) GROUP BY ALL"""

EARLY_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS ref_kind, {entity}_id AS ref_id, min(data_interval) AS first_referenced, first_known,
           count(*) FILTER (first_known IS NULL OR data_interval < first_known) AS orphan_rows
    FROM product_reviews
    LEFT JOIN (SELECT {entity}_id, min(data_interval) AS first_known FROM {parent_table} GROUP BY ALL) USING ({entity}_id)
    WHERE {entity}_id IS NOT NULL GROUP BY ALL HAVING first_known IS NULL OR first_known > first_referenced"""
    for entity, parent_table in [
        ("product", "product_snapshots"),
        ("user", "user_events"),
    ]
)
