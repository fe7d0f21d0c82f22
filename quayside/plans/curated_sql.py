"""DuckDB SQL queries for the tables in the transactions layer."""

from quayside.plans.shared_sql import (
    EVENT_COLUMNS,
    PRODUCT_STATES,
    to_utc,
    try_parse_timestamp,
)

_CALENDAR = """
    SELECT data_interval, row_number() OVER in_order AS step, lead(data_interval) OVER in_order AS next_interval
    FROM (SELECT DISTINCT data_interval FROM product_snapshots) WINDOW in_order AS (ORDER BY data_interval)"""

CLEAN_EVENTS = f"""
    SELECT user_id, action, event_time, session_id, device, event_time::DATE AS event_date,
           min(data_interval) AS first_interval, count(*) AS copies
    FROM (
        SELECT user_id, lower(trim(action, ' ')) AS action, {try_parse_timestamp()} AS event_time,
               nullif(session_id, '') AS session_id, nullif(lower(trim(device, ' ')), '') AS device, data_interval
        FROM user_events
    ) WHERE user_id <> '' AND action <> '' AND event_time IS NOT NULL GROUP BY ALL"""

INFERRED_SESSIONS = f"""
    WITH instants AS (
        SELECT user_id, {try_parse_timestamp()} AS instant, count(*) AS events
        FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM user_events)
        WHERE coalesce(session_id, '') = '' AND user_id IS NOT NULL AND instant IS NOT NULL GROUP BY ALL
    ), pauses AS (
        SELECT *,
               coalesce(epoch(instant) - epoch(lag(instant) OVER (PARTITION BY user_id ORDER BY instant)) > 1800, true)
            AS starts
        FROM instants
    )
    SELECT user_id, session_no, min(instant) AS session_start, max(instant) AS session_end,
           sum(events)::BIGINT AS event_count
    FROM (SELECT *, (count_if(starts) OVER (PARTITION BY user_id ORDER BY instant))::INTEGER AS session_no FROM pauses)
    GROUP BY ALL"""

CURRENT_PRODUCTS = f"""
    SELECT product_id, name, price, category, in_stock, min(data_interval) OVER (PARTITION BY product_id) AS first_seen,
           data_interval AS last_seen, data_interval = (SELECT max(data_interval) FROM product_snapshots) AS is_listed
    FROM ({PRODUCT_STATES}) QUALIFY data_interval = max(data_interval) OVER (PARTITION BY product_id)"""

PRODUCT_VERSIONS = f"""
    SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY min(step)))::INTEGER AS version_no,
           name, price, category, in_stock, min(data_interval) AS valid_from,
           arg_max_null(next_interval, step) AS valid_to
    FROM (
        SELECT *,
               step - row_number() OVER (PARTITION BY product_id, name, price, category, in_stock ORDER BY step) AS run
        FROM ({PRODUCT_STATES}) JOIN ({_CALENDAR}) USING (data_interval)
    ) GROUP BY product_id, name, price, category, in_stock, run"""

PRODUCT_CHANGES = f"""
    WITH later AS ({PRODUCT_STATES}),
    earlier AS (
        SELECT later.* REPLACE (next_interval AS data_interval)
        FROM later JOIN ({_CALENDAR}) USING (data_interval) WHERE next_interval IS NOT NULL
    )
    SELECT data_interval, product_id,
           CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete' ELSE 'update' END
               AS change_kind,
           [c FOR c IN [
               CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
               CASE WHEN o.in_stock IS DISTINCT FROM n.in_stock THEN 'in_stock' END,
               CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
               CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END
           ] IF c IS NOT NULL AND o.product_id = n.product_id] AS changed_columns,
           o.price AS old_price, n.price AS new_price
    FROM earlier AS o FULL JOIN later AS n USING (data_interval, product_id)
    WHERE change_kind <> 'update' OR len(changed_columns) > 0"""

CURRENT_REVIEWS = f"""
    SELECT * FROM (
        SELECT review_id, product_id, user_id, TRY_CAST(rating AS INTEGER) AS rating, {try_parse_timestamp()} AS reviewed_at,
               data_interval
        FROM product_reviews
        WHERE review_id <> '' AND trim(rating, ' ') IN ('1', '2', '3', '4', '5') AND reviewed_at IS NOT NULL
    ) QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY reviewed_at DESC, data_interval DESC, rating DESC, product_id DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1"""

REVIEWS_WITH_CATALOG = f"""
    SELECT review_id, r.product_id, "timestamp", s.data_interval AS snapshot_date, price, category
    FROM (SELECT *, ({try_parse_timestamp()})::DATE AS day FROM product_reviews) AS r
    ASOF LEFT JOIN ({PRODUCT_STATES}) AS s ON s.product_id = r.product_id AND r.day >= s.data_interval"""

ORDER_LINES = f"""
    WITH kept AS (
        FROM (SELECT DISTINCT * FROM purchase_orders WHERE order_id IS NOT NULL)
        QUALIFY data_interval = max(data_interval) OVER (PARTITION BY order_id)
    ), numbered AS (
        SELECT *, unnest(CASE WHEN len(order_lines) > 0 THEN generate_series(1, len(order_lines)) ELSE [NULL] END) AS n
        FROM kept
    )
    SELECT order_id, user_id, {to_utc("ordered_at")} AS ordered_at, n::INTEGER AS line_no,
           order_lines[n].product_id AS product_id, order_lines[n].quantity AS quantity,
           order_lines[n].unit_price AS unit_price,
           (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS line_amount
    FROM numbered"""
