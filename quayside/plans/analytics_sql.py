"""DuckDB reference queries for the tables and reports of the analytics layer."""

from quayside.plans.shared_sql import EVENT_COLUMNS, try_parse_timestamp

_EVENTS = f"""(
    SELECT user_id, nullif(lower(trim(action, ' ')), '') AS action, {try_parse_timestamp()} AS instant, session_id,
           nullif(lower(trim(device, ' ')), '') AS device
    FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM user_events) WHERE instant IS NOT NULL)"""

DAILY_ACTIVITY = f"""
    SELECT instant::DATE AS event_date, coalesce(action, 'unknown') AS action, coalesce(device, 'unknown') AS device,
           count(*) AS event_count, count(DISTINCT user_id) AS user_count
    FROM {_EVENTS} GROUP BY ALL"""

SESSION_SUMMARY = f"""
    SELECT session_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS event_count,
           count(*) FILTER (action = 'purchase') AS purchase_count, count(DISTINCT user_id) AS user_count,
           first(device ORDER BY instant, device) FILTER (device IS NOT NULL) AS first_device
    FROM {_EVENTS} WHERE session_id <> '' GROUP BY ALL"""

PURCHASE_FUNNEL = f"""
    WITH entered AS (
        SELECT *, min(instant) FILTER (action = 'view') OVER (PARTITION BY session_id) AS entry
        FROM {_EVENTS} WHERE session_id <> ''
    ), with_click AS (
        SELECT *, min(instant) FILTER (action = 'click' AND instant >= entry) OVER (PARTITION BY session_id) AS click
        FROM entered WHERE entry IS NOT NULL
    )
    SELECT entry::DATE AS entry_date, count(DISTINCT session_id) AS viewed,
           count(DISTINCT session_id) FILTER (click IS NOT NULL) AS clicked,
           count(DISTINCT session_id) FILTER (action = 'purchase' AND instant >= click) AS purchased,
           purchased / viewed AS conversion
    FROM with_click GROUP BY entry_date"""

RETENTION = f"""
    WITH active AS (SELECT DISTINCT user_id, instant::DATE AS day FROM {_EVENTS} WHERE user_id IS NOT NULL),
    cohorts AS (
        SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_users
        FROM active GROUP BY user_id
    )
    SELECT cohort_date, (day - cohort_date)::INTEGER AS days_since, count(*) AS active_users, cohort_users,
           count(*) / cohort_users AS retention
    FROM active JOIN cohorts USING (user_id) GROUP BY cohort_date, days_since, cohort_users"""

PRODUCT_RATINGS = f"""
    WITH counted AS (
        SELECT product_id, TRY_CAST(rating AS INTEGER) AS stars, {try_parse_timestamp()} AS instant FROM product_reviews
        WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND instant IS NOT NULL
          AND trim(rating, ' ') IN ('1', '2', '3', '4', '5')
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY instant DESC, data_interval DESC, stars DESC, product_id DESC
        ) = 1
    ), labels AS (
        SELECT product_id, last(word ORDER BY data_interval, word) AS word
        FROM (SELECT *, lower(trim(category, ' ')) AS word FROM product_snapshots) WHERE word <> '' GROUP BY ALL
    )
    SELECT *, (rank() OVER (PARTITION BY category ORDER BY mean_rating DESC, review_count DESC))::INTEGER
        AS category_rank
    FROM (
        SELECT product_id, coalesce(word, 'unknown') AS category, count(*) AS review_count,
               sum(stars)::DOUBLE / count(*) AS mean_rating
        FROM counted LEFT JOIN labels USING (product_id) GROUP BY ALL
    )"""

USER_GROUPS = """
    WITH RECURSIVE visits AS (
        SELECT DISTINCT session_id, user_id FROM user_events WHERE session_id <> '' AND user_id IS NOT NULL
    ), links AS MATERIALIZED (
        SELECT DISTINCT a.user_id, b.user_id AS other
        FROM visits AS a JOIN visits AS b ON a.session_id = b.session_id AND a.user_id <> b.user_id
    ), reached AS (
        SELECT user_id AS origin, user_id FROM user_events
        WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM links WHERE other < user_id)
        UNION
        SELECT origin, other FROM reached JOIN links USING (user_id) WHERE other > origin
    )
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id"""
