"""DuckDB SQL fragments shared by the expected-result queries."""

VISIBLE_FILE_FILTER = "NOT regexp_matches(object_key, '(^|/)[_.]|/$')"
FILE_EXTENSION = "lower(string_split(object_key, '.')[-1])"
SUPPORTED_FORMATS_SQL = "('json', 'csv', 'parquet')"
EVENT_COLUMNS = 'user_id, action, "timestamp", session_id, device'

# Deduplicate to one row per product and snapshot.
PRODUCT_STATES = """
    SELECT * FROM product_snapshots WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, data_interval
        ORDER BY price DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST, in_stock DESC NULLS LAST
    ) = 1"""


def to_utc(timestamp_expr: str) -> str:
    return f"timezone('UTC', {timestamp_expr})"


def try_parse_timestamp(expr: str = '"timestamp"') -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    is_valid = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT{time_pattern}{offset_pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN {to_utc(f'TRY_CAST({expr} AS TIMESTAMPTZ)')} END"


def try_parse_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def dataset_files(table: str, area: str = "landing") -> str:
    return f"""
        SELECT * EXCLUDE (path), path[2] AS data_interval, path[3] AS table_name, len(path) = 4 AS in_batch
        FROM (SELECT *, string_split(object_key, '/') AS path FROM {table})
        WHERE path[1] = '{area}' AND len(path) >= 4 AND {VISIBLE_FILE_FILTER}"""


def batch_lines(condition: str, area: str = "landing") -> str:
    """Build a query for the non-blank lines of the archived batch files that match ``condition``."""
    return rf"""
        SELECT * FROM (
            SELECT object_key, modified_at, data_interval, table_name,
                   unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
            FROM (
                SELECT *, string_split_regex(body, '\r?\n') AS parts
                FROM ({dataset_files("landing_files", area)}) WHERE in_batch AND {condition}
            )
        ) WHERE trim(line, ' ') <> ''"""


def json_records(condition: str, area: str = "landing") -> str:
    """Build a query that parses each line into ``record``, or into ``_corrupt_record`` if it is not a JSON object."""
    return f"""
        SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS record,
               CASE WHEN record IS NULL THEN line END AS _corrupt_record
        FROM ({batch_lines(condition, area)})"""


def text_fields(*names: str) -> str:
    return ", ".join(f"record ->> '{name}' AS \"{name}\"" for name in names)


def json_number(expr: str, sql_type: str = "DOUBLE") -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({expr} AS {sql_type}) END"


def json_string(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def json_boolean(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'BOOLEAN' THEN CAST({expr} AS BOOLEAN) END"


def json_columns(condition: str) -> str:
    """Build a query for the inferred type, presence count and null count of each field in each JSON batch."""
    return f"""
        SELECT data_interval, table_name, field.key AS column_name,
               CASE WHEN bool_and(field.type = 'NULL') THEN 'string'
                    WHEN bool_and(field.type IN ('NULL', 'BOOLEAN')) THEN 'boolean'
                    WHEN bool_and(field.type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'bigint'
                    WHEN bool_and(field.type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                    WHEN bool_and(field.type IN ('NULL', 'OBJECT')) THEN 'struct'
                    WHEN bool_and(field.type IN ('NULL', 'ARRAY')) THEN 'array'
                    ELSE 'string' END AS data_type,
               count(*) AS present_count, count(*) FILTER (field.type = 'NULL') AS null_count
        FROM ({json_records(condition)}), json_each(coalesce(record, json_object('_corrupt_record', line))) AS field
        GROUP BY ALL"""


def csv_fields(line_expr: str) -> str:
    """Build an expression that splits a CSV record into a list of values, with empty values as null."""
    return f"""[
        nullif(CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"?|[^,]*)', 1)]"""


def csv_records(condition: str, area: str = "landing") -> str:
    """Build a query for single-line CSV records with their parsed ``fields`` and their file's ``header``."""
    return f"""
        SELECT *, first(fields) OVER in_file AS header
        FROM (SELECT *, {csv_fields("line")} AS fields FROM ({batch_lines(condition, area)}))
        WINDOW in_file AS (PARTITION BY object_key ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1"""


def csv_values(*names: str, header: str = "header") -> str:
    return ", ".join(
        f"fields[list_position({header}, '{name}')] AS \"{name}\"" for name in names
    )


def csv_cells(condition: str) -> str:
    return f"""
        SELECT data_interval, table_name, unnest(header) AS column_name, unnest(fields[:len(header)]) AS value
        FROM ({csv_records(condition)})"""


def _landed_batches(condition: str, source_format: str) -> str:
    """Build a query for each folder's format, schema (``landed``) and ``records`` count, from the matching files."""
    return f"""
        WITH folders AS (
            SELECT data_interval, table_name, {source_format} AS source_format
            FROM ({dataset_files("landing_files")}) WHERE {condition} GROUP BY ALL
        ), landed_columns AS (
            SELECT data_interval, table_name, source_format,
                   list({{name: column_name, type: data_type, added_in: data_interval}}) AS landed
            FROM (
                SELECT data_interval, table_name, 'json' AS source_format, column_name, data_type
                FROM ({json_columns(condition)})
                UNION
                SELECT data_interval, table_name, 'csv', column_name, 'string' FROM ({csv_cells(condition)})
            ) WHERE column_name <> 'ingested_date' GROUP BY ALL
        ), sizes AS (
            SELECT data_interval, table_name, 'json' AS source_format, count(*) AS records
            FROM ({batch_lines(condition)}) GROUP BY ALL
            UNION ALL
            SELECT data_interval, table_name, 'csv', count(*) FROM ({csv_records(condition)}) GROUP BY ALL
        )
        FROM (SELECT DISTINCT * FROM folders)
        LEFT JOIN landed_columns USING (data_interval, table_name, source_format)
        LEFT JOIN sizes USING (data_interval, table_name, source_format)"""


def loads(
    *pass_filters: str,
    source_format: str = f"arg_min({FILE_EXTENSION}, object_key)",
    order: str = "data_interval",
) -> str:
    """Build a query that simulates loading the batches in ``order``.

    It returns each batch's ``outcome`` and ``stored_rows``, and the table's ``columns`` after the load. Each filter
    selects the files for one pass over the landing tree; the passes are numbered in ``pass_no``.
    """
    batches_sql = " UNION ALL ".join(
        f"SELECT *, {pass_no} AS pass_no FROM ({_landed_batches(condition, source_format)})"
        for pass_no, condition in enumerate(pass_filters, 1)
    )
    return f"""
        WITH RECURSIVE batches AS MATERIALIZED (
            SELECT * REPLACE (
                       coalesce(landed, [{{name: '_corrupt_record', type: 'string', added_in: data_interval}}])
                           AS landed
                   ),
                   row_number() OVER (PARTITION BY table_name ORDER BY pass_no, {order}) AS step
            FROM ({batches_sql})
        ), states AS (
            SELECT DISTINCT table_name, 0::BIGINT AS step, NULL::VARCHAR AS outcome,
                   []::STRUCT(name VARCHAR, type VARCHAR, added_in VARCHAR)[] AS known
            FROM batches
            UNION ALL
            SELECT table_name, step, verdict,
                   CASE WHEN verdict IN ('created', 'overwritten')
                        THEN known || [n FOR n IN landed IF n.name NOT IN [k.name FOR k IN known]] ELSE known END
            FROM (
                SELECT b.table_name, b.step, s.known, b.landed, CASE
                    WHEN b.source_format NOT IN {SUPPORTED_FORMATS_SQL} THEN 'unsupported_format'
                    WHEN b.source_format = 'parquet' THEN 'unreadable'
                    WHEN b.records IS NULL THEN 'skipped'
                    WHEN list_unique([c.name FOR c IN s.known || b.landed])
                         > list_unique([lower(c.name) FOR c IN s.known || b.landed]) THEN 'name_clash'
                    WHEN len(flatten([[
                        1 FOR n IN b.landed IF n.name = k.name AND n.type <> k.type
                        AND NOT (n.type IN ('bigint', 'double') AND k.type IN ('bigint', 'double', 'string'))
                        AND NOT (n.type = 'boolean' AND k.type = 'string')
                    ] FOR k IN s.known])) > 0 THEN 'type_clash'
                    WHEN len(s.known) = 0 THEN 'created'
                    ELSE 'overwritten' END AS verdict
                FROM states AS s JOIN batches AS b ON b.table_name = s.table_name AND b.step = s.step + 1
            )
        )
        SELECT pass_no, step, data_interval, table_name, source_format, outcome, known AS "columns",
               CASE WHEN outcome IN ('created', 'overwritten') THEN records ELSE 0 END AS stored_rows
        FROM states JOIN batches USING (table_name, step)"""
