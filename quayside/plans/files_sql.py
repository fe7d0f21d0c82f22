"""DuckDB SQL queries for the expected output of the upload readers."""

from quayside.plans.shared_sql import (
    csv_fields,
    csv_records,
    csv_values,
    dataset_files,
    json_number,
    text_fields,
)

_UPLOADED_FILES = f"({dataset_files('landing_files', 'uploads')}) WHERE in_batch"

REVIEW_COMMENTS = rf"""
    WITH files AS (
        SELECT data_interval, [
            {csv_fields("rtrim(r, chr(13))")}
            FOR r IN regexp_extract_all(body, '(?:"[^"]*"?|[^"\n])+') IF trim(r, ' ' || chr(13)) <> ''
        ] AS records
        FROM {_UPLOADED_FILES} AND table_name = 'review_comments'
    )
    SELECT data_interval, {csv_values("review_id", "product_id", "remark", "helpful_votes")}
    FROM (SELECT data_interval, records[1] AS header, unnest(records[2:]) AS fields FROM files)"""

PRICE_LISTS = f"""
    SELECT object_key,
           {csv_values("product_id", "price", "currency", "note", header="[lower(trim(h, ' ')) FOR h IN header]")}
    FROM ({csv_records("table_name = 'price_lists'", "uploads")})"""

PRODUCT_SPECS = rf"""
    WITH documents AS (
        SELECT object_key, TRY_CAST(body AS JSON) AS document,
               CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]' ELSE [document] END AS elements
        FROM {_UPLOADED_FILES} AND table_name = 'product_specs' AND regexp_matches(body, '\S')
    ), records AS (
        SELECT object_key, unnest(CASE
            WHEN len([1 FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN elements ELSE [NULL] END
        ) AS record
        FROM documents
    )
    SELECT object_key, {text_fields("product_id", "name")}, {json_number("record -> 'price'")} AS price,
           {json_number("record -> '$.dimensions.width_cm'")} AS width_cm,
           {json_number("record -> '$.dimensions.height_cm'")} AS height_cm,
           CASE WHEN json_type(record -> 'tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
           record IS NULL AS is_corrupt
    FROM records"""
