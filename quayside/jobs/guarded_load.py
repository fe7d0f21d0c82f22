"""Loads with data quality checks: schema enforcement, quarantine, audit before publish, and redelivery diffs.

Each load handles any number of intervals in one job and overwrites only the intervals present in its input.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.errors import RowCountMismatchError
from quayside.functions.json_text import (
    variant_matches_type,
    is_non_null_variant,
    scalar,
)
from quayside.functions.names import column
from quayside.jobs.table_load import count_partition_rows
from quayside.operators.inference import CORRUPT_RECORD
from quayside.session import checkpoint, run_concurrently
from quayside.sources.records import json_records, split_text_lines
from quayside.tables import INGESTED_DATE, Content, Table

log = logging.getLogger(__name__)

# A target table and its column expressions, keyed by column name.
_Target = tuple[Table, Mapping[str, Column]]


@dataclass(frozen=True, order=True)
class AuditResult:
    """Row counts and pass/fail outcome of the audit for one ingestion date."""

    ingested_date: str
    row_count: int
    bad_rows: int
    published: bool


def load_with_declared_schema(
    table: Table, files: DataFrame, schema: StructType
) -> None:
    """Load JSON files with a fixed schema of scalar fields, without rejecting records or coercing values.

    A value with a mismatched type becomes null. Mismatched and undeclared fields are recorded by name in
    ``rescued_fields`` and by value in ``rescued_values``. Corrupt lines are kept in ``_corrupt_record``.
    """
    fields = F.col("fields")

    def needs_rescue(name: Column, value: Column) -> Column:
        matches_schema = F.coalesce(
            *(
                F.when(name == field.name, variant_matches_type(value, field.dataType))
                for field in schema
            ),
            F.lit(False),
        )
        return is_non_null_variant(value) & ~matches_schema

    rows = (
        json_records(files)
        .withColumn("rescued", F.map_filter(fields, needs_rescue))
        .select(
            *(
                scalar(fields[field.name], field.dataType).alias(field.name)
                for field in schema
            ),
            F.coalesce(F.sort_array(F.map_keys("rescued")), F.array()).alias(
                "rescued_fields"
            ),
            F.when(F.size("rescued") > 0, F.to_json("rescued")).alias("rescued_values"),
            fields.isNull().alias("is_corrupt"),
            F.when(fields.isNull(), F.col("line")).alias(CORRUPT_RECORD),
            F.col("data_interval").alias(INGESTED_DATE),
        )
    )
    table.overwrite_partitions(rows)


def load_with_quarantine(
    table: Table,
    quarantine_table: Table,
    files: DataFrame,
    fields: Sequence[str],
    rejection_reason: Column,
) -> dict[str, int]:
    """Load each JSON record into either ``table`` or ``quarantine_table``, and return the record count per interval.

    ``rejection_reason`` is an expression over the string-typed ``fields`` that is null for valid records.
    Nothing is published unless, for every interval, the two staged row counts add up to the source line count.
    """
    files = files.withColumnsRenamed(
        {"object_key": "source_key", "data_interval": INGESTED_DATE}
    )
    parsed_fields = F.col("fields")
    # The one-element inline evaluates each lookup once. Otherwise Spark repeats it per use in ``rejection_reason``.
    string_fields = F.inline(
        F.array(
            F.struct(
                *(parsed_fields[name].cast("string").alias(name) for name in fields)
            )
        )
    )
    records_df = (
        json_records(files)
        .select("*", string_fields)
        .withColumn(
            "reason",
            F.when(parsed_fields.isNull(), "corrupt").otherwise(rejection_reason),
        )
    )
    other_fields = F.to_json(
        F.map_filter(parsed_fields, lambda name, _: ~name.isin(*fields))
    )
    lineage_columns = {
        name: F.col(name) for name in ("source_key", "line_no", INGESTED_DATE)
    }
    valid_columns = (
        {name: column(name) for name in fields}
        | {"other_fields": other_fields}
        | lineage_columns
    )
    quarantine_columns = lineage_columns | {
        "raw_line": F.col("line"),
        "reason": F.col("reason"),
    }

    # Count source lines in a separate scan with no parsing, so a bug in the write path cannot also affect the check.
    (staged_valid, staged_quarantine), source_counts = run_concurrently(
        table.spark,
        lambda: _stage_split_tables(
            records_df,
            F.col("reason").isNull(),
            (table, valid_columns),
            (quarantine_table, quarantine_columns),
        ),
        lambda: dict(count_partition_rows(split_text_lines(files)).collect()),
    )
    staged_df = (
        table.read_staged(staged_valid)
        .select(INGESTED_DATE)
        .union(quarantine_table.read_staged(staged_quarantine).select(INGESTED_DATE))
    )
    staged_counts = dict(count_partition_rows(staged_df).collect())
    if staged_counts != source_counts:
        raise RowCountMismatchError(
            f"{table.name}: the records landed per interval are {source_counts}, but {staged_counts} were written"
        )

    quarantine_table.publish(staged_quarantine, clearing={INGESTED_DATE: source_counts})
    table.publish(staged_valid, clearing={INGESTED_DATE: source_counts})
    return source_counts


def audit_and_publish(
    table: Table,
    quarantine_table: Table,
    rows: DataFrame,
    is_valid: Column,
    *,
    max_bad_percent: float = 5,
) -> list[AuditResult]:
    """Publish each ``ingested_date`` of ``rows`` in full, or quarantine it if bad rows exceed ``max_bad_percent``.

    A row is bad if ``is_valid`` is false or null. A failed audit leaves the published partition unchanged.
    """
    counts = (
        rows.groupBy(INGESTED_DATE)
        .agg(F.count("*"), F.count("*") - F.count_if(is_valid))
        .collect()
    )
    audits = sorted(
        AuditResult(
            day, row_count, bad_count, bad_count * 100 <= row_count * max_bad_percent
        )
        for day, row_count, bad_count in counts
    )
    for audit in audits:
        if not audit.published:
            log.warning(
                "%s: withholding %s, which has %d bad rows",
                table.name,
                audit.ingested_date,
                audit.bad_rows,
            )

    passed_dates = [audit.ingested_date for audit in audits if audit.published]
    passed_audit = F.col(INGESTED_DATE).isin(passed_dates)
    run_concurrently(
        table.spark,
        lambda: table.overwrite_partitions(rows.filter(passed_audit)),
        lambda: quarantine_table.publish(
            quarantine_table.stage(rows.filter(~passed_audit)),
            clearing={INGESTED_DATE: passed_dates},
        ),
    )
    return audits


def diff_redelivery(
    stored_df: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that loading these JSON files would add or remove, with their stored and landed counts.

    Rows are compared on the scalar ``columns``. Only intervals with at least one parseable record are compared.
    """

    def extract_field(name: str) -> Column:
        value = F.col("fields")[name]
        data_type = stored_df.schema[name].dataType
        return (
            value.cast("string")
            if data_type == StringType()
            else scalar(value, data_type)
        ).alias(name)

    landed_df = checkpoint(
        json_records(files)
        .filter(F.col("fields").isNotNull())
        .select(
            F.col("data_interval").alias(INGESTED_DATE),
            *map(extract_field, columns),
            F.lit(True).alias("landed"),
        )
    )
    replaced_df = stored_df.join(
        landed_df.select(INGESTED_DATE).distinct(), INGESTED_DATE, "left_semi"
    )
    return (
        replaced_df.select(INGESTED_DATE, *columns, F.lit(False).alias("landed"))
        .union(landed_df)
        .groupBy(INGESTED_DATE, *columns)
        .agg(
            F.count_if(~F.col("landed")).alias("stored_count"),
            F.count_if("landed").alias("landed_count"),
        )
        .filter(F.col("stored_count") != F.col("landed_count"))
    )


def _stage_split_tables(
    rows: DataFrame, route_to_first: Column, first: _Target, second: _Target
) -> list[Content]:
    """Stage each row for one of two raw tables in a single write. The other table's columns are null in the files."""
    table = first[0]
    column_exprs = {"_side": F.when(route_to_first, 0).otherwise(1)}
    for name in {**first[1], **second[1]}:
        column_exprs[name] = F.when(route_to_first, first[1].get(name)).otherwise(
            second[1].get(name)
        )
    combined_df = rows.select([expr.alias(name) for name, expr in column_exprs.items()])
    staging_path = f"{table.new_folder('split')}/sides"
    combined_df.write.partitionBy("_side", INGESTED_DATE).parquet(
        staging_path, compression="snappy"
    )

    staged = []
    for side, (target, columns) in enumerate((first, second)):
        folder = target.new_folder()
        if table.files.exists(f"{staging_path}/_side={side}"):
            table.files.move(f"{staging_path}/_side={side}", folder)
        staged.append(
            target.content_of(folder, combined_df.select(*map(column, columns)).schema)
        )
    return staged
