"""Per-group column statistics for any table, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from quayside.functions.names import column


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact ``row_count``, ``null_count``, ``empty_count``, ``distinct_count`` and ``max_length`` per column.

    Values are counted first and the counts are then summed, so a hot value shuffles only one row per task.
    """
    fields = [field for field in df.schema if field.name != group_col]
    is_string = F.col("column_name").isin(
        [field.name for field in fields if field.dataType == StringType()]
    )
    value = F.col("value")
    value_count = F.col("count")
    return (
        unpivot_columns(
            df,
            [group_col],
            {field.name: _to_comparable_string(field) for field in fields},
        )
        .groupBy(group_col, "column_name", "value")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            sum_if(value.isNull(), value_count).alias("null_count"),
            sum_if(is_string & (value == ""), value_count).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
    )


def check_rules(
    df: DataFrame,
    group_col: str,
    rules: Mapping[str, Column],
    unique: tuple[str, str] | None = None,
) -> DataFrame:
    """Count ``checked_rows`` and ``failed_rows`` per ``rule_name`` and group. A false or null result is a failure.

    ``unique`` is an optional ``(rule name, column)`` pair that adds a uniqueness check on the column within each group.
    """
    counts = {"checked_rows": F.count("*")} | {
        name: F.count_if(condition) for name, condition in rules.items()
    }
    aggregates = [count.alias(name) for name, count in counts.items()]
    if unique:
        rule_name, key = unique
        is_unique = F.col(key).isNotNull() & (F.col("checked_rows") == 1)
        totals = [
            F.count_if(is_unique).alias(rule_name),
            *(F.sum(name).alias(name) for name in counts),
        ]
        pass_counts_df = (
            df.groupBy(group_col, key).agg(*aggregates).groupBy(group_col).agg(*totals)
        )
    else:
        pass_counts_df = df.groupBy(group_col).agg(*aggregates)
    return pass_counts_df.unpivot(
        [group_col, "checked_rows"], None, "rule_name", "passed_rows"
    ).select(
        "rule_name",
        group_col,
        "checked_rows",
        (F.col("checked_rows") - F.col("passed_rows")).alias("failed_rows"),
    )


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``values`` into ``column_name`` and ``value``, with one row per input row and entry."""
    return df.unpivot(
        list(id_cols),
        [value.alias(name) for name, value in values.items()],
        "column_name",
        "value",
    )


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))


def _to_comparable_string(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0. They are numerically equal but cast to different strings.
        value = value + 0.0
    return value.cast("string")
