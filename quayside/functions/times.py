"""Strict date and timestamp parsing and UTC truncation, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date; null for anything else, including invalid dates such as February 30."""
    return F.when(
        is_full_match(text, _DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss timestamp with ``Z`` or a UTC offset; null for anything else.

    Spark's cast validates the digits and the calendar date, but also accepts short fields, signs and padding. Any of
    those would shift one of the four characters checked here, and checking them costs half as much as a full regex.
    The offset is applied arithmetically because a cast would look up a time zone for every row.
    """

    def substr(position: int, length: int = 1) -> Column:
        return F.substring(text, position, length)

    has_valid_format = (
        (substr(5) == "-")
        & (substr(11) == "T")
        & (substr(17) == ":")
        & substr(19).between("0", "9")
        & (substr(1, 4) != "0000")
    )
    local_seconds = (
        substr(1, 19).try_cast("timestamp_ntz")
        - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("long")
    zone = F.substr(text, F.lit(20))
    parsed_offset = F.when(substr(20) == "+", 60).otherwise(-60) * (
        substr(21, 2).try_cast("int") * 60 + substr(24, 2).try_cast("int")
    )
    offset_seconds = F.when(zone.isin("+00:00", "Z"), 0).when(
        is_full_match(zone, _UTC_OFFSET_PATTERN), parsed_offset
    )
    return F.when(has_valid_format, F.timestamp_seconds(local_seconds - offset_seconds))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def to_utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def with_parsed_timestamp(
    df: DataFrame, output_col: str, input_col: str = "timestamp"
) -> DataFrame:
    """Parse ``input_col`` as a timestamp and add it as ``output_col``.

    The single-element explode is an optimiser barrier. Without it, Spark inlines the parser into every later filter.
    """
    return df.withColumn(output_col, F.explode(F.array(parse_iso_timestamp(input_col))))
