"""String cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase a categorical value; null if the result is empty."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_category_or_unknown(text: Column | str) -> Column:
    """Apply :func:`normalize_category` and replace null with ``UNKNOWN``, for use as a report's grouping key."""
    return F.coalesce(normalize_category(text), F.lit(UNKNOWN))


def strip_bom(text: Column | str) -> Column:
    return F.ltrim(text, F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))
