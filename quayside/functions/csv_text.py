"""Split CSV text into records and fields, for files that may each have a different header.

Spark's CSV reader maps all files in a scan to one header by position. These expressions return the fields as an
array instead. The delimiter is a comma, the quote character is ``"`` (escaped by doubling), and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching in linear time and constant stack space, regardless of value length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A|\n)(?! *+(?:\r?\n|\z))({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def split_records(content: Column) -> Column:
    """Split a file into records, header first, skipping blank lines. An unclosed quote extends to the end of file."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Split a record into field values and strip their enclosing quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
