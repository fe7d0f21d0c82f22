"""Parse object keys of the form ``<area>/<interval>/<dataset>/<file>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_visible_key(key: Column) -> Column:
    """Return false for folder markers and for keys with a segment that starts with ``_`` or ``.``."""
    prefixed_key = F.concat(F.lit("/"), key)
    return ~(
        prefixed_key.contains("/_") | prefixed_key.contains("/.") | key.endswith("/")
    )


def get_key_segment(key: Column, position: int) -> Column:
    """Return the segment at a 1-based position, or the last if out of range. Much cheaper than splitting the key."""
    return F.substring_index(F.substring_index(key, "/", position), "/", -1)


def is_deeper_than(key: Column, depth: int) -> Column:
    return F.substring_index(key, "/", depth) != key


def get_key_extension(key: Column) -> Column:
    """Return the lowercased text after the key's last dot: csv for ``x.CSV``, gz for ``x.csv.gz``."""
    return F.lower(F.substring_index(key, ".", -1))


def input_file_key(num_segments: int = 4) -> Column:
    """Return the last ``num_segments`` segments of a row's source file path, URL-decoded. Requires a file scan."""
    path_suffix = F.substring_index(F.col("_metadata.file_path"), "/", -num_segments)
    return F.when(
        path_suffix.contains("%"),
        F.url_decode(F.replace(path_suffix, F.lit("+"), F.lit("%2B"))),
    ).otherwise(path_suffix)


def input_file_interval() -> Column:
    """Return the interval folder of a row's source file. Requires a scan of batch folders."""
    return get_key_segment(input_file_key(3), 1)
