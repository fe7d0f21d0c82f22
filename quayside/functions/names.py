"""Quote, encode and deduplicate column names that come from source data and may contain any character."""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col(quoted(name))


def fingerprint(name: str) -> str:
    """Return a short hash that distinguishes names, including those that differ only in case."""
    return hashlib.sha256(name.encode()).hexdigest()[:8]


def encode_case_safe_name(name: str) -> str:
    """Encode ``name`` as a column name that is unique even when case is ignored. Plain lowercase names are unchanged."""
    is_case_safe = name and name == name.upper().lower() and original_name(name) == name
    return name if is_case_safe else f"{name}_{fingerprint(name)}"


def original_name(stored: str) -> str:
    """Decode a name produced by :func:`encode_case_safe_name`."""
    name, _, suffix = stored.rpartition("_")
    return name if suffix == fingerprint(name) else stored


def make_unique_name(base_name: str, existing_names: Collection[str]) -> str:
    """Return ``base_name``, with a numeric suffix if needed to avoid a collision in the case-insensitive catalog."""
    existing_lower = {name.lower() for name in existing_names}
    name, suffix = base_name, 1
    while name.lower() in existing_lower:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def deduplicate_field_names(data_type: DataType) -> DataType:
    """Recursively add numeric suffixes to struct fields whose names differ only in case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed_schema = StructType()
    for field in data_type:
        renamed_schema.add(
            make_unique_name(field.name, renamed_schema.names),
            deduplicate_field_names(field.dataType),
        )
    return renamed_schema
