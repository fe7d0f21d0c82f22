"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.corpus import SCHEMAS
from quayside.session import create_report_df


def prose(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "the",
        "ou",
        "ré",
        "ing",
        "sch",
        "ón",
        "er",
        "Ti",
        "ble",
        "üm",
        "or",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "It's 12.50, isn't it?  They'll say.\n\nNext   line \n",
    "ÉCOLE école école ΟΔΟΣ İstanbul ẞ",
    "no break   thin space 　wide\x85next \x1c\x1f separators ́mark",
    "漢字かな 😀👩‍👩‍👧 \U0010ffff ﻿ nul\x00inside",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "same text again",
    "same text again",
    "a" * 20_000,
    "ha " * 5_000,
    prose(1, 30_000),
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a null ID, an all-null row, a duplicate row and a duplicate ID."""
    duplicate_row = (100, "a repeated row", None, None, None)
    extra_rows = [
        (None, "without an id", "en", "src0", 13),
        (None,) * 5,
        duplicate_row,
        duplicate_row,
        (100, prose(2), "fr", "src1", 0),
    ]
    return make_document_rows(EDGE_CASE_TEXTS) + extra_rows


def make_df(
    spark: SparkSession, rows: Iterable[tuple], table: str = "documents"
) -> DataFrame:
    return create_report_df(spark, rows, SCHEMAS[table]).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, make_document_rows(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting. Each value is its column name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*names, *(f"_{base_name}" for base_name in names), "odd.name")
        ),
    )


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def read_exported_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_export(output_dir: Path, **tables: list[tuple]) -> str:
    """Write a Parquet export with the given rows; omitted tables are written empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
