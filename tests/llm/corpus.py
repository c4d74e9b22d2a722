"""Helpers for building small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ing".split(),
    "bb": "sch ung ein ich tz pf keit ä ü ach".split(),
    "cc": "eau oi é è ment eux que ç ier elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "123 456 !!!",
    "x",
    "  two  spaces  around  ",
    "tab\tand\nline \n break no break",
    "ΟΔΟΣ İstanbul STRAßE é ́ 日本語 🙂🙂 \x00 ﻿",
    "it's <s> </s> <unk> <|endoftext|> a<|startoftext|>b",
    "mark▁ ▁ ▁▁x ▁ ā b",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ahead content copy digest encoded first grade group host id ids key label main origin page "
    "place position prediction rank row row_key score shard size sketch tile vector version words"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
)


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language)).capitalize() + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples and add the conflicting columns.

    Omitted trailing fields are null.
    """
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    schema = pa.schema(
        dict(vec_id=pa.int64(), embedding=pa.list_(pa.type_for_alias(element_type)))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
