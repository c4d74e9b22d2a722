"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its result is written to Parquet and read back, so earlier stages are never recomputed, even
after an executor is lost. Every stage except the last returns complete rows with the input
schema, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viromart.llm.curriculum import apply_curriculum
from viromart.llm.frames import read_table
from viromart.llm.language import fit_language_model
from viromart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from viromart.llm.queries import (
    fit_quality_model_from_labels,
    build_training_pieces,
    build_training_plan,
)
from viromart.session import materialize_result, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that are more likely clean than junk or toxic. Null and blank texts are dropped."""
    model = fit_quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.predict("text")["selected"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text is close to a corpus language, regardless of their language label."""
    return docs.where(~fit_language_model(docs).predict("text")["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each group. Rows with a null ID are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times according to its source's weight, in curriculum order."""
    return apply_curriculum(docs, build_training_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces packed into full training sequences."""
    return build_training_pieces(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_clean),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces with their token IDs."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
