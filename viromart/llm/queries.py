"""Run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    floor,
    get,
    transform,
    when,
)

from viromart.llm.curriculum import plan_curriculum
from viromart.llm.exact_search import exact_top_k
from viromart.llm.frames import read_table
from viromart.llm.graph_search import build_graph_index, search_graph_index
from viromart.llm.language import fit_language_model, identify_languages
from viromart.llm.license_model import standard_license_model
from viromart.llm.licenses import scan_licenses
from viromart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from viromart.llm.packing import pack_documents
from viromart.llm.quality import QualityModel, fit_quality_model, score_quality
from viromart.llm.site_templates import extract_main_text
from viromart.llm.token_counts import count_tokens
from viromart.llm.tokenizer import Tokenizer
from viromart.operators.ordering import add_global_row_number

TOXIC, JUNK, CLEAN = range(3)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as ``held_out``."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.where(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and P(clean), training without ``held_out`` rows."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_model_from_labels(documents, labels.where(~_is_held_out()))
    return score_quality(documents, model).withColumn("held_out", _is_held_out())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using an 80% Jaccard threshold on word bigrams."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence families whose notices appear in each document."""
    return scan_licenses(
        read_table(spark, folder, "documents"), standard_license_model()
    )


def quantized_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th vector, quantized in steps of 1/256."""
    quantized = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(256 * x)),
    )
    vectors = read_table(spark, folder, "embeddings").withColumn("embedding", quantized)
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return build_training_pieces(
        read_table(spark, folder, "documents"), tokenizers
    ).drop("ids")


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using a graph index."""
    vectors = read_table(spark, folder, "embeddings")
    return search_graph_index(
        build_graph_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    plan = build_training_plan(read_table(spark, folder, "documents"))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "row_key").drop("row_key")


def document_token_counts(
    spark: SparkSession,
    folder: str,
    cache: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    tokenizer = Tokenizer.from_file(COUNTING_TOKENIZER, tokenizers)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer, cache)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def fit_quality_model_from_labels(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Fit a model with grades toxic, junk and clean from the ``toxic`` and ``quality`` flags.

    Labels whose grade cannot be determined because of nulls are ignored.
    """
    is_non_toxic = col("toxic") == 0
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(is_non_toxic & (col("quality") == 0), JUNK)
        .when(is_non_toxic & (col("quality") == 1), CLEAN)
    )
    return fit_quality_model(
        documents, labels.select("doc_id", grade.alias("grade")), CLEAN + 1
    )


def build_training_plan(documents: DataFrame) -> DataFrame:
    """Plan a curriculum that assigns mean weights 1, 2, 3 round-robin to sources sorted by name.

    The mix becomes less uniform as training progresses: low-weight sources decrease from 1.5 to
    0.5 while high-weight sources increase from 2.5 to 3.5.
    """
    sources = documents.select("source").distinct()
    numbered = add_global_row_number(
        sources, [asc_nulls_last("source")], "place", start=0
    )
    mean_weight = col("place") % 3 + 1
    delta = (mean_weight - 2) / 2
    schedules = numbered.select(
        "source", array(mean_weight - delta, mean_weight + delta).alias("weights")
    )
    return plan_curriculum(documents, schedules, budget_share=1.0, max_epochs=3)


def build_training_pieces(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents for training, returning each piece's ``ids`` and their CRC32 checksum."""
    tokenizer = Tokenizer.from_file(PACKING_TOKENIZER, tokenizers)
    return pack_documents(
        documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
