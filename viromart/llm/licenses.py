"""Detect license notices using only built-in DataFrame functions.

Each paragraph's word n-grams are joined to the classifier's vocabulary, and the matching weights
give the probability of each license family and of ``unknown``. A prediction is confirmed if the
paragraph also contains most of one of that family's templates. Only the model is broadcast, and the
shuffle carries matched feature indices rather than text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from viromart.llm.license_model import MAX_NGRAM, UNKNOWN, WORD_SEPARATOR, LicenseModel

# Matches a blank line or a line break after a sentence. Other breaks are treated as line wrapping.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


def classify_license_paragraphs(
    documents: DataFrame, model: LicenseModel, min_containment: float = 0.6
) -> DataFrame:
    """Return one row per paragraph whose predicted class is a license family.

    The columns are ``doc_id``, ``paragraph`` (zero-based index), ``family``, ``probability``,
    ``containment`` (the largest fraction of any of the family's templates found in the paragraph)
    and ``confirmed`` (whether containment is at least ``min_containment``). Null texts produce no
    rows, and duplicate input rows are deduplicated.
    """
    spark = documents.sparkSession
    weights = _nested_literal(model.weights.round(4).tolist(), "array<array<double>>")
    logits = aggregate(
        sort_array("features"),
        _nested_literal(model.intercepts.tolist(), "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )
    scored_df = _extract_paragraph_features(documents, model).withColumn(
        "logits", logits
    )
    softmax_denominator = aggregate(
        "logits", lit(0.0), lambda acc, z: acc + exp(z - col("highest"))
    )
    predictions_df = scored_df.withColumn("highest", array_max("logits")).select(
        "doc_id",
        "paragraph",
        "features",
        (array_position("logits", col("highest")) - 1).alias("class"),
        (1 / softmax_denominator).alias("probability"),
    )
    family_rows = [
        {"class": model.classes.index(family), "family": family, "templates": templates}
        for family, templates in model.templates.items()
    ]
    families_df = _broadcast_model_table(
        spark, family_rows, "class long, family string, templates array<array<int>>"
    )
    containment = array_max(
        transform("templates", lambda t: size(array_intersect(t, "features")) / size(t))
    )
    return (
        predictions_df.join(families_df, "class")
        .select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            containment.alias("containment"),
        )
        .withColumn("confirmed", col("containment") >= min_containment)
    )


def scan_licenses(
    documents: DataFrame, model: LicenseModel, min_containment: float = 0.6
) -> DataFrame:
    """Return one row per ``doc_id`` with a sorted array of its confirmed ``licenses``.

    ``license`` and ``probability`` come from the most probable confirmed match, and default to
    ``unknown`` and null. ``unconfirmed`` counts paragraphs that have a predicted family but match no
    template, and so should be reviewed. Rows with the same id, including null, form one document.
    """
    predictions_df = classify_license_paragraphs(documents, model, min_containment)
    combined_df = predictions_df.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    best_match = F.max(when(col("confirmed"), struct("probability", "family")))
    return combined_df.groupBy("doc_id").agg(
        coalesce(best_match["family"], lit(UNKNOWN)).alias("license"),
        best_match["probability"].alias("probability"),
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "licenses"
        ),
        count_if(~col("confirmed")).alias("unconfirmed"),
    )


def _extract_paragraph_features(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's distinct ``features``, omitting those with none as ``unknown``."""
    spark = documents.sparkSession
    vocabulary_rows = [
        {"ngram": ngram, "feature": index}
        for index, ngram in enumerate(model.vocabulary)
    ]
    vocabulary_df = _broadcast_model_table(
        spark, vocabulary_rows, "ngram string, feature int"
    )
    prefix_rows = [
        {"word": word}
        for word in sorted({ngram.split()[0] for ngram in model.vocabulary})
    ]

    key_cols = ["doc_id", "version", "paragraph"]
    paragraphs_df = documents.select(
        "doc_id", xxhash64("text").alias("version"), "text"
    ).select(
        "doc_id",
        "version",
        posexplode(split("text", PARAGRAPH_BREAK_PATTERN)).alias(
            "paragraph", "content"
        ),
    )
    words_df = paragraphs_df.select(
        *key_cols, split(lower("content"), WORD_SEPARATOR).alias("words")
    )
    # Most words do not start a vocabulary n-gram, so filter them out before building n-grams.
    candidates_df = words_df.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).join(
        _broadcast_model_table(spark, prefix_rows, "word string"), "word", "left_semi"
    )
    ngram_cols = [col("word")]
    for offset in range(1, MAX_NGRAM):
        ngram_cols.append(
            concat(ngram_cols[-1], lit(" "), get("words", col("place") + offset))
        )
    ngrams_df = candidates_df.select(
        *key_cols, explode(array(*ngram_cols)).alias("ngram")
    )
    matched_df = ngrams_df.join(vocabulary_df, "ngram")
    return matched_df.groupBy(*key_cols).agg(collect_set("feature").alias("features"))


def _nested_literal(value: list, sql_type: str) -> Column:
    """Build a nested literal from one JSON string, which is parsed once during query optimization."""
    return from_json(lit(json.dumps(value)), sql_type)


def _broadcast_model_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    rows_literal = _nested_literal(rows, f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(rows_literal)))
