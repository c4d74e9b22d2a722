"""Case/control classification of samples based on their detected vOTUs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    log,
    log1p,
    pmod,
    struct,
    when,
    zeroifnull,
)

from viromart.functions.abundance import is_case, is_control
from viromart.functions.distributions import logistic
from viromart.plans.star import detections
from viromart.schema import CASE, CONTROL
from viromart.session import materialize
from viromart.sources.warehouse import open_warehouse

# Prior probability that a vOTU differs between the cohorts, and the prior variance of its log odds
# ratio if it does.
PRIOR_RELEVANCE = 0.02
PRIOR_EFFECT_VARIANCE = 1.0


def cohort_classifier(spark: SparkSession, location: str, folds: int = 5) -> DataFrame:
    """Return an out-of-fold prediction per sample, assigning folds by sample id modulo ``folds``.

    The model is naive Bayes on presence/absence, with each vOTU weighted by its posterior
    probability of relevance in the training samples. It is stored as a table of counts, so all
    folds train in one aggregation and the number of vOTUs is not limited by single-node memory.
    """
    warehouse = open_warehouse(spark, location)
    samples = warehouse.samples.withColumn(
        "fold", pmod("sample_id", lit(folds)).cast("int")
    )
    detected = detections(warehouse).join(samples, "sample_id")

    # Both broadcast tables are small: one row per fold.
    fold_counts = _training_counts(samples, [], folds)
    training_sizes = broadcast(fold_counts.toDF("fold", "all_cases", "all_controls"))
    carrier_counts = _training_counts(detected, ["votu_id"], folds)
    model = materialize(
        _weighted_log_likelihood_ratios(carrier_counts.join(training_sizes, "fold"))
    )
    baselines = broadcast(
        model.groupBy("fold").agg(F.sum("if_absent").alias("all_absent"))
    )

    presence_scores = (
        detected.join(model, ["votu_id", "fold"])
        .groupBy("sample_id")
        .agg(F.sum(col("if_present") - col("if_absent")).alias("found"))
    )
    prior_log_odds = log((col("all_cases") + 1) / (col("all_controls") + 1))
    probability = logistic(
        prior_log_odds + zeroifnull("all_absent") + zeroifnull("found")
    )
    predicted = when(col("probability_nd") >= 0.5, CASE).otherwise(CONTROL)
    return (
        samples.join(presence_scores, "sample_id", "left")
        .join(training_sizes, "fold")
        .join(baselines, "fold", "left")
        .select(
            "sample_name", "fold", "cohort_type", probability.alias("probability_nd")
        )
        .withColumn("predicted_cohort", predicted)
    )


def _training_counts(df: DataFrame, group_cols: list[str], folds: int) -> DataFrame:
    """Count ``cases`` and ``controls`` per group and ``fold``, excluding that fold's own rows."""

    def count_excluding_fold(fold: int) -> Column:
        is_training = col("fold") != fold
        return struct(
            lit(fold).alias("fold"),
            count_if(is_training & is_case()).alias("cases"),
            count_if(is_training & is_control()).alias("controls"),
        )

    counts = df.groupBy(*group_cols).agg(
        array(*map(count_excluding_fold, range(folds))).alias("folds")
    )
    return counts.select(*group_cols, inline("folds"))


def _weighted_log_likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Compute each vOTU's presence and absence log-likelihood ratios, weighted by relevance."""
    cases = col("cases")
    controls = col("controls")
    all_cases = col("all_cases")
    all_controls = col("all_controls")
    pooled_rate = (cases + controls + 0.5) / (all_cases + all_controls + 1)
    # Shrink both rates toward the pooled rate with a pseudocount of about one carrier.
    prior_weight = 1 / (pooled_rate * (1 - pooled_rate))
    case_rate = (cases + prior_weight * pooled_rate) / (all_cases + prior_weight)
    control_rate = (controls + prior_weight * pooled_rate) / (
        all_controls + prior_weight
    )

    # Wakefield's approximate Bayes factor, from the score and information of the log odds ratio.
    case_fraction = all_cases / (all_cases + all_controls)
    score = cases - (cases + controls) * case_fraction
    variance_ratio = (
        1 + PRIOR_EFFECT_VARIANCE * all_controls * case_fraction / prior_weight
    )
    log_bayes_factor = (
        PRIOR_EFFECT_VARIANCE * score * score / variance_ratio - log(variance_ratio)
    ) / 2
    relevance = logistic(
        log_bayes_factor + math.log(PRIOR_RELEVANCE / (1 - PRIOR_RELEVANCE))
    )
    return counts.where(cases + controls > 0).select(
        "votu_id",
        "fold",
        (relevance * log(case_rate / control_rate)).alias("if_present"),
        (relevance * (log1p(-case_rate) - log1p(-control_rate))).alias("if_absent"),
    )
