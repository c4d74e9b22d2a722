"""Regression of overdispersed read counts on cohort, fitted for all vOTUs at once.

Counts are normalized by sequencing depth and modelled as negative binomial, with a separate
intercept for each study and platform stratum. Conditional on the stratum total, the intercept
cancels and the cases' share of the reads is beta-binomial:

    logit(expected share) = log(cases / controls) + log(fold change)
    variance of the share = p (1 - p) (1 + (reads - 1) rho) / reads
    rho                   = dispersion / (dispersion + samples)

The fit therefore needs only a few aggregates per vOTU and stratum, and zeros only have to be
counted. Dispersion is estimated by the method of moments, the fold change by solving the
quasi-likelihood score equation, and the p-value by the score test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    cosh,
    count,
    greatest,
    lit,
    log,
    log2,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viromart.functions.abundance import is_case
from viromart.functions.distributions import logistic, two_sided_normal_tail
from viromart.operators.false_discovery import with_q_values
from viromart.operators.joins import lookup, with_group_aggregates
from viromart.plans.star import filter_mixed_strata
from viromart.session import materialize
from viromart.sources.warehouse import Warehouse, open_warehouse

# Variance of a weak normal prior on the log fold change. It keeps the estimate finite for a
# vOTU that is present in only one cohort.
PRIOR_VARIANCE = 4.0

# Critical z-score for a two-sided p-value of 0.05.
_SIGNIFICANT_Z = 1.96

_EFFECT_TOLERANCE = 1e-6


def count_model_differential(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each vOTU's case/control log2 fold change, adjusted for study, platform and depth.

    ``strata`` and ``carriers`` count the strata and samples that support the estimate. Estimates
    are null for a vOTU with no reads in any stratum containing both cohorts. ``dispersion`` is null
    when its estimate is unbounded. A vOTU with too few carriers to ever reach significance gets no
    ``q_value``, so it does not add to the multiple testing burden (Tarone, 1990).
    """
    warehouse = open_warehouse(spark, location)
    fits = _fit_log_fold_change(
        _with_dispersion_weights(materialize(_aggregate_strata(warehouse)))
    )
    effect, null_effect = col("effect"), lit(0.0)
    precision = _fisher_information(effect) + 1 / PRIOR_VARIANCE
    z_score = _score(null_effect) / sqrt(_fisher_information(null_effect))
    expected = col("observed") - _score(null_effect)
    max_abs_score = greatest(expected, col("weight") - expected)
    test_results = fits.select(
        "votu_id",
        "strata",
        "carriers",
        "dispersion",
        (effect / math.log(2)).alias("log2_fold_change"),
        (1 / sqrt(precision) / math.log(2)).alias("standard_error"),
        two_sided_normal_tail(z_score).alias("p_value"),
        (
            max_abs_score >= _SIGNIFICANT_Z * sqrt(_fisher_information(null_effect))
        ).alias("is_testable"),
    )
    test_results = materialize(test_results)
    testable_votus = test_results.where("is_testable").select("votu_id", "p_value")
    return (
        warehouse.taxonomy.select("votu_id", "contig_id")
        .join(test_results.drop("is_testable"), "votu_id", "left")
        .join(
            with_q_values(testable_votus, "votu_id").drop("p_value"), "votu_id", "left"
        )
        .drop("votu_id")
        .fillna(0, ["strata", "carriers"])
    )


def _aggregate_strata(warehouse: Warehouse) -> DataFrame:
    """Compute the case share and concentration of depth-normalized reads per vOTU and stratum."""
    read_counts = warehouse.facts.where(col("raw_read_count") > 0)
    depths = read_counts.groupBy("sample_id").agg(
        F.sum("raw_read_count").alias("depth")
    )
    samples_with_depth = warehouse.samples.join(depths, "sample_id")
    samples = filter_mixed_strata(
        samples_with_depth, "study_accession", "sequencing_platform"
    )
    normalized = col("raw_read_count") / col("depth")
    return (
        lookup(read_counts, samples, "sample_id")
        .groupBy(
            "votu_id",
            "stratum",
            (col("stratum_cases") + col("stratum_controls")).alias("samples"),
            log(col("stratum_cases") / col("stratum_controls")).alias("offset"),
        )
        .agg(
            count("*").alias("carriers"),
            F.sum("raw_read_count").alias("reads"),
            (F.sum(when(is_case(), normalized).otherwise(0)) / F.sum(normalized)).alias(
                "case_share"
            ),
            (F.sum(normalized * normalized) / F.sum(normalized) ** 2).alias(
                "concentration"
            ),
        )
        .drop("stratum")
    )


def _with_dispersion_weights(stratum_stats: DataFrame) -> DataFrame:
    """Add each vOTU's ``dispersion`` and each stratum's effective read count as ``weight``."""
    samples, reads = col("samples"), col("reads")
    relative_variance = (samples * col("concentration") - 1) / (samples - 1)
    observed_rho = try_divide(reads * relative_variance - 1, reads - 1)
    # In expectation, samples * rho equals dispersion * (1 - rho) in every stratum.
    pooled_stats = with_group_aggregates(
        stratum_stats,
        ["votu_id"],
        greatest(F.sum(samples * observed_rho), lit(0.0)).alias("clumped"),
        greatest(F.round(F.sum(1 - observed_rho), 9), lit(0.0)).alias("even"),
    )
    numerator = col("clumped")
    denominator = col("even")
    rho = zeroifnull(try_divide(numerator, numerator + denominator * samples))
    return pooled_stats.withColumns(
        {
            "dispersion": try_divide(numerator, denominator),
            "weight": reads / (1 + (reads - 1) * rho),
        }
    )


def _fit_log_fold_change(weighted_strata: DataFrame) -> DataFrame:
    """Return one row per vOTU with its fitted log fold change as ``effect``.

    After weighting, strata differ only in their offset, so those with the same case/control ratio
    are pooled and the root search runs in a single expression. The score decreases with the effect
    and is bounded by the total weight, so bisection is guaranteed to converge to the root.
    """
    weight = col("weight")
    pooled_strata = weighted_strata.groupBy("votu_id", "dispersion", "offset").agg(
        count("*").alias("strata"),
        F.sum("carriers").alias("carriers"),
        F.sum(weight * col("case_share")).alias("observed"),
        F.sum(weight).alias("weight"),
    )
    votu_stats = pooled_strata.groupBy("votu_id", "dispersion").agg(
        *(
            F.sum(name).alias(name)
            for name in ("strata", "carriers", "observed", "weight")
        ),
        sort_array(collect_list(struct("offset", "weight"))).alias("pools"),
    )
    effect_bound = PRIOR_VARIANCE * weight

    def bisection_step(effect: Column, step: Column) -> Column:
        return effect + signum(
            _score(effect) - effect / PRIOR_VARIANCE
        ) * effect_bound / F.pow(2, step)

    steps = sequence(lit(1), ceil(log2(effect_bound / _EFFECT_TOLERANCE)))
    return votu_stats.withColumn("effect", aggregate(steps, lit(0.0), bisection_step))


def _score(effect: Column) -> Column:
    def subtract_expected(acc: Column, pool: Column) -> Column:
        return acc - pool["weight"] * logistic(effect + pool["offset"])

    return aggregate("pools", col("observed"), subtract_expected)


def _fisher_information(effect: Column) -> Column:
    def add_variance(acc: Column, pool: Column) -> Column:
        return acc + pool["weight"] / (2 + 2 * cosh(effect + pool["offset"]))

    return aggregate("pools", lit(0.0), add_variance)
