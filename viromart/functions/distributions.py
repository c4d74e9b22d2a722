"""Tail probabilities that remain numerically accurate at extreme values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, java_method, lit, pandas_udf, when


def two_sided_normal_tail(z_score: Column) -> Column:
    """Compute P(|Z| >= |z|) with Spark's bundled Commons Math, as Spark SQL has no ``erfc``."""
    p_value = java_method(
        lit("org.apache.commons.math3.special.Erf"),
        lit("erfc"),
        F.abs(z_score) / math.sqrt(2),
    )
    return when(z_score.isNotNull(), p_value.cast("double"))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def hypergeometric_tail(
    hits: Column, draws: Column, population_successes: int, population_size: int
) -> Column:
    """Compute the probability of at least ``hits`` successes in ``draws`` without replacement."""

    @pandas_udf("double")
    def tail(hit_counts: pd.Series, draw_counts: pd.Series) -> pd.Series:
        pairs = zip(hit_counts.tolist(), draw_counts.tolist())
        return pd.Series(
            [
                _hypergeometric_upper_tail(*pair, population_successes, population_size)
                for pair in pairs
            ],
            dtype=float,
        )

    return tail(hits, draws)


def _hypergeometric_upper_tail(
    hits: int, draws: int, population_successes: int, population_size: int
) -> float:
    """Sum the upper tail of the PMF, computed from the ratios of consecutive terms.

    Using factorials would cause catastrophic cancellation for large populations. By Hoeffding's
    bound, terms more than ``half_width`` from the mean underflow a double, so they are skipped.
    """
    mean = draws * population_successes // population_size
    half_width = 20 * math.isqrt(draws) + 40
    k_min = max(0, draws + population_successes - population_size, mean - half_width)
    k_max = min(draws, population_successes, mean + half_width)
    if hits <= k_min:
        return 1.0
    k = np.arange(k_min, k_max, dtype=float)
    log_ratios = np.log(
        (population_successes - k)
        * (draws - k)
        / ((k + 1) * (population_size - population_successes - draws + k + 1))
    )
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    mass = np.exp(log_mass - log_mass.max())
    return min(1.0, float(mass[hits - k_min :].sum() / mass.sum()))
