"""Column expressions for detection, coverage and case/control comparisons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from viromart.schema import CASE, CONTROL, FACTS

# Minimum fraction of a vOTU's genome that reads must cover for it to count as present in a sample.
MIN_COVERAGE = Decimal("0.75")

# Minimum fold change in abundance between the cohorts to count as enriched.
ENRICHMENT_FOLD = 2


def is_covered(min_coverage: Decimal | float = MIN_COVERAGE) -> Column:
    """Check the coverage threshold, using a decimal literal to allow Parquet predicate pushdown."""
    return col("covered_fraction") >= lit(Decimal(str(min_coverage)))


def is_detection(min_coverage: Decimal | float = MIN_COVERAGE) -> Column:
    """Check whether a fact row meets the coverage threshold and has a positive abundance."""
    return is_covered(min_coverage) & (col("rpkm") > 0)


def is_case() -> Column:
    return col("cohort_type") == CASE


def is_control() -> Column:
    return col("cohort_type") == CONTROL


def to_percent(fraction: Column | str) -> Column:
    """Convert a decimal fraction to a percentage, rounded half away from zero to one place."""
    fraction = col(fraction) if isinstance(fraction, str) else fraction
    return F.round(fraction * 100, 1).cast("decimal(7,1)")


def max_by_cohort(measure: str) -> list[Column]:
    """Return each cohort's maximum, or null, as ``<measure>_nd`` and ``<measure>_nt``."""
    return [
        F.max(when(is_case(), col(measure))).alias(f"{measure}_nd"),
        F.max(when(is_control(), col(measure))).alias(f"{measure}_nt"),
    ]


def rpkm_or_zero(column: str) -> Column:
    """Coalesce a null abundance (an absent cohort) to zero."""
    return coalesce(column, lit(0).cast(FACTS["rpkm"].type))


def enrichment_pattern(
    case_abundance: Column, control_abundance: Column, fold: float = ENRICHMENT_FOLD
) -> Column:
    """Classify the enrichment pattern of two cohort abundances, whose sum must be positive.

    Multiplying instead of dividing keeps the comparison exact. A negative abundance gives a
    negative ratio, which never counts as enriched.
    """
    factor = lit(Decimal(str(fold)))
    return (
        when(control_abundance == 0, "ND_exclusive")
        .when(case_abundance == 0, "NT_exclusive")
        .when(
            (control_abundance > 0) & (case_abundance >= factor * control_abundance),
            "ND_enriched",
        )
        .when(
            (case_abundance > 0) & (control_abundance >= factor * case_abundance),
            "NT_enriched",
        )
        .otherwise("Shared")
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
