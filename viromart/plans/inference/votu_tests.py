"""Per-vOTU statistical tests and effect sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from viromart.functions.abundance import is_case, is_control, safe_divide
from viromart.functions.distributions import two_sided_normal_tail
from viromart.operators.false_discovery import with_q_values
from viromart.operators.joins import lookup
from viromart.operators.ordering import sum_before, with_running
from viromart.plans.star import (
    cohort_abundances,
    cohort_sizes,
    detections,
    filter_mixed_strata,
    with_cohort,
    with_contig,
)
from viromart.sources.warehouse import open_warehouse

# Statistics and standard deviations below these thresholds are treated as floating-point error.
CHI_SQUARE_EPSILON = 1e-12
DEVIATION_EPSILON = 1e-9


def votu_rank_sum_test(
    spark: SparkSession, location: str, min_detections: int = 5
) -> DataFrame:
    """Run a Mann-Whitney U test on each vOTU's RPKM between cohorts, with FDR correction.

    Samples without a detection count as 0. The normal approximation includes a tie correction.
    """
    warehouse = open_warehouse(spark, location)
    total_cases, total_controls = (float(size) for size in cohort_sizes(warehouse))
    n = total_cases + total_controls
    n_pairs = total_cases * total_controls

    # Most vOTUs are too rare to test, so filter them out before sorting.
    detection_counts = detections(warehouse).groupBy("votu_id").count()
    testable_votus = detection_counts.where(col("count") >= min_detections).select(
        "votu_id"
    )
    value_counts = (
        with_cohort(
            lookup(detections(warehouse), testable_votus, "votu_id", "left_semi"),
            warehouse,
        )
        .groupBy("votu_id", "rpkm")
        .agg(
            count_if(is_case()).alias("cases"), count_if(is_control()).alias("controls")
        )
    )
    cases = col("cases")
    controls = col("controls")
    per_votu = (
        with_running(
            value_counts, ["votu_id"], ["rpkm"], lower_controls=sum_before("controls")
        )
        .groupBy("votu_id")
        .agg(
            F.sum(cases).alias("cases"),
            F.sum(controls).alias("controls"),
            F.sum(cases * (col("lower_controls") + controls / 2)).alias("wins"),
            F.sum(F.pow(cases + controls, 3)).alias("cubed_ties"),
        )
        .withColumn("detections", cases + controls)
        .where((col("detections") >= min_detections) & lit(n_pairs > 0))
    )

    n_zeros = n - col("detections")
    u_nd = col("wins") + (total_controls - controls) * (
        cases + (total_cases - cases) / 2
    )
    # Factor n^3 - n_zeros^3 to avoid catastrophic cancellation for rare vOTUs.
    tie_factor = col("detections") * (n * n + n * n_zeros + n_zeros * n_zeros) - col(
        "cubed_ties"
    )
    variance = tie_factor * n_pairs / (12 * max(n * (n - 1), 1))
    z_score = when(variance > 0, (u_nd - n_pairs / 2) / sqrt(variance)).otherwise(0.0)
    results = with_contig(per_votu, warehouse).select(
        "contig_id", "detections", u_nd.alias("u_nd"), z_score.alias("z_score")
    )
    p_value = two_sided_normal_tail(col("z_score"))
    return with_q_values(results.withColumn("p_value", p_value), "contig_id")


def votu_prevalence_test(spark: SparkSession, location: str) -> DataFrame:
    """Compute the Mantel-Haenszel odds ratio and chi-square for each vOTU's prevalence.

    The test is stratified by study. Studies in which a vOTU is never detected contribute nothing
    to its sums and are skipped.
    """
    warehouse = open_warehouse(spark, location)
    samples = filter_mixed_strata(warehouse.samples, "study_accession")
    contingency_tables = (
        lookup(detections(warehouse), samples, "sample_id")
        .groupBy("votu_id", "stratum", "stratum_cases", "stratum_controls")
        .agg(count_if(is_case()).alias("a"), count_if(is_control()).alias("c"))
    )
    a, c = col("a"), col("c")
    cases, controls = (
        col(name).cast("double") for name in ("stratum_cases", "stratum_controls")
    )
    b = cases - a
    d = controls - c
    n = cases + controls
    variance = cases * controls * (a + c) * (b + d) / (n * n * (n - 1))
    chi_square = try_divide(F.sum((a * d - b * c) / n) ** 2, F.sum(variance))
    per_votu = contingency_tables.groupBy("votu_id").agg(
        F.sum(a).alias("carriers_nd"),
        F.sum(c).alias("carriers_nt"),
        try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("odds_ratio"),
        when(chi_square < CHI_SQUARE_EPSILON, 0.0)
        .otherwise(chi_square)
        .alias("chi_square"),
    )
    return with_contig(per_votu, warehouse).select(
        "contig_id", "carriers_nd", "carriers_nt", "odds_ratio", "chi_square"
    )


def log_ratio_effect_size(spark: SparkSession, location: str) -> DataFrame:
    """Compute Cohen's d between cohorts on centred log-ratio (CLR) abundances.

    Only vOTUs detected at least twice in each cohort are included. The CLR transform normalises
    each detection against its sample's geometric mean, so sequencing depth cancels out.
    """
    warehouse = open_warehouse(spark, location)
    log_rpkm = detections(warehouse).select(
        "sample_id", "votu_id", log("rpkm").alias("log_rpkm")
    )
    sample_means = log_rpkm.groupBy("sample_id").agg(avg("log_rpkm").alias("centre"))
    agg_exprs = []
    for suffix, in_cohort in (("nd", is_case()), ("nt", is_control())):
        log_ratio = when(in_cohort, col("log_rpkm") - col("centre"))
        agg_exprs += [
            count(log_ratio).alias(f"carriers_{suffix}"),
            avg(log_ratio).alias(f"mean_{suffix}"),
            var_pop(log_ratio).alias(f"variance_{suffix}"),
        ]
    per_votu = (
        lookup(log_rpkm, with_cohort(sample_means, warehouse), "sample_id")
        .groupBy("votu_id")
        .agg(*agg_exprs)
        .where("carriers_nd >= 2 AND carriers_nt >= 2")
    )
    sum_of_squares = expr("carriers_nd * variance_nd + carriers_nt * variance_nt")
    pooled_std = sqrt(sum_of_squares / expr("carriers_nd + carriers_nt - 2"))
    mean_diff = col("mean_nd") - col("mean_nt")
    effect_size = when(pooled_std >= DEVIATION_EPSILON, mean_diff / pooled_std).alias(
        "effect_size"
    )
    return with_contig(per_votu, warehouse).select(
        "contig_id", "carriers_nd", "carriers_nt", "mean_nd", "mean_nt", effect_size
    )


def indicator_votus(spark: SparkSession, location: str) -> DataFrame:
    """Return the cohort with the highest indicator value (IndVal) for each detected vOTU.

    Following Dufrene and Legendre (1997), ``specificity`` is that cohort's share of the two mean
    abundances, ``fidelity`` is the fraction of its samples that carry the vOTU, and
    ``indicator_value`` is their product. A useful marker scores high on both.
    """
    warehouse = open_warehouse(spark, location)
    sample_counts = warehouse.samples.groupBy("cohort_type").agg(
        count("*").alias("samples")
    )
    per_cohort = lookup(
        cohort_abundances(warehouse), sample_counts, "cohort_type"
    ).withColumns(
        {
            "mean": safe_divide("rpkm", "samples"),
            "fidelity": safe_divide("carriers", "samples"),
        }
    )
    best_cohort = F.max(
        struct(col("mean") * col("fidelity"), "cohort_type", "mean", "fidelity")
    )
    per_votu = per_cohort.groupBy("votu_id").agg(
        best_cohort.alias("best"),
        (best_cohort["mean"] / F.sum("mean")).alias("specificity"),
    )
    return (
        with_contig(per_votu, warehouse)
        .select("contig_id", "best.cohort_type", "specificity", "best.fidelity")
        .withColumn("indicator_value", col("specificity") * col("fidelity"))
    )
