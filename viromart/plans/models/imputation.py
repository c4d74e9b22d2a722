"""Imputation of missing catalogue values: unknown hosts and undetermined completeness.

Labelled vOTUs with a ``votu_id`` divisible by five are held out as 'test' and the rest are 'train'.
vOTUs without a known value are 'unlabelled'. Every row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    nvl,
    stddev,
    when,
    zeroifnull,
)

from viromart.functions.annotations import is_hallmark, taxon
from viromart.operators.joins import lookup, with_group_aggregates
from viromart.plans.star import contig_markers
from viromart.schema import UNDETERMINED_TIER
from viromart.session import materialize
from viromart.sources.warehouse import Warehouse, open_warehouse

PROKARYOTE, EUKARYOTE = "Prokaryote", "Eukaryote"
HOLDOUT_MODULUS = 5

# Pseudocount, in genomes, that shrinks a group's mean genome size toward its parent group's mean.
_SHRINKAGE_WEIGHT = 0.05


def host_type_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each vOTU with annotated genes infects eukaryotes.

    Fits a logistic regression on gene composition, genome size, and the host labels of the other
    training vOTUs that share its markers.
    """
    warehouse = open_warehouse(spark, location)
    host = col("host_type")
    votus = _with_train_test_split(
        warehouse.taxonomy.select("votu_id", "contig_id", "host_type"),
        when(host.isin(PROKARYOTE, EUKARYOTE), host == EUKARYOTE),
    )
    gene_features = {
        "gc_content": col("gc_content").cast("double") - 0.5,
        "without_binding_site": isnull("rbs_motif").cast("int"),
        "log_gene_length": log(col("gene_length") / 1000),
        "forward": (col("strand") == 1).cast("int") - 0.5,
        "hallmarks": coalesce(is_hallmark(), lit(False)).cast("int"),
    }
    genome_features = warehouse.genes.groupBy("contig_id").agg(
        *(avg(feature).alias(name) for name, feature in gene_features.items()),
        log(count("*")).alias("log_genes"),
    )
    features = _assemble_features(
        *gene_features,
        "log_genes",
        col("without_binding_site") * col("log_genes"),
        log(col("virus_length_bp") / 5000),
        "provirus",
        "eukaryotic_markers",
        "prokaryotic_markers",
    )
    examples = materialize(
        votus.join(genome_features, "contig_id")
        .join(warehouse.quality, "contig_id", "left")
        .join(_marker_host_scores(warehouse, votus), "contig_id", "left")
        .select("contig_id", "host_type", "data_split", "label", features)
    )

    train_df = examples.where(isnotnull("label"))
    train_count, eukaryote_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < eukaryote_count < train_count:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
        scored = model.transform(examples)
        probability = vector_to_array(col("probability"))[1]
    else:
        scored = examples
        probability = lit((eukaryote_count + 1) / (train_count + 2))
    return scored.select(
        "contig_id",
        "host_type",
        "data_split",
        probability.alias("probability_eukaryote"),
        when(probability >= 0.5, EUKARYOTE)
        .otherwise(PROKARYOTE)
        .alias("predicted_host"),
    )


def completeness_regression(
    spark: SparkSession, location: str, seed: int = 0
) -> DataFrame:
    """Estimate each contig's genome completeness as a percentage.

    Related viruses have similar genome sizes, so contig length divided by the expected size for its
    taxon gives a baseline estimate. A random forest refines it using the contig's other features.
    """
    warehouse = open_warehouse(spark, location)
    completeness = col("completeness")
    is_determined = (col("checkv_quality") != UNDETERMINED_TIER) & (completeness != 0)
    catalog = warehouse.taxonomy.join(warehouse.quality, "contig_id")
    contigs = _with_train_test_split(catalog, when(is_determined, completeness))
    feature_cols = [
        "virus_length_bp",
        "gene_count",
        "viral_genes",
        "host_genes",
        "provirus",
        "kmer_freq",
        "virus_score",
        "n_hallmarks",
        "marker_enrichment",
    ]
    output_cols = ["contig_id", "completeness", "data_split"]
    with_sizes = _with_expected_genome_size(
        contigs.select(
            *output_cols,
            "label",
            *feature_cols,
            nvl("genome_type", lit("")).alias("genome_type"),
            coalesce(taxon("family"), "predicted_taxonomy", lit("")).alias("relatives"),
        )
    )
    baseline = least(col("virus_length_bp") / exp("expected_size"), lit(150))
    examples = materialize(
        with_sizes.select(
            *output_cols,
            "label",
            _assemble_features(baseline, "size_spread", *feature_cols),
        )
    )

    train_df = examples.where(isnotnull("label"))
    if train_df.isEmpty():
        return examples.select(*output_cols, lit(50.0).alias("predicted_completeness"))
    regressor = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=4,
        featureSubsetStrategy="0.7",
        seed=seed,
    )
    predicted = greatest(least("prediction", lit(100.0)), lit(0.0))
    scored = regressor.fit(train_df).transform(examples)
    return scored.select(*output_cols, predicted.alias("predicted_completeness"))


def _with_train_test_split(votus: DataFrame, target: Column) -> DataFrame:
    """Add ``data_split`` and a ``label`` column that is null for non-training rows."""
    is_holdout = col("votu_id") % HOLDOUT_MODULUS == 0
    split = (
        when(target.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    label = when(~is_holdout, target.cast("double"))
    return votus.withColumns({"data_split": split, "label": label})


def _assemble_features(*features: Column | str) -> Column:
    """Assemble a feature vector, replacing nulls with zero."""
    columns = (
        col(feature) if isinstance(feature, str) else feature for feature in features
    )
    numeric_cols = (zeroifnull(column.cast("double")) for column in columns)
    return array_to_vector(array(*numeric_cols)).alias("features")


def _marker_host_scores(warehouse: Warehouse, votus: DataFrame) -> DataFrame:
    """Score each contig's marker evidence for each host type, excluding its own label."""
    label = col("label")
    markers = contig_markers(warehouse).join(
        votus.select("contig_id", "label"), "contig_id"
    )
    marker_counts = with_group_aggregates(
        markers,
        ["marker"],
        count_if(label == 1).alias("eukaryotes"),
        count_if(label == 0).alias("prokaryotes"),
    )
    eukaryotes = col("eukaryotes") - zeroifnull(label)
    prokaryotes = col("prokaryotes") - zeroifnull(1 - label)
    smoothed_count = eukaryotes + prokaryotes + 1
    total_weight = F.sum((eukaryotes + prokaryotes) / smoothed_count) + 0.5
    return marker_counts.groupBy("contig_id").agg(
        (F.sum(eukaryotes / smoothed_count) / total_weight).alias("eukaryotic_markers"),
        (F.sum(prokaryotes / smoothed_count) / total_weight).alias(
            "prokaryotic_markers"
        ),
    )


def _with_expected_genome_size(contigs: DataFrame) -> DataFrame:
    """Add ``expected_size``, the leave-one-out mean of log(length / completeness) for the taxon.

    Only training rows contribute. Small taxa shrink toward the genome type's mean, which in turn
    shrinks toward the global mean. ``size_spread`` is the standard deviation within the taxon, or 1
    if the taxon has no other training rows.
    """
    log_size = col("size")
    contigs = materialize(
        contigs.withColumn("size", expr("ln(virus_length_bp / label)"))
    )
    global_mean = contigs.agg(zeroifnull(avg(log_size))).first()[0]
    with_sizes = contigs.withColumn("expected_size", lit(global_mean))
    for level in ("genome_type", "relatives"):
        group_stats = contigs.groupBy(level).agg(
            count(log_size).alias("known"),
            F.sum(log_size).alias("total"),
            stddev(log_size).alias("spread"),
        )
        other_count = col("known") - log_size.isNotNull().cast("int")
        other_sum = zeroifnull("total") - zeroifnull(log_size)
        weighted_prior = _SHRINKAGE_WEIGHT * col("expected_size")
        with_sizes = lookup(with_sizes, group_stats, level).select(
            *contigs.columns,
            ((other_sum + weighted_prior) / (other_count + _SHRINKAGE_WEIGHT)).alias(
                "expected_size"
            ),
            when(other_count > 0, zeroifnull("spread"))
            .otherwise(1.0)
            .alias("size_spread"),
        )
    return with_sizes
