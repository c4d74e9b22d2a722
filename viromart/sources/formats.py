"""The four input file formats of a run, and their source-to-warehouse column mappings."""

from __future__ import annotations

from dataclasses import dataclass

from viromart.schema import FACTS, GENES, QUALITY, SAMPLES, TAXONOMY, Field

# Composite key that identifies an input line. ``file_sample`` is the sample that a coverage file
# belongs to, and the empty string for other file types.
LINE_KEY = ("run_id", "file_sample", "line_no")

# Deduplication order: among lines with the same key, the last one by these columns is kept.
LOAD_ORDER = ("run_id", "line_no")


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of one input file column.

    An ``optional`` header may be absent from the file, and a ``required`` value must be present in
    every line. A missing value is filled from the column named in ``fallback`` or with ``default``,
    a Spark SQL literal.
    """

    header: str
    field: Field
    optional: bool = False
    required: bool = False
    default: str | None = None
    fallback: str | None = None
    blank_is_missing: bool = False

    @property
    def name(self) -> str:
        return self.field.name


@dataclass(frozen=True)
class FileKind:
    """An input file type, with its landing table, load phase and key column."""

    table: str
    phase: str
    key: str
    cells: tuple[ColumnSpec, ...]

    @property
    def columns(self) -> list[str]:
        return [spec.name for spec in self.cells]


MANIFEST = FileKind(
    "raw_manifest",
    phase="samples",
    key="sample_name",
    cells=(
        ColumnSpec("Sample", SAMPLES["sample_name"], required=True),
        ColumnSpec(
            "Cohort", SAMPLES["cohort_type"], optional=True, fallback="sample_name"
        ),
    ),
)

SUMMARY = FileKind(
    "raw_votu_summary",
    phase="votus",
    key="contig_id",
    cells=(
        ColumnSpec("Representative_Sequence", TAXONOMY["contig_id"], required=True),
        ColumnSpec("Sequences", TAXONOMY["cluster_members"]),
        ColumnSpec("Sample", TAXONOMY["representative_sample"]),
        ColumnSpec("virus_length", QUALITY["virus_length_bp"], required=True),
        ColumnSpec("provirus", QUALITY["provirus"], default="false"),
        ColumnSpec("gene_count", QUALITY["gene_count"], default="0"),
        ColumnSpec("viral_genes", QUALITY["viral_genes"], default="0"),
        ColumnSpec("host_genes", QUALITY["host_genes"], default="0"),
        ColumnSpec(
            "checkv_quality", QUALITY["checkv_quality"], default="'Not-determined'"
        ),
        ColumnSpec("miuvig_quality", QUALITY["miuvig_quality"], optional=True),
        ColumnSpec("completeness", QUALITY["completeness"], default="0"),
        ColumnSpec("completeness_method", QUALITY["completeness_method"]),
        ColumnSpec("kmer_freq", QUALITY["kmer_freq"]),
        ColumnSpec(
            "coordinates", QUALITY["provirus_coordinates"], blank_is_missing=True
        ),
        ColumnSpec("virus_score", TAXONOMY["virus_score"], default="0"),
        ColumnSpec("genetic_code", TAXONOMY["genetic_code"], default="11"),
        ColumnSpec("n_hallmarks", TAXONOMY["n_hallmarks"], default="0"),
        ColumnSpec("marker_enrichment", TAXONOMY["marker_enrichment"]),
        ColumnSpec(
            "taxonomy", TAXONOMY["predicted_taxonomy"], default="'Unclassified'"
        ),
        ColumnSpec(
            "Genome type", TAXONOMY["genome_type"], optional=True, default="'Unknown'"
        ),
        ColumnSpec(
            "Host type", TAXONOMY["host_type"], optional=True, default="'Unknown'"
        ),
    ),
)

COVERAGE = FileKind(
    "raw_coverage",
    phase="metrics",
    key="contig_id",
    cells=(
        ColumnSpec("Contig", TAXONOMY["contig_id"]),
        ColumnSpec("Mean", FACTS["mean_depth"], required=True),
        ColumnSpec("Trimmed Mean", FACTS["trimmed_mean_depth"], required=True),
        ColumnSpec("Covered Bases", FACTS["covered_bases"], required=True),
        ColumnSpec("Covered Fraction", FACTS["covered_fraction"], required=True),
        ColumnSpec("Variance", FACTS["coverage_variance"], required=True),
        ColumnSpec("Length", FACTS["contig_length"], required=True),
        ColumnSpec("Read Count", FACTS["raw_read_count"], required=True),
        ColumnSpec("Reads per base", FACTS["reads_per_base"], required=True),
        ColumnSpec("RPKM", FACTS["rpkm"], required=True),
        ColumnSpec("TPM", FACTS["tpm"], required=True),
    ),
)

ANNOTATION = FileKind(
    "raw_genes",
    phase="genes",
    key="viral_gene_id",
    cells=(
        ColumnSpec("Viral_gene_ID", GENES["viral_gene_id"], optional=True),
        ColumnSpec("Contig_name", GENES["contig_id"], optional=True),
        ColumnSpec("Gene_number", GENES["gene_number"], optional=True),
        ColumnSpec("start", GENES["gene_start"], optional=True),
        ColumnSpec("end", GENES["gene_end"], optional=True),
        ColumnSpec("length", GENES["gene_length"], optional=True),
        ColumnSpec("strand", GENES["strand"], optional=True),
        ColumnSpec(
            "GENOMAD_Annotation",
            GENES["genomad_annotation"],
            optional=True,
            default="'Unknown'",
        ),
        ColumnSpec(
            "GENOMAD_Annotation_accessions", GENES["genomad_accession"], optional=True
        ),
        ColumnSpec("GENOMAD_Score", GENES["genomad_score"], optional=True),
        ColumnSpec("GENOMAD_evalue", GENES["genomad_evalue"], optional=True),
        ColumnSpec("GENOMAD_gc_content", GENES["gc_content"], optional=True),
        ColumnSpec("GENOMAD_rbs_motif", GENES["rbs_motif"], optional=True),
        ColumnSpec("GENOMAD_marker", GENES["genomad_marker"], optional=True),
        ColumnSpec("GENOMAD_virus_hallmark", GENES["virus_hallmark"], optional=True),
        ColumnSpec("GENOMAD_Annotation_amr", GENES["amr_annotation"], optional=True),
    ),
)

# Ordered by load phase.
FILE_KINDS = (MANIFEST, SUMMARY, COVERAGE, ANNOTATION)


@dataclass(frozen=True)
class RunLayout:
    """Path templates for each file type, relative to the run's folder."""

    manifest: str = "metadata.txt"
    summary: str = "03_CLUSTERING/quality_summary.tsv"
    coverage: str = "04_READ_MAPPING/{sample}/{sample}_CoverM.tsv"
    annotation: str = "06_FUNCTIONAL_ANNOTATION/gene_annotation.tsv"

    def template(self, kind: FileKind) -> str:
        return (self.manifest, self.summary, self.coverage, self.annotation)[
            FILE_KINDS.index(kind)
        ]


STANDARD_LAYOUT = RunLayout()
