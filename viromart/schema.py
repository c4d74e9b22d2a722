"""The star schema: four dimensions and one fact table, with their defaults and constraints."""

from __future__ import annotations

from dataclasses import dataclass

CASE = "ND"
CONTROL = "NT"
COHORTS = (CASE, CONTROL)

# Genome quality tiers, best first.
QUALITY_TIERS = (
    "Complete",
    "High-quality",
    "Medium-quality",
    "Low-quality",
    "Not-determined",
)
HIGH_CONFIDENCE_TIERS = QUALITY_TIERS[:3]
UNDETERMINED_TIER = QUALITY_TIERS[-1]


@dataclass(frozen=True)
class Field:
    """A column definition. ``minimum``, ``maximum`` and ``default`` are Spark SQL expressions."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    minimum: str | None = None
    maximum: str | None = None
    holds_json: bool = False
    default: str = "NULL"

    @property
    def is_numeric(self) -> bool:
        return self.type.startswith(("int", "bigint", "decimal", "double"))


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first field is the surrogate key.

    ``key`` is the natural key used for upserts, and ``updatable`` lists the only columns that an
    upsert overwrites in an existing row. Each entry of ``foreign_keys`` pairs a column with the
    parent table it references, where the column has the same name.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    updatable: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, Table], ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        single_column_keys = [(column,) for column in (self.id, *self.also_unique)]
        return [*single_column_keys, self.key] if self.key else single_column_keys

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


SAMPLES = Table(
    "dim_samples",
    fields=(
        Field("sample_id", "bigint", required=True),
        Field("sample_uuid", default="uuid()"),
        Field("sample_name", required=True, max_length=100),
        Field("cohort_type", required=True, max_length=50, allowed=COHORTS),
        Field("read_accession", max_length=20),
        Field("sequencing_platform", max_length=50, default="'Illumina HiSeq'"),
        Field("study_accession", max_length=20, default="'STU0000000'"),
        Field("created_at", "timestamp", default="current_timestamp()"),
    ),
    key=("sample_name",),
    updatable=("cohort_type", "read_accession"),
    also_unique=("sample_uuid",),
)

QUALITY = Table(
    "dim_quality_benchmarks",
    fields=(
        Field("quality_id", "bigint", required=True),
        Field("contig_id", required=True, max_length=255),
        Field("checkv_quality", required=True, max_length=50, allowed=QUALITY_TIERS),
        Field("miuvig_quality", max_length=50),
        Field("completeness", "decimal(6,2)", minimum="0", maximum="100", default="0"),
        Field("completeness_method", max_length=80),
        Field("virus_length_bp", "int", required=True),
        Field("provirus", "boolean", default="false"),
        Field("provirus_coordinates", max_length=50),
        Field("gene_count", "int", default="0"),
        Field("viral_genes", "int", default="0"),
        Field("host_genes", "int", default="0"),
        Field("kmer_freq", "decimal(5,2)"),
    ),
    key=("contig_id",),
    updatable=("checkv_quality", "completeness"),
)

TAXONOMY = Table(
    "dim_viral_taxonomy",
    fields=(
        Field("votu_id", "bigint", required=True),
        Field("contig_id", required=True, max_length=255),
        Field("cluster_members"),
        Field("representative_sample", max_length=100),
        Field("virus_score", "decimal(5,4)", required=True, minimum="0", maximum="1"),
        Field("genetic_code", "int", default="11"),
        Field("n_hallmarks", "int", default="0"),
        Field("marker_enrichment", "decimal(7,4)"),
        Field("predicted_taxonomy", max_length=512, default="'Unclassified'"),
        Field("genome_type", max_length=20, default="'dsDNA'"),
        Field("host_type", max_length=20, default="'Prokaryote'"),
        Field("raw_genomad_annotations", holds_json=True),
    ),
    key=("contig_id",),
    updatable=("virus_score", "predicted_taxonomy"),
)

GENES = Table(
    "dim_gene_annotations",
    fields=(
        Field("gene_id", "bigint", required=True),
        Field("viral_gene_id", required=True, max_length=255),
        Field("contig_id", required=True, max_length=255),
        Field("gene_number", "int"),
        Field("gene_start", "int"),
        Field("gene_end", "int"),
        Field("gene_length", "int"),
        Field("strand", "int"),
        Field("genomad_annotation", default="'Unknown'"),
        Field("genomad_accession", max_length=100),
        Field("genomad_score", "decimal(10,3)"),
        Field("genomad_evalue", "double"),
        Field("gc_content", "decimal(5,3)"),
        Field("rbs_motif", max_length=30),
        Field("genomad_marker", max_length=100),
        Field("virus_hallmark", max_length=50),
        Field("amr_annotation", max_length=255),
    ),
    foreign_keys=(("contig_id", TAXONOMY),),
)

FACTS = Table(
    "fact_votu_metrics",
    fields=(
        Field("metric_id", "bigint", required=True),
        Field("sample_id", "bigint", required=True),
        Field("votu_id", "bigint", required=True),
        Field("quality_id", "bigint", required=True),
        Field("mean_depth", "decimal(12,4)", default="0"),
        Field("trimmed_mean_depth", "decimal(12,4)", default="0"),
        Field("covered_bases", "int", default="0"),
        Field(
            "covered_fraction",
            "decimal(7,6)",
            minimum="0",
            maximum="1.000001",
            default="0",
        ),
        Field("coverage_variance", "decimal(12,4)", default="0"),
        Field("contig_length", "int", default="0"),
        Field("raw_read_count", "int", minimum="0", default="0"),
        Field("reads_per_base", "decimal(12,8)", default="0"),
        Field("rpkm", "decimal(12,4)", default="0"),
        Field("tpm", "decimal(14,4)", default="0"),
    ),
    key=("sample_id", "votu_id"),
    updatable=("mean_depth", "rpkm", "raw_read_count", "covered_fraction"),
    foreign_keys=(
        ("sample_id", SAMPLES),
        ("votu_id", TAXONOMY),
        ("quality_id", QUALITY),
    ),
)

TABLES = (SAMPLES, QUALITY, TAXONOMY, GENES, FACTS)
MEASURES = tuple(FACTS.columns[4:])
