"""Generate small tables of edge-case data that still satisfy every declared constraint.

All names and deliberately corrupted cells are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from tests.support import FIXED_TIMESTAMP, Rows
from viromart.schema import COHORTS, QUALITY_TIERS
from viromart.sources.formats import (
    ANNOTATION,
    COVERAGE,
    MANIFEST,
    STANDARD_LAYOUT,
    SUMMARY,
    ColumnSpec,
    FileKind,
)

EDGE_CASE_NAMES = [
    "007",
    "7",
    "a b",
    "A B",
    " a",
    "_x",
    ".x",
    "50%41",
    "a:b",
    "x+y*[z]",
    "é",
    "￮",
    "😀",
]
SAMPLE_NAMES = [
    *EDGE_CASE_NAMES,
    "ND",
    "NT",
    "ß" * 100,
    *(f"s{number}" for number in range(24)),
]
CONTIG_NAMES = [
    *EDGE_CASE_NAMES,
    'q"t',
    "t\tb",
    "c" * 255,
    *(f"c{number}" for number in range(34)),
]

LINEAGES = [
    None,
    "",
    "Unclassified",
    "Viruses",
    "Viruses;Keldoviria",
    "Viruses;Keldoviria;",
    "Viruses;KeldoviriaX;k",
    "Viruses;Keldoviria;k;p;c;o;Alpha",
    "Viruses;Keldoviria;k;;c;o;alpha",
    "Viruses;Other;k;p;c;o;Beta;genus",
    "Viruses;Other;k;p;c;o; Beta",
    "Viruses;Other;k;p;c;o;",
]
FUNCTIONS = [
    None,
    "",
    "NA",
    "Unknown",
    "unknown",
    "capsid",
    "Capsid",
    "capsid ",
    "a; b",
    "😀",
    "￮",
]
DOCUMENTS = [
    None,
    "null",
    "{}",
    '"DTR"',
    '[{"topology": "DTR"}, [1, [2.5, null]]]',
    '{"topology": 7, "classification": {"fdr": "1e-3"}, "": {"a.b": []}}',
    '{"topology": null, "classification": 3, "Topology": "DTR"}',
    '{"topology": ["DTR"], "classification": {"fdr": 1.2e-30, "calibrated": true}}',
    '{"topology": "D\\u0054R", "classification": {"calibrated": true}, "flags": [1, "reviewed"]}',
    '{"topology": "DTR", "classification": {"calibrated": "true"}, "flags": ["reviewed"]}',
    '{"topology": "DTR", "classification": {"calibrated": true, "fdr": 0}, "flags": "reviewed"}',
    '{"topology": "DTR", "classification": {"calibrated": true}, "flags": [["reviewed"]]}',
]

VALID_NUMBERS = [
    "0",
    "1",
    "0.8",
    " .75 ",
    "+1.E0",
    "0.7499995",
    "0.749999",
    "-0.00000004",
]
VALID_NUMBERS += ["0e99", "1e-400"]
LARGER_NUMBERS = ["12.9", "2.5e1", "3.99999999999999999999", "7.00005"]
INVALID_CELLS = ["", "NA", " NA", " ", "inf", "1,5", "17d", "1e400", "٣", "1\n", "nd"]
INVALID_CELLS += ["2147483648", "999.99995", "x" * 600]
BOUNDARY_VALUES = ["-1", "-0.4", "1.0000014", "1.0000015", "100.004", "100.005"]
EDGE_CASE_TEXTS = [
    None,
    "NA",
    " ",
    "plain",
    '"',
    '"a"\t""',
    "two\nlines\r",
    "%0A",
    "\\",
]
EDGE_CASE_TEXTS += ["😀" * 20, "a" + " " * 600]


class _RandomGenerator(random.Random):
    def maybe(self, *values: Any) -> Any:
        """Return a random choice from ``values``, or None with 12% probability."""
        return None if self.random() < 0.12 else self.choice(values)

    def ids(self, count: int) -> list[int]:
        return self.sample(range(1, 4 * count), count)

    def some(self, values: Sequence, fraction: float) -> list:
        return [value for value in values if self.random() < fraction]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = _RandomGenerator(seed)
    tables = {
        "dim_samples": _generate_samples(rng),
        "dim_quality_benchmarks": _generate_quality(rng),
        "dim_viral_taxonomy": _generate_taxonomy(rng),
    }
    tables["fact_votu_metrics"] = _generate_facts(rng, *tables.values())
    tables["dim_gene_annotations"] = _generate_genes(rng, tables["dim_viral_taxonomy"])
    tables["accession_map"] = [
        dict(sample_name=name, read_accession=f"R{rng.randrange(3)}")
        for name in rng.some(SAMPLE_NAMES, 0.6)
    ]
    tables["delete_requests"] = [
        dict(
            target_kind=rng.maybe("sample", "votu", "votu", "quality", "Sample"),
            target_key=rng.maybe(*SAMPLE_NAMES, *CONTIG_NAMES),
            requested_at=FIXED_TIMESTAMP,
        )
        for _ in range(250)
    ]
    tables["raw_file_lines"] = [
        line
        for run_id in range(1, 10)
        for line in _generate_file_lines(rng, run_id, run_id % 3 == 0)
    ]
    for kind in (MANIFEST, SUMMARY, COVERAGE, ANNOTATION):
        tables[kind.table] = []
    for run_id in (2, 9, 10, 11, 30, 31, 32, 100, 101, 2**40):
        for kind, sample, records in _generate_run_files(rng, spoiled=run_id % 2 == 1):
            tables[kind.table] += _to_landing_rows(rng, run_id, sample, records)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_samples(rng: _RandomGenerator) -> Rows:
    names = rng.some(SAMPLE_NAMES, 0.85)
    return [
        dict(
            sample_id=sample_id,
            sample_uuid=rng.maybe(f"uuid-{sample_id}"),
            sample_name=name,
            cohort_type=rng.choice(COHORTS),
            read_accession=rng.maybe("R0", "R1"),
            sequencing_platform=rng.maybe("one", "one", "two"),
            study_accession=rng.maybe("A", "A", "A", "a", "", f"own{sample_id}"),
            created_at=rng.maybe(
                FIXED_TIMESTAMP, FIXED_TIMESTAMP - timedelta(days=sample_id)
            ),
        )
        for sample_id, name in zip(rng.ids(len(names)), names)
    ]


def _generate_quality(rng: _RandomGenerator) -> Rows:
    names = rng.some(CONTIG_NAMES, 0.8)
    return [
        dict(
            quality_id=quality_id,
            contig_id=name,
            checkv_quality=rng.choice(QUALITY_TIERS),
            completeness=rng.maybe(0, 0.8, 33.33, 100),
            virus_length_bp=rng.choice([-5, 0, 1, 60, 60, 100, 100, 2**31 - 1]),
            provirus=rng.maybe(True, False),
            gene_count=rng.maybe(0, 3, 6),
        )
        for quality_id, name in zip(rng.ids(len(names)), names)
    ]


def _generate_taxonomy(rng: _RandomGenerator) -> Rows:
    names = rng.some(CONTIG_NAMES, 0.85)
    members = [
        "",
        " ",
        "\tm1",
        " m1 ",
        "a",
        "c1",
        *(f"m{number}" for number in range(70)),
    ]
    return [
        dict(
            votu_id=votu_id,
            contig_id=name,
            cluster_members=rng.maybe(
                ",".join(rng.choices(members, k=rng.randrange(4)))
            ),
            virus_score=rng.choice([0, 0.8, 1]),
            n_hallmarks=rng.maybe(0, 2),
            predicted_taxonomy=rng.choice(LINEAGES),
            genome_type=rng.maybe("RNA", "Unknown", "ALL", ""),
            host_type=rng.maybe("Prokaryote", "Eukaryote", "eukaryote"),
            raw_genomad_annotations=rng.choice(DOCUMENTS),
        )
        for votu_id, name in zip(rng.ids(len(names)), names)
    ]


def _random_abundance(rng: _RandomGenerator) -> float | None:
    return rng.maybe(-3, 0, 0.0001, 1, 2, 4, rng.randrange(99))


def _generate_facts(
    rng: _RandomGenerator, samples: Rows, quality: Rows, taxonomy: Rows
) -> Rows:
    quality_ids = {row["contig_id"]: row["quality_id"] for row in quality}
    facts = []
    for sample in samples:
        # Deeply sequenced samples detect almost every vOTU, so they are near-duplicates.
        detection_rate = rng.choice([0, 0.03, 0.2, 0.5, 0.5, 0.93, 1])
        is_deep = detection_rate > 0.9
        for votu in rng.some(taxonomy[:-8], detection_rate):
            fallback_id = rng.choice(quality[:9])["quality_id"]
            facts.append(
                dict(
                    metric_id=3 * len(facts) + 2**33,
                    sample_id=sample["sample_id"],
                    votu_id=votu["votu_id"],
                    quality_id=rng.maybe(quality_ids.get(votu["contig_id"]))
                    or fallback_id,
                    mean_depth=rng.maybe(0, 0.8, 1, 2.0001, -3),
                    covered_fraction=(
                        1 if is_deep else rng.maybe(0, 0.749999, 0.75, 0.7505, 1.000001)
                    ),
                    contig_length=rng.maybe(0, 60, 100),
                    raw_read_count=rng.maybe(
                        0, 1, 700, 9000, 2**31 - 1 if is_deep else 5
                    ),
                    rpkm=rng.choice([1, 2]) if is_deep else _random_abundance(rng),
                    tpm=rng.maybe(0, 1),
                )
            )
    return facts


def _generate_genes(rng: _RandomGenerator, taxonomy: Rows) -> Rows:
    genes = []
    for votu in taxonomy:
        family = rng.randrange(6)
        for number in range(rng.choice([0, 1, 2, 9, 9, 25])):
            gene = dict(
                viral_gene_id=f"g{rng.randrange(40)}",
                contig_id=votu["contig_id"],
                gene_number=rng.maybe(number, number, number, 1, 2**31 - 1),
                gene_start=rng.maybe(-3, 1, rng.randrange(110), rng.randrange(110)),
                gene_end=rng.maybe(0, rng.randrange(50), rng.randrange(110), 2**31 - 1),
                gene_length=rng.maybe(-1, 0, 900),
                strand=rng.maybe(1, 1, -1, 0),
                genomad_annotation=rng.choice(FUNCTIONS),
                genomad_marker=rng.maybe(f"m{5 * family + number % 7}"),
                virus_hallmark=rng.maybe("Virus_hallmark", "virus_hallmark", None),
                amr_annotation=rng.maybe(None, None, "", " ", "bla", "BLA"),
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                genes.append(gene | dict(gene_id=2 * len(genes) + 1))
    return genes


def _random_valid_cell(rng: _RandomGenerator, spec: ColumnSpec) -> str | None:
    if spec.field.allowed:
        return rng.choice([*spec.field.allowed, *([] if spec.fallback else ["null"])])
    if spec.field.is_numeric:
        large_values = [] if spec.field.maximum else LARGER_NUMBERS
        return rng.choice(
            [*VALID_NUMBERS, *large_values, *([] if spec.required else [None, "#N/A"])]
        )
    if spec.field.type == "boolean":
        return rng.choice(["yes", "\tYES ", "No", "yes!", None])
    return rng.choice(EDGE_CASE_TEXTS)


def _generate_run_files(
    rng: _RandomGenerator, spoiled: bool
) -> list[tuple[FileKind, str, Rows]]:
    """Return (kind, sample, records) for each file in a run. The sample is "" if not applicable."""
    samples = rng.sample(SAMPLE_NAMES, 6)
    contigs = rng.sample(CONTIG_NAMES, 10)
    corrupt_kinds = rng.sample([MANIFEST, SUMMARY, COVERAGE, ANNOTATION], 2 * spoiled)

    def make_records(kind: FileKind, count: int, **key_choices: Sequence) -> Rows:
        records = []
        for _ in range(count):
            record = {spec.name: _random_valid_cell(rng, spec) for spec in kind.cells}
            record |= {name: rng.choice(values) for name, values in key_choices.items()}
            if record.get("sample_name") in COHORTS:
                record["cohort_type"] = None
            if kind in corrupt_kinds:
                record[rng.choice(kind.columns)] = rng.choice(INVALID_CELLS)
                bounded_cols = [spec.name for spec in kind.cells if spec.field.minimum]
                record |= {
                    name: rng.choice(BOUNDARY_VALUES)
                    for name in rng.some(bounded_cols, 0.3)
                }
            records += [record] * rng.choice([1, 1, 1, 2])
        return records

    contig_refs = [*contigs, "unknown contig", "NA", None]
    files = [
        (MANIFEST, "", make_records(MANIFEST, 9, sample_name=samples[:-1])),
        (SUMMARY, "", make_records(SUMMARY, 14, contig_id=contigs)),
        (
            ANNOTATION,
            "",
            make_records(
                ANNOTATION, 12, contig_id=contig_refs, viral_gene_id=["g1", "g2", "nan"]
            ),
        ),
        *(
            (COVERAGE, sample, make_records(COVERAGE, 7, contig_id=contig_refs))
            for sample in samples
        ),
    ]
    return rng.some(files, 0.93)


def _to_landing_rows(
    rng: _RandomGenerator, run_id: int, sample: str, records: Rows
) -> Rows:
    def random_timestamp() -> Any:
        offset = timedelta(hours=12 * rng.randrange(-5, 6))
        return FIXED_TIMESTAMP + offset + timedelta(microseconds=rng.choice([0, -1, 1]))

    rows = [
        record
        | dict(run_id=run_id, line_no=3 * index + 1, received_at=random_timestamp())
        for index, record in enumerate(records)
    ]
    if sample:
        return [
            row | dict(sample_name=sample, produced_at=random_timestamp())
            for row in rows
        ]
    return rows


def _generate_file_lines(rng: _RandomGenerator, run_id: int, corrupt: bool) -> Rows:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "").replace("\r", "")
        should_quote = '"' in text or "\t" in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    files = {"notes/read me.txt": ["Sample", "s1"]}
    for kind, sample, records in _generate_run_files(rng, spoiled=corrupt):
        droppable_specs = [
            spec for spec in kind.cells if spec.optional and kind is not MANIFEST
        ]
        dropped_specs = rng.some(kind.cells if corrupt else droppable_specs, 0.05)
        remaining_specs = [spec for spec in kind.cells if spec not in dropped_specs]
        specs = rng.sample(remaining_specs, len(remaining_specs))
        lines = [
            "\t".join(
                [
                    *(format_field(spec.header) for spec in specs),
                    "Note",
                    specs[0].header,
                ]
            )
        ]
        for record in records:
            extra_fields = rng.choice(
                [[], ["x"], ["x", "y"], ["x", "y", ""] if corrupt else []]
            )
            lines += [
                "\t".join(
                    [
                        *(format_field(record[spec.name]) for spec in specs),
                        *extra_fields,
                    ]
                )
            ]
            lines += rng.some([""], 0.2)
        files[STANDARD_LAYOUT.template(kind).replace("{sample}", sample)] = lines
    return [
        dict(run_id=run_id, file_path=path, line_no=line_no, line_text=line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
