"""A handwritten example run for tests with manually computed expected results."""

from __future__ import annotations

from pathlib import Path

from tests.support import Rows
from viromart.sources.formats import (
    ANNOTATION,
    COVERAGE,
    MANIFEST,
    STANDARD_LAYOUT,
    SUMMARY,
    FileKind,
    RunLayout,
)

# Maps (file kind, sample name) to the file's rows. Only coverage files have a sample name.
Run = dict[tuple[FileKind, str], Rows]


def _make_rows(columns: str, *rows: tuple) -> Rows:
    return [dict(zip(columns.split(), row)) for row in rows]


def build_example_run() -> Run:
    return {
        (MANIFEST, ""): _make_rows("sample_name", ("ND",), ("NT",)),
        (SUMMARY, ""): _make_rows(
            "contig_id virus_length_bp provirus checkv_quality completeness predicted_taxonomy",
            ("c1", "42000", "No", "Complete", "100", "Viruses;Alpha"),
            ("c2", "38000.0", "YES", "High-quality", "93.456", "Viruses;Beta"),
            ("c3", "21000", "NA", "Medium-quality", "55.5", "NA"),
            ("c4", "9000", "No", "Low-quality", "12", "Viruses;Alpha"),
            ("c5", "5000", "No", "NA", "NA", "Viruses;Beta"),
            ("c6", "4000", "No", "Low-quality", "5", "Viruses;Beta"),
        ),
        (COVERAGE, "ND"): _make_rows(
            "contig_id rpkm covered_fraction",
            ("c1", "100", "0.9"),
            ("c2", "100", "0.7505"),
            ("c3", "20", "0.7499995"),
            ("c4", "5", "0.5"),
            ("c6", "0", "0"),
            ("c9", "999", "5"),
        ),
        (COVERAGE, "NT"): _make_rows(
            "contig_id rpkm covered_fraction",
            ("c1", "50", "0.8"),
            ("c2", "50.0001", "0.749999"),
            ("c3", "40", "1.000001"),
            ("c4", "0.00004", "0.8"),
            ("c5", "7", "0.76"),
            ("c6", "0", "0"),
        ),
        (ANNOTATION, ""): _make_rows(
            "viral_gene_id contig_id genomad_annotation virus_hallmark",
            ("g1", "c1", "terminase", "Virus_hallmark"),
            ("g2", "c1", "capsid", "Virus_hallmark"),
            ("g3", "c1", "capsid", "Virus_hallmark"),
            ("g4", "c1", "integrase", "NA"),
            ("g5", "c2", "capsid", "other"),
            ("g6", "c2", "NA", "Virus_hallmark"),
            ("g7", "c3", "integrase", "NA"),
            ("g8", "c3", "unknown", "other"),
            ("g9", "c9", "capsid", "Virus_hallmark"),
            ("NA", "c1", "capsid", "Virus_hallmark"),
        ),
    }


def write_run(
    run_dir: Path,
    run: Run,
    without_header: str = "",
    layout: RunLayout = STANDARD_LAYOUT,
) -> None:
    """Write a run as TSV files. Omitted values default to 1 in coverage files and NA elsewhere."""
    run_dir.mkdir(parents=True, exist_ok=True)
    for (kind, sample), rows in run.items():
        specs = [spec for spec in kind.cells if spec.header != without_header]
        fill_value = "1" if kind is COVERAGE else "NA"
        table = [[spec.header for spec in specs]]
        table += [[row.get(spec.name, fill_value) for spec in specs] for row in rows]
        path = run_dir / layout.template(kind).format(sample=sample)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join("\t".join(fields) + "\n" for fields in table))
