"""Test license detection on synthetic notices that are not in the training data."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import read_rows, to_sorted_tuples
from viromart.llm.license_model import fit_license_model, standard_license_model
from viromart.llm.licenses import classify_license_paragraphs, scan_licenses
from viromart.llm.queries import document_licenses

NOTICES = {
    "This project is released under the MIT license; see the file LICENSE.": "MIT",
    "# Licensed under the Apache License, Version 2.0 (the 'License');\n# you may not use this file"
    "\n# except in compliance with the License.": "Apache",
    "Frobnicate is free software; you can redistribute it and/or\nmodify it under the terms of the "
    "GNU General Public License as\npublished by the Free Software Foundation; "
    "either version 2.": "GPL",
    "The library is distributed under the terms of the GNU Lesser General Public "
    "License v2.1": "LGPL",
    "Our server is published under the GNU Affero General Public License.": "AGPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA",
    "Photo by Jo Example, licensed under CC BY-NC 2.0": "CC-BY-NC",
    "These data are LICENSED UNDER CC-BY-4.0": "CC-BY",
    "© 2031 Example Ltd. All Rights Reserved": "proprietary",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "SPDX-License-Identifier: MPL-2.0": "MPL",
    "This photograph has been dedicated to the public domain by its maker.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "He studied at MIT and lost his license for speeding.",
    "Sie geht mit ihrem Hund spazieren.",
    "Apache Spark 2.0 was released in the summer.",
    "The general public was not informed of all its rights.",
    "Licensed under the Frobnicate Public License.",
    "The pub is licensed under the Licensing Act.",
]


def scan(spark, rows):
    return scan_licenses(documents(spark, rows), standard_license_model())


def test_classifies_unseen_notices_without_false_positives(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 30)}\n{text}\n\n{generate_prose(rng, 9)}"
        for text in [*NOTICES, *NON_LICENSE_TEXTS]
    ]
    actual = sorted(scan(spark, enumerate(texts)).collect())
    assert [row.license for row in actual] == [
        *NOTICES.values(),
        *["unknown"] * len(NON_LICENSE_TEXTS),
    ]
    assert all(0.5 < row.probability <= 1 for row in actual[: len(NOTICES)])


def test_scans_every_paragraph_of_long_text(spark):
    rng = random.Random(2)
    filler_lines = [generate_prose(rng, 20) for _ in range(9999)]
    lines = ["All rights reserved.", *filler_lines, "License: the MIT License"]
    docs = documents(spark, [(1, "\n".join(lines))] * 2)
    result_df = classify_license_paragraphs(docs, standard_license_model())
    expected = [(0, "proprietary", True), (10_000, "MIT", True)]
    assert to_sorted_tuples(result_df, "paragraph", "family", "confirmed") == expected


def test_confirmation_requires_template_match(spark):
    notice = "Permission is given to wibble this wobble on weekdays under the Wibble Charter only."
    model = fit_license_model(
        {"wibble": [notice]}, ["Nothing to see here.", "Given on weekdays."]
    )
    docs = documents(
        spark, [(1, notice), (2, "permission is given to wibble this wobble")]
    )
    actual = to_sorted_tuples(
        scan_licenses(docs, model), "doc_id", "license", "licenses", "unconfirmed"
    )
    assert actual == [(1, "wibble", ["wibble"], 0), (2, "unknown", [], 1)]


def test_edge_case_rows_return_one_result_per_id(spark):
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mit_notice),
        (20, mit_notice),
        (20, proprietary_notice),
        (None, mit_notice),
    ]
    expected = [(i, []) for i in range(len(EDGE_CASE_TEXTS))]
    actual = to_sorted_tuples(scan(spark, rows), "doc_id", "licenses")
    assert actual == [(None, ["MIT"]), *expected, (20, ["MIT", "proprietary"])]
    assert scan(spark, []).isEmpty()


def test_detects_corpus_licenses_without_python_udfs(spark, medium):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            [family for family, marker in markers.items() if marker in row["text"]],
        )
        for row in read_rows(medium, "documents")
    ]
    result_df = document_licenses(spark, medium)
    assert to_sorted_tuples(result_df, "doc_id", "licenses") == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", str(result_df._jdf.queryExecution().executedPlan())
    )
