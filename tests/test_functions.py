"""Test cell and JSON parsing and tail probability functions."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tests.support import to_sorted_tuples, write_tables
from viromart.functions import cells
from viromart.functions.distributions import hypergeometric_tail, two_sided_normal_tail

NUMBER_CAST_CASES = {
    "int": {
        "12.9": 12,
        " -0.4 ": 0,
        "+1.5E3": 1500,
        "0.99999999999999999999": 0,
        "0." + "9" * 29: 0,
        "-9." + "9" * 60: -9,
        "1" + "9" * 40 + "e-39": 19,
        "100." + "0" * 30: 100,
        "0.00000000000001e17": 1000,
        "1e2147483647": None,
        "2147483647.9": 2**31 - 1,
        "-2147483648.900000000": -(2**31),
        "2147483648": None,
        "1e999": None,
        "17d": None,
        "1\n": None,
    },
    "decimal(6,2)": {
        "100.005": Decimal("100.01"),
        "-100.005": Decimal("-100.01"),
        "100.00499999999999999999": Decimal("100.00"),
        ".5": Decimal("0.5"),
        "0e99": 0,
        "1e-999999999": 0,
        "9999.995": None,
        "1e99999999999": None,
        "1e2147483647": None,
        "1.5e2": 150,
        "1,5": None,
        ".": None,
    },
    "double": {"1e-320": 1e-320, "5.": 5.0, "1e400": None, "inf": None, "0x10": None},
}


def evaluate_expression(spark, values: list, sql_type: str, expression: Column) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(values, sql_type).select(expression).collect()
    ]


def documents(tmp_path, *json_strings: str) -> str:
    rows = [
        dict(
            votu_id=i,
            contig_id=f"c{i}",
            virus_score=1,
            raw_genomad_annotations=json_string,
        )
        for i, json_string in enumerate(json_strings)
    ]
    return write_tables(tmp_path, dim_viral_taxonomy=rows)


@pytest.mark.parametrize("sql_type", NUMBER_CAST_CASES)
def test_to_number_parses_numeric_strings_exactly(spark, sql_type):
    cases = NUMBER_CAST_CASES[sql_type]
    parsed = evaluate_expression(
        spark, list(cases), "string", expr(cells.to_number("value", sql_type))
    )
    assert dict(zip(cases, parsed)) == cases


def test_null_tokens_require_exact_match(spark):
    raw_values = ["NA", "#N/A N/A", "", None, " NA", "na", " "]
    actual = evaluate_expression(
        spark, raw_values, "string", expr(cells.present("value"))
    )
    assert actual == [None, None, None, None, " NA", "na", " "]


def test_normal_tail_is_accurate_for_extreme_z_scores(spark):
    z_scores = [0.0, -0.3, 1.96, -8.0, 37.0, 1e3]
    actual = evaluate_expression(
        spark, z_scores, "double", two_sided_normal_tail(col("value"))
    )
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


def test_hypergeometric_tail_matches_exact_probability(spark):
    population, successes = 9000, 3500
    cases = [
        (0, 10),
        (1, 1),
        (7, 10),
        (300, 300),
        (1500, 4000),
        (2000, 4000),
        (3500, 9000),
    ]
    tail = hypergeometric_tail(col("hits"), col("draws"), successes, population)
    for (hits, draws), actual in zip(
        cases, evaluate_expression(spark, cases, "hits long, draws long", tail)
    ):
        num_outcomes = sum(
            math.comb(successes, k) * math.comb(population - successes, draws - k)
            for k in range(hits, min(draws, successes) + 1)
        )
        assert actual == pytest.approx(
            num_outcomes / math.comb(population, draws), rel=1e-9, abs=0
        )
