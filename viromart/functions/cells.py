"""Parsing rules for raw text cells and validation rules for stored columns.

These rules apply to about fifty columns at once, so they are built as Spark SQL fragments, which
lets a whole projection reach the JVM in one call. Arguments are also SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from viromart.schema import Field

# Null markers written by upstream analysis tools. They are matched exactly, in every column.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _is_in(value: str, choices: Iterable[str]) -> str:
    literals = ", ".join(f"'{choice}'" for choice in choices)
    return f"{value} IN ({literals})"


def is_missing(cell: str) -> str:
    return f"({cell} IS NULL OR {_is_in(cell, MISSING_TOKENS)})"


def present(cell: str) -> str:
    """Normalize missing-value tokens to null, leaving other values unchanged."""
    return f"IF({is_missing(cell)}, NULL, {cell})"


def is_blank(cell: str) -> str:
    """Check whether the cell is empty or contains only whitespace."""
    return rf"{cell} NOT RLIKE r'(?U)\S'"


def is_yes(cell: str) -> str:
    """Check whether the cell equals "yes", ignoring case and surrounding whitespace."""
    return rf"coalesce({cell} RLIKE r'(?U)\A\s*[yY][eE][sS]\s*\z', false)"


def is_number(cell: str) -> str:
    """Check whether the cell is a plain number. A cast alone would also accept ``inf`` or ``17d``."""
    return f"{cell} RLIKE r'{NUMBER_PATTERN}'"


def to_number(cell: str, sql_type: str) -> str:
    """Cast the cell to ``sql_type``, returning null if it is non-numeric or overflows.

    Integers are truncated toward zero and decimals are rounded half away from zero. Both use the
    original digits rather than the nearest double.
    """
    as_double = f"try_cast({cell} AS double)"
    if sql_type == "double":
        value = f"IF(abs({as_double}) < double('Infinity'), {as_double}, NULL)"
    elif sql_type == "int":
        # Truncating the double is correct unless a value of over 15 digits rounded up to an integer.
        truncated = f"try_cast({as_double} AS bigint)"
        digits = (
            rf"rpad(regexp_replace({cell}, r'\A[ +\-0.]*|\.|[eE ].*', ''), 20, '0')"
        )
        is_exact = (
            f"{truncated} = 0 OR startswith({digits}, ltrim('-', string({truncated})))"
        )
        correction = (
            f"IF(octet_length({cell}) <= 15 OR {is_exact}, 0, int(sign({as_double})))"
        )
        value = f"try_cast({truncated} - {correction} AS int)"
    else:
        # The decimal parser rejects 0e99, takes minutes on 1e-999999999 and fails on 1e2147483647.
        sanitized = (
            f"CASE WHEN NOT (contains({cell}, 'e') OR contains({cell}, 'E')) THEN {cell}"
            f" WHEN abs({as_double}) < 1e-30 THEN '0' WHEN abs({as_double}) < 1e38 THEN {cell} END"
        )
        value = f"try_cast({sanitized} AS {sql_type})"
    return f"IF({is_number(cell)}, {value}, NULL)"


def to_text(cell: str, field: Field) -> str:
    """Truncate the cell to the field's maximum length, returning null if it is missing."""
    max_length = field.max_length
    truncated = (
        f"IF(octet_length({cell}) > {max_length}, left({cell}, {max_length}), {cell})"
        if max_length
        else cell
    )
    return f"IF({is_missing(cell)}, NULL, {truncated})"


def too_long(text: str, field: Field) -> str | None:
    """Check whether the text exceeds the field's character limit, ignoring trailing spaces."""
    max_length = field.max_length
    return (
        f"octet_length({text}) > {max_length} AND length(rtrim({text})) > {max_length}"
        if max_length
        else None
    )


def out_of_range(value: str, field: Field) -> str | None:
    """Check whether the value is outside the field's inclusive bounds."""
    bounds = (("<", field.minimum), (">", field.maximum))
    return (
        " OR ".join(
            f"{value} {operator} {bound}" for operator, bound in bounds if bound
        )
        or None
    )


def not_allowed(value: str, field: Field) -> str | None:
    """Check whether the value is outside the field's set of allowed values."""
    return f"NOT {_is_in(value, field.allowed)}" if field.allowed else None
