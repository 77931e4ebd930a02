"""Normalisation and parsing of free-form text from source systems."""

from __future__ import annotations

from banklake.functions.rules import when_or_null

# The only accepted date and number formats. Anything else is ambiguous (day-first dates,
# decimal commas), so it is parsed as null rather than inferred.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def code(column: str) -> str:
    """Trim and uppercase a code."""
    return f"upper(trim({column}))"


def codes(*columns: str) -> dict[str, str]:
    """Map each column name to an expression that trims and uppercases the column."""
    return {column: code(column) for column in columns}


def normalise_email(column: str) -> str:
    """Trim and lowercase an email address."""
    return f"lower(trim({column}))"


def extract_digits(column: str) -> str:
    """Remove all characters except the digits 0-9."""
    return f"regexp_replace({column}, '[^0-9]', '')"


def parse_iso_date(column: str) -> str:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return when_or_null(
        f"trim({column}) RLIKE r'{ISO_DATE_PATTERN}'",
        f"try_cast(trim({column}) AS DATE)",
    )


def clean_decimal_string(column: str) -> str:
    """Return the trimmed string if it is a plain decimal number, otherwise null."""
    return when_or_null(f"trim({column}) RLIKE r'{DECIMAL_PATTERN}'", f"trim({column})")


def ceil_decimal_string(decimal_string: str) -> str:
    """Round a plain decimal string up to a whole number, clamping negative values to 0.

    This preserves comparisons with integer thresholds, regardless of the input's precision.
    """
    integer_part = f"CAST(substring_index({decimal_string}, '.', 1) AS DOUBLE)"
    has_fraction = rf"CAST({decimal_string} RLIKE r'\.0*[1-9]' AS INT)"
    return f"IF(startswith({decimal_string}, '-'), 0, {integer_part} + {has_fraction})"
