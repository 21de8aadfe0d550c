"""String cleaning and parsing. Trimming removes only spaces and preserves tabs and line breaks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"

# Accepted string formats for IDs, review scores and dates.
ID_PATTERN = r"[0-9]{1,18}"
SCORE_PATTERN = r"-?[0-9]{1,2}(\.[0-9]{1,6})?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the string and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def null_to_not_available(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a code."""
    return F.upper(F.trim(code))


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Unmapped codes return 'N/A'."""
    lookup = F.create_map(*(F.lit(text) for entry in labels.items() for text in entry))
    return null_to_not_available(F.try_element_at(lookup, normalize_code(code)))


def equals_code(code: ColumnOrName, expected: str, ignore_case: bool = False) -> Column:
    """Compare codes for equality. With `ignore_case`, ignore case and trailing spaces, as many OLTP databases do."""
    return (
        F.upper(F.rtrim(code)) == expected.upper()
        if ignore_case
        else as_column(code) == expected
    )


def full_name(
    title: ColumnOrName,
    first: ColumnOrName,
    middle: ColumnOrName,
    last: ColumnOrName,
    suffix: ColumnOrName,
) -> Column:
    """Join the trimmed name parts with spaces. Return null if the first or last name is null."""
    name_parts = (
        blank_to_null(title),
        F.trim(first),
        blank_to_null(middle),
        F.trim(last),
        blank_to_null(suffix),
    )
    return F.when(
        F.isnotnull(first) & F.isnotnull(last), F.trim(F.concat_ws(" ", *name_parts))
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse an ID such as '7', '07' or ' 7' as a bigint. Invalid values return null."""
    return _cast_if_matches(F.trim(text), ID_PATTERN, "bigint")


def parse_score(text: ColumnOrName) -> Column:
    """Parse a review score as an exact decimal. Invalid values such as 'NaN' and '4,5' return null."""
    return _cast_if_matches(F.trim(text), SCORE_PATTERN, "decimal(14,6)")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Other formats and invalid dates return null."""
    return _cast_if_matches(as_column(text), ISO_DATE_PATTERN, "date")
