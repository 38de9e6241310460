"""Parse numbers, months and dates from raw strings.

Spark's casts are too permissive (``2F``, ``NaN``, ``2020-1``), so each cast is guarded by a regex
check. Leading and trailing whitespace is ignored, and invalid input becomes null.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nanvl,
    raise_error,
    replace,
    substring,
    when,
)

from barograph.functions.columns import ColumnOrName, column
from barograph.functions.text import strip

_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_MONTH_PATTERN = r"(?!0000)\d{4}-\d\d"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_QUARTER_PATTERN = r"\d{4}-Q[1-4]"
_YEAR = r"\d{4}"

# Default date formats, used unless the caller specifies others.
ISO_DATE_FORMATS = ("yyyy-MM-dd",)

# Regex fragment for each date format token, including the brackets around an optional section.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "[": "(?:",
    "]": ")?",
}

# CSV values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z")


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    if fmt in ISO_DATE_FORMATS:
        return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))
    fields = ("yyyy", "MM", "dd")
    prefix = fmt.partition("[")[0]
    if any(prefix.count(field) != 1 for field in fields):
        raise ValueError(
            f"A form of a day has each of {fields} once, before any optional part; {fmt!r} has not."
        )
    tokens = re.split(f"({'|'.join(map(re.escape, _FORMAT_TOKEN_PATTERNS))})", fmt)
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    if ymd_match := re.fullmatch(r"yyyy([-/.])MM\1dd", prefix):
        iso_date = substring(strip(text), 1, len(prefix))
        iso_date = (
            iso_date
            if ymd_match[1] == "-"
            else replace(iso_date, lit(ymd_match[1]), lit("-"))
        )
    else:
        iso_date = concat_ws(
            "-",
            *(
                substring(strip(text), prefix.index(field) + 1, len(field))
                for field in fields
            ),
        )
    return when(_matches_pattern(text, pattern), iso_date.try_cast("date"))


def _raise_if_unparsed(parsed: Column, text: Column, expected: str) -> Column:
    parse_error = raise_error(concat(lit(f"Not a {expected}: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def safe_numeric(source: ColumnOrName) -> Column:
    """Parse a finite decimal, with optional sign, decimal point and exponent, as a double. -0.0 becomes 0.0."""
    text = column(source).cast("string")
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN, using a single cast.
    number = text.try_cast("double") % math.inf + 0.0
    return when(_matches_pattern(text, _DECIMAL_PATTERN), nanvl(number, lit(None)))


def parse_month(source: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``YYYY-MM`` as the first day of the month. With ``strict``, invalid input fails the job."""
    text = column(source).cast("string")
    parsed = when(_matches_pattern(text, _MONTH_PATTERN), text.try_cast("date"))
    return _raise_if_unparsed(parsed, text, "YYYY-MM month") if strict else parsed


def parse_date(
    source: ColumnOrName, strict: bool = False, forms: Sequence[str] = ISO_DATE_FORMATS
) -> Column:
    """Parse a date using the first format in ``forms`` that succeeds. With ``strict``, invalid input fails the job.

    Formats look like ``dd/MM/yyyy[ HH:mm:ss]``. Fields must be zero-padded, brackets enclose an
    optional section, and any time component is validated and then discarded.
    """
    text = column(source).cast("string")
    parsed = coalesce(*(_parse_date_with_format(text, fmt) for fmt in forms))
    return (
        _raise_if_unparsed(parsed, text, f"{' or '.join(map(str.upper, forms))} day")
        if strict
        else parsed
    )


def period_form(source: ColumnOrName) -> Column:
    """Classify an SDMX period as ``monthly``, ``quarterly``, ``yearly``, ``daily`` or ``other``."""
    text = column(source)
    return (
        when(parse_month(text).isNotNull(), "monthly")
        .when(_matches_pattern(text, _QUARTER_PATTERN), "quarterly")
        .when(_matches_pattern(text, _YEAR), "yearly")
        .when(parse_date(text).isNotNull(), "daily")
        .otherwise("other")
    )


def null_if_missing(
    source: ColumnOrName, null_markers: tuple[str, ...] = NULL_MARKERS
) -> Column:
    """Replace CSV values that exactly match one of ``null_markers`` with null."""
    text = column(source)
    return when(~text.isin(*null_markers), text)
