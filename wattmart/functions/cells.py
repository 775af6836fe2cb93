"""Strict conversions from string values to warehouse types.

Spark's casts are too permissive ('yes' as a boolean, '2024' as a date), so each conversion validates
the format first. All conversions return null on invalid input and never raise.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattmart.functions.sql import identifier, is_one_of

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *{_DECIMAL_PATTERN} *\z"
_NUMBER_PATTERN = rf"\A *{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"

# Regex equivalents of the numeric fields and optional sections of a date format.
_DATE_FORMAT_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "[": "(?:", "]": ")?"}
_DATE_FORMAT_PATTERNS |= {
    letter * width: f"[0-9]{{{width},2}}" for letter in "MdHhms" for width in (1, 2)
}

# Smaller magnitudes round to zero at every decimal scale.
_UNDERFLOW_THRESHOLD = 1e-40


def nullify_missing(column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens in a string column with null."""
    return F.when(~is_one_of(column, tokens), F.expr(identifier(column)))


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def to_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it is malformed or overflows ``dtype``."""
    parsed = text.try_cast(dtype)
    # Spark's cast treats '0e50' as an overflow and would expand '1e-999999999' digit by digit.
    underflows = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    with_exponent = F.when(underflows, F.lit(0).cast(dtype)).otherwise(parsed)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), parsed).when(
        is_number(text), with_exponent
    )


def to_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day, falling back to the additional ``formats``."""
    iso = F.when(text.rlike(_DATE_PATTERN), F.trim(text).try_cast("timestamp_ntz"))
    return F.coalesce(iso, *(_parse_with_format(F.trim(text), fmt) for fmt in formats))


def to_flag(text: Column) -> Column:
    """Parse true/false (case-insensitive) or 1/0 as a boolean. Return null for any other value."""
    return F.when(text.rlike(r"(?i)\A(?:true|1)\z"), True).when(
        text.rlike(r"(?i)\A(?:false|0)\z"), False
    )


def fit_to_length(text: Column, length: int, padded: bool = False) -> Column:
    """Fit text to ``length`` by truncating trailing spaces only, like SQL VARCHAR and CHAR; null if too long."""
    fitted = F.rpad(text, length, " ") if padded else F.substring(text, 1, length)
    return F.when(F.length(F.rtrim(text)) <= length, fitted)


def to_plain_string(number: Column, dtype: DecimalType) -> Column:
    """Format a decimal at full scale without an exponent, regardless of the session's ANSI mode."""
    return F.replace(F.format_number(number, dtype.scale), F.lit(","), F.lit(""))


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Validate with a regex, then parse. Spark alone accepts month '006' and zero, signed or five-digit years."""
    tokens = (match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", fmt))
    pattern = "".join(
        _DATE_FORMAT_PATTERNS.get(
            token, ".+" if re.match("['A-Za-z]", token) else re.escape(token)
        )
        for token in tokens
    )
    return F.try_to_timestamp(
        F.when(text.rlike(rf"\A{pattern}\z"), text), F.lit(fmt)
    ).cast("timestamp_ntz")
