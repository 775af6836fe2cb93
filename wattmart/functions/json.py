"""Strict parsing of raw JSON strings. Malformed documents return null and never fail the job.

Values are parsed as strings, one nesting level at a time, so an unexpected type or a duplicate key does
not affect the surrounding values. This would make the string "1" indistinguishable from the number 1, so
every string in a document, including object keys, is prefixed with a marker before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.sql import identifier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_MARKER = "_"
_LONG_DIGIT_RUN_PATTERN = r"[0-9.]{17}"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_PATTERN = rf'\G([^"]*+")({_STRING_TAIL_PATTERN})'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:"{_STRING_TAIL_PATTERN}|[^":]++|:(?!\s*+-?{_LONG_DIGIT_RUN_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'
_WRAPPED_NUMBER_PATTERN = r'\A\{"":"(.*)"\}\z'


def mark_values(text: Column) -> Column:
    """Rewrite JSON so that strings stay identifiable and numbers keep full precision when parsed as text.

    Spark may convert a number to a double, which guarantees only 15 significant digits. Object members
    with longer numeric values are therefore quoted and wrapped in an object.
    """
    marked_strings = F.regexp_replace(
        text, _NEXT_STRING_PATTERN, f"$1{_STRING_MARKER}$2"
    )
    wrapped_numbers = F.regexp_replace(
        marked_strings, _NEXT_LONG_NUMBER_PATTERN, '$1{"":"$2"}'
    )
    return F.when(text.rlike(_LONG_DIGIT_RUN_PATTERN), wrapped_numbers).otherwise(
        marked_strings
    )


def marked(name: str) -> str:
    """Return an object key with the marker prefix that ``mark_values`` adds."""
    return _STRING_MARKER + name


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text`` with the struct type ``schema``. Use ``unwrap_document`` to extract the result.

    ``from_json`` ignores trailing content after the first value and returns partial results on error.
    To detect both cases, the text is wrapped in an envelope with a trailing checksum (``seal``), which
    the parser reaches only after reading one complete value.
    """
    checksum = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"content":'), text, F.lit(',"seal":'), checksum, F.lit("}")
    )
    return F.from_json(envelope, f"content {schema}, seal bigint", _STRICT_JSON_OPTIONS)


def unwrap_document(parsed: Column, text: Column) -> Column:
    """Return the object parsed by ``parse_document``, or null if it does not span all of ``text``."""
    return F.when(parsed["seal"] == F.xxhash64(text), parsed["content"])


def parse_members(element: Column, names: list[str]) -> Column:
    """Parse the given object members into a struct keyed by marked name. Duplicate keys use the last value."""
    schema = ", ".join(f"{identifier(marked(name))} string" for name in names)
    return F.from_json(
        F.when(element.startswith("{"), element), schema, _STRICT_JSON_OPTIONS
    )


def as_string(value: Column) -> Column:
    """Strip the marker from a JSON string value. Return null for any other JSON type."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_written(value: Column) -> Column:
    """Return a value's text without its marker or wrapper, so quoted and unquoted numbers are treated alike."""
    return F.coalesce(
        as_string(value), F.regexp_replace(value, _WRAPPED_NUMBER_PATTERN, "$1")
    )
