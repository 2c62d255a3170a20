"""SQL expressions that parse feed text into typed values.

Spaces around a value are ignored. Missing and unparseable text both yield null, never an error.
Spark's casts are more lenient than the feed format (a bare time gets today's date), so each cast
is guarded by a regex.
"""

import re
from collections.abc import Sequence

from ordermill.functions.text import quoted
from ordermill.schema import MONEY, Field

# Accepted formats for dates, times, UTC offsets, numbers and booleans.
_DAY = r"(?!0000)\d{4}(?:-\d\d-\d\d|/\d\d/\d\d)"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_ZERO = r"(?:0++\.?0*+|\.0++)"
_EXPONENT = r"(?:[eE][+-]?\d++)"
_TRUE = ("true", "t", "yes", "y", "1")
_FALSE = ("false", "f", "no", "n", "0")


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+{pattern} *+\z'"


def as_timestamp(text: str) -> str:
    """Parse a timestamp. Text without an offset is UTC, regardless of the session time zone."""
    suffix = f"""CASE
        WHEN {_matches_pattern(text, _DAY + _TIME + _OFFSET)} THEN ''
        WHEN {_matches_pattern(text, _DAY + _TIME)} THEN 'Z'
        WHEN {_matches_pattern(text, _DAY)} THEN 'T00:00:00Z' END"""
    return f"try_cast(replace(trim({text}), '/', '-') || {suffix} AS timestamp)"


def as_date(text: str) -> str:
    """Parse the date part, ignoring any time and offset that follow it."""
    is_parseable = _matches_pattern(text, f"{_DAY}(?:{_TIME}{_OFFSET}?)?")
    return f"IF({is_parseable}, try_cast(replace(left(trim({text}), 10), '/', '-') AS date), NULL)"


def normalize_timestamp_text(text: str, formats: Sequence[str]) -> str:
    """Rewrite text as a standard UTC timestamp if default parsing fails but one of `formats` matches."""
    parse_exprs = []
    for pattern in formats:
        has_zone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
        suffix, zoned_pattern = ("", pattern) if has_zone else (" Z", f"{pattern} X")
        parse_exprs.append(
            f"unix_micros(try_to_timestamp(trim({text}) || '{suffix}', {quoted(zoned_pattern)}))"
        )
    utc = f"timestampadd(MICROSECOND, coalesce({', '.join(parse_exprs)}), TIMESTAMP_NTZ '1970-01-01')"
    return f"IF({as_timestamp(text)} IS NULL, coalesce(string({utc}), {text}), {text})"


def as_integer(text: str, sql_type: str = "int") -> str:
    """Parse an integer that fits `sql_type`. Decimal notation such as `2.0` yields null."""
    is_parseable = _matches_pattern(text, r"[+-]?\d++")
    return f"IF({is_parseable}, try_cast({text} AS {sql_type}), NULL)"


def as_money(text: str) -> str:
    """Parse text directly to a decimal rounded to cents (half away from zero).

    For scientific notation, check the magnitude first: a decimal cast would expand `1e-999999999`.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, "[+-]?" + _DIGITS)} THEN {text}
        WHEN NOT {_matches_pattern(text, "[+-]?" + _DIGITS + _EXPONENT)} THEN NULL
        WHEN {magnitude} < 1e-3 THEN '0'
        WHEN {magnitude} < 1e11 THEN {text} END AS {MONEY})"""


def as_flag(text: str) -> str:
    """Parse a boolean, case-insensitively."""
    true_regex, false_regex = (f"(?i:{'|'.join(tokens)})" for tokens in (_TRUE, _FALSE))
    return f"CASE WHEN {_matches_pattern(text, true_regex)} THEN true WHEN {_matches_pattern(text, false_regex)} THEN false END"


def as_text(text: str) -> str:
    """Convert empty strings to null, leaving other text unchanged."""
    return f"IF({text} = '', NULL, {text})"


def is_non_positive(text: str) -> str:
    """Check whether the text is zero or a negative number before any rounding. Never null."""
    pattern = rf"(?:-{_DIGITS}|\+?{_ZERO}){_EXPONENT}?"
    # Fast path: skip the regex for text that starts with a nonzero digit, as nearly all values do.
    return f"coalesce({text} < '1' AND {_matches_pattern(text, pattern)}, false)"


_PARSERS_BY_TYPE = {
    "string": as_text,
    "int": as_integer,
    "date": as_date,
    "timestamp": as_timestamp,
    "boolean": as_flag,
    MONEY: as_money,
}


def is_missing(field: Field) -> str:
    """Check whether the raw value is missing. Space-only values are missing except in free text."""
    if field.identifier:
        return f"{field.name} IS NULL"
    text = f"trim({field.name})" if field.parsed else field.name
    return f"coalesce({text}, '') = ''"


def feed_value(field: Field, text: str) -> str:
    """Convert a field's text from a source file to its raw feed value."""
    return as_integer(text, field.type) if field.identifier else as_text(text)


def typed_value(field: Field) -> str:
    """Parse the field's raw feed column to its schema type, using any default for missing values."""
    if field.identifier:
        return field.name
    value = _PARSERS_BY_TYPE[field.type](field.name)
    return (
        f"IF({is_missing(field)}, {field.default}, {value})" if field.default else value
    )
