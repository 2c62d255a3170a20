"""SQL string expressions for emails, names and fixed-width codes."""

import string

# Matches a valid email after lowercasing.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"

# Unicode whitespace (highest code point U+3000) and the separators U+001C to U+001F.
_WHITE_SPACE = "".join(
    f"\\u{code:04x}" for code in range(0x3001) if chr(code).isspace()
)


def quoted(text: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_array(values: list[str]) -> str:
    """Build a SQL array literal from Python strings."""
    return f"array({', '.join(map(quoted, values))})"


def normalized_email(email: str) -> str:
    """Lowercase an email and trim all surrounding Unicode whitespace."""
    return f"btrim(lower({email}), '{_WHITE_SPACE}')"


def is_valid_email(email: str) -> str:
    """Check whether a normalized email is well formed. Never null."""
    return rf"coalesce({email} RLIKE r'^{EMAIL_PATTERN}\z', false)"


def name_key(name: str) -> str:
    """Remove spaces from a name and lowercase its ASCII letters, leaving other letters unchanged."""
    return f"translate({name}, '{string.ascii_uppercase} ', '{string.ascii_lowercase}')"


def code_length(code: str) -> str:
    """Compute a code's length for a fixed-width column, excluding trailing spaces."""
    return f"length(rtrim({code}))"


def fixed_width(code: str, width: int | str) -> str:
    """Pad or trim trailing spaces to exactly `width` characters. Assumes the code fits."""
    return f"rpad({code}, {width}, ' ')"
