"""Fallback parser for JSON objects that exceed Spark's limits on names, numbers and nesting."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines of up to this many characters cannot exceed any of Spark's parser limits.
SAFE_LENGTH = 1000

_PLAIN = r'[^"\\\x00-\x1f]*'
_TOKEN = re.compile(
    rf'(?P<text>"{_PLAIN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_PLAIN})*")'
    r"|(?P<value>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[^ \t\r\n]"
)

# Allowed next tokens, keyed by (innermost open bracket, previous token).
_VALUES = {"value", "{", "["}
_ALLOWED_NEXT_TOKENS = {
    (None, None): {"{"},
    (None, "value"): set(),
    ("{", "{"): {"key", "}"},
    ("{", "key"): {":"},
    ("{", ":"): _VALUES,
    ("{", "value"): {",", "}"},
    ("{", ","): {"key"},
    ("[", "["): _VALUES | {"]"},
    ("[", "value"): {",", "]"},
    ("[", ","): _VALUES,
}


def top_level_fields(line: str) -> dict[str, str | None] | None:
    """Return a line's top-level fields, or None unless it is exactly one standard JSON object.

    Strings are decoded and numbers keep their original text; nulls, arrays and objects map to None.
    """
    fields = {}
    brackets = [None]
    previous = None
    key = None
    for token in _TOKEN.finditer(line):
        allowed = _ALLOWED_NEXT_TOKENS[brackets[-1], previous]
        kind = token.lastgroup or token[0]
        if kind == "text":
            kind = "key" if "key" in allowed else "value"
        if kind not in allowed:
            return None
        if len(brackets) == 2 and kind == "key":
            fields[key := _decoded(token[0])] = None
        elif len(brackets) == 2 and kind == "value" and token[0] != "null":
            fields[key] = _decoded(token[0])
        elif kind in ("{", "["):
            brackets.append(kind)
        elif kind in ("}", "]"):
            brackets.pop()
            kind = "value"
        previous = kind
    return fields if (brackets[-1], previous) == (None, "value") else None


def fields_of_lines(lines: pa.Array) -> pa.Array:
    """Apply `top_level_fields` to each non-null line."""
    parsed = [
        line and top_level_fields(line) for line in lines.to_numpy(zero_copy_only=False)
    ]
    return pa.array(parsed, pa.map_(pa.string(), pa.string()))


def _decoded(token: str) -> str:
    return (
        json.loads(token).encode(errors="replace").decode()
        if token[0] == '"'
        else token
    )
