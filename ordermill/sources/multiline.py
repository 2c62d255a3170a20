"""Reassembles multiline CSV records whose quoted fields contain line breaks.

Whether a line ends inside a quoted field depends on whether it starts inside one, so each line is
a transition that sets, preserves or toggles the quote state. Transitions compose, which allows a
long file to be processed in chunks, whereas Spark's `multiLine` option reads it in a single task.
"""

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.operators.sequences import with_position
from ordermill.storage.scratch import materialize

CHUNK_LINES = 100_000

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_ENDS_IN_OPEN_QUOTE = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_END_STATE_FROM_UNQUOTED = rf"int(line_text RLIKE r'^\uFEFF?+{_ENDS_IN_OPEN_QUOTE}')"
_END_STATE_FROM_QUOTED = rf"""int(line_text RLIKE r'^{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_ENDS_IN_OPEN_QUOTE})')"""


def join_quoted_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Merge the numbered lines of each multiline record into one row with its first line number.

    A line whose quoted field is never closed is not merged, so it remains misquoted.
    """
    line_key = ["file_name", "file_line"]
    spans = aggregate(
        with_position(
            _find_quote_transitions(lines, chunk_lines), ["file_name"], ["file_line"]
        ),
        ["file_name", "(position + 1) div 2 AS record"],
        "sequence(min(file_line), max(file_line)) AS span",
    )
    record_lines = spans.selectExpr("file_name", "record", "explode(span) AS file_line")
    tagged_lines = materialize(lines.join(record_lines, line_key, "left"))
    merged_records = aggregate(
        tagged_lines.filter("record IS NOT NULL"),
        ["file_name", "batch_date", "record"],
        "min(file_line) AS file_line",
        r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY file_line) AS line_text",
    )
    return (
        tagged_lines.filter("record IS NULL").unionByName(merged_records).drop("record")
    )


def _find_quote_transitions(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Find the lines that start outside a quoted field and end inside one, or vice versa."""
    transitions = lines.filter("""contains(line_text, '"')""").selectExpr(
        "file_name",
        "file_line",
        f"file_line div {chunk_lines} AS chunk",
        f"{_END_STATE_FROM_UNQUOTED} AS from_outside",
        f"{_END_STATE_FROM_QUOTED} AS from_inside",
    )
    chunk_window = "PARTITION BY file_name, chunk ORDER BY file_line"
    cumulative_transitions = materialize(
        _compose_transitions(transitions, chunk_window)
    )
    chunk_transitions = aggregate(
        cumulative_transitions,
        ["file_name", "chunk"],
        "max_by(from_outside, file_line) AS from_outside",
        "max_by(from_inside, file_line) AS from_inside",
    )
    file_window = "PARTITION BY file_name ORDER BY chunk"
    entry_states = _compose_transitions(chunk_transitions, file_window).selectExpr(
        "file_name", "chunk", f"lag(from_outside, 1, 0) OVER ({file_window}) AS entry"
    )
    return (
        cumulative_transitions.join(entry_states, ["file_name", "chunk"])
        .selectExpr("*", "IF(entry = 1, from_inside, from_outside) AS inside")
        .selectExpr(
            "*", f"coalesce(lag(inside) OVER ({chunk_window}), entry) AS was_inside"
        )
        .filter("inside <> was_inside")
        .select("file_name", "file_line")
    )


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose transitions cumulatively, so both end states are relative to the window's start."""
    fixed_state = "IF(from_outside = from_inside, from_outside + flips, NULL)"
    return (
        transitions.selectExpr(
            "*", f"count_if(from_outside > from_inside) OVER ({window}) AS flips"
        )
        .selectExpr("*", f"last({fixed_state}, true) OVER ({window}) AS fixed")
        .selectExpr(
            *transitions.drop("from_outside", "from_inside").columns,
            "(coalesce(fixed, 0) + flips) % 2 AS from_outside",
            "(coalesce(fixed, 1) + flips) % 2 AS from_inside",
        )
    )
