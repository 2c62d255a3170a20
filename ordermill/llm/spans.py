"""Utilities for document spans, represented as half-open `[start, end)` ranges of word indices."""

from collections.abc import Iterable, Sequence

import pyarrow as pa

Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def to_span_lists(column: pa.Array) -> list[list[Span]]:
    """Convert a `SPANS_TYPE` column to Python lists. Nulls become empty lists."""
    spans = column.flatten()
    pairs = zip(*(spans.field(name).to_numpy().tolist() for name in ("start", "end")))
    sizes = column.value_lengths().fill_null(0).to_numpy().tolist()
    return [[next(pairs) for _ in range(size)] for size in sizes]


def remove_spans(text: bytes, word_starts: Sequence[int], spans: list[Span]) -> bytes:
    """Remove already merged spans and their trailing separators, leaving other text unchanged."""
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position : word_starts[start]])
        if end == len(word_starts):
            return b"".join(segments).rstrip()
        position = word_starts[end]
    return b"".join([*segments, text[position:]])
