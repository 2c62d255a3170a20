"""Simple tree matching (Yang, 1991), exact for trees of any width and depth."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from ordermill.llm.dom import Node

_INITIAL_SLACK = (
    32  # In nodes. The band widens from here until the result is provably optimal.
)
_SCORE_CACHE_SIZE = 1 << 20  # Evicted scores are recomputed on demand.


@dataclass(eq=False)
class _Shape:
    """An interned subtree structure. Structurally identical subtrees share one instance."""

    label: str
    children: tuple["_Shape", ...]
    size: int


# A coroutine that yields two shapes and receives their score, avoiding recursion on deep trees.
# Returns the number of matched nodes and the index pairs of the matched siblings.
_Search = Generator[tuple[_Shape, _Shape], int, tuple[int, list[tuple[int, int]]]]


def match_trees(first: Node, second: Node) -> list[tuple[Node, Node]]:
    """Return a maximum matching of same-label nodes that preserves ancestry and sibling order.

    Structurally identical subtrees are matched without a search and share cached scores.
    Ties are broken in favour of the earliest siblings.
    """
    if first.label != second.label:
        return []
    shapes = _compute_shapes(first, second)
    score_cache = {}
    pairs, stack = [], [(first, second)]
    while stack:
        pairs.append(pair := stack.pop())
        left, right = (
            [child for child in node.children if child in shapes] for node in pair
        )
        if left and right:
            alignment = _run_search(
                _pair_children(shapes[pair[0]], shapes[pair[1]]), score_cache
            )
            stack.extend(
                (left[row], right[column]) for row, column in reversed(alignment)
            )
    return pairs


def _compute_shapes(first: Node, second: Node) -> dict[Node, _Shape]:
    """Compute the shape of each node whose label path is in both trees; other nodes cannot match."""
    groups = [([first], [second])]
    for group in groups:
        left, right = map(_children_by_label, group)
        groups.extend((left[label], right[label]) for label in right if label in left)
    shapes, interned = {}, {}
    for node in (node for left, right in reversed(groups) for node in left + right):
        children = tuple(shapes[child] for child in node.children if child in shapes)
        if (key := (node.label, children)) not in interned:
            interned[key] = _Shape(*key, 1 + sum(child.size for child in children))
        shapes[node] = interned[key]
    return shapes


def _children_by_label(nodes: list[Node]) -> dict[str, list[Node]]:
    children = defaultdict(list)
    for child in (child for node in nodes for child in node.children):
        children[child.label].append(child)
    return children


def _run_search(
    search: _Search, score_cache: dict[tuple[_Shape, _Shape], int]
) -> list[tuple[int, int]]:
    """Run a search and its subsearches on an explicit stack, and return the matched index pairs."""
    stack, score = [], None
    while True:
        try:
            pair = search.send(score)
        except StopIteration as stop:
            n_matched, alignment = stop.value
            if not stack:
                return alignment
            if len(score_cache) >= _SCORE_CACHE_SIZE:
                score_cache.clear()
            search, pair = stack.pop()
            score = score_cache[pair] = 1 + n_matched
        else:
            if (score := score_cache.get(pair)) is None:
                stack.append((search, pair))
                search = _pair_children(*pair)


def _pair_children(first: _Shape, second: _Shape) -> _Search:
    """Find the optimal alignment of two shapes' children using a widening band (Ukkonen, 1985)."""
    is_identical = [
        child is other for child, other in zip(first.children, second.children)
    ]
    prefix_length = [*is_identical, False].index(False)
    left = first.children[prefix_length:]
    right = second.children[prefix_length:]
    prefix_score = sum(child.size for child in first.children[:prefix_length])
    upper_bound = min(first.size, second.size) - 1 - prefix_score
    n_matched, alignment, slack = 0, [], 0
    while upper_bound - n_matched > slack:
        slack = min(upper_bound - n_matched, 4 * slack or _INITIAL_SLACK)
        n_matched, alignment = yield from _match_in_band(left, right, slack)
    shifted = [
        (prefix_length + row, prefix_length + column) for row, column in alignment
    ]
    return prefix_score + n_matched, [
        *zip(range(prefix_length), range(prefix_length)),
        *shifted,
    ]


def _match_in_band(
    left: Sequence[_Shape], right: Sequence[_Shape], slack: int
) -> _Search:
    """Find the optimal alignment, provided it leaves at most `slack` nodes of the smaller side unmatched.

    Sibling pairs outside that band are not compared.
    """
    *left_starts, left_size = accumulate((shape.size for shape in left), initial=0)
    *right_starts, right_size = accumulate((shape.size for shape in right), initial=0)
    lookbehind = slack + max(left_size - right_size, 0)
    lookahead = slack + max(right_size - left_size, 0)
    unique_shapes = list(dict.fromkeys(right))
    shape_ids = {unique_shape: i for i, unique_shape in enumerate(unique_shapes)}
    column_shape_ids = np.array([shape_ids[shape] for shape in right])
    scores = np.zeros(len(unique_shapes), np.int64)
    best_scores = np.zeros(len(right) + 1, np.int64)
    steps, high = [], 0
    for shape, start in zip(left, left_starts):
        low = bisect_left(right_starts, start - lookbehind)
        prev_high = high
        high = bisect_right(right_starts, start + lookahead)
        best_scores[prev_high : high + 1] = best_scores[prev_high]
        band = column_shape_ids[low:high]
        dp_row = best_scores[low : high + 1]
        for i in np.bincount(band).nonzero()[0].tolist():
            scores[i] = (
                (yield shape, unique_shapes[i])
                if unique_shapes[i].label == shape.label
                else 0
            )
        match_scores = dp_row[:-1] + scores[band]
        match_improves = match_scores > dp_row[1:]
        dp_row[1:] = np.maximum.accumulate(np.maximum(match_scores, dp_row[1:]))
        steps.append(
            (low, _pack_bits(dp_row[1:] > dp_row[:-1]), _pack_bits(match_improves))
        )
    return int(best_scores[high]), _trace_back(steps, len(right))


def _trace_back(steps: list[tuple[int, int, int]], end: int) -> list[tuple[int, int]]:
    """Reconstruct the matched index pairs from the dynamic programming steps.

    Each step holds a row's first column and two bitmasks: the columns where the best score
    increases, and those where a match improves on the previous row.
    """
    alignment = []
    for row, (low, increase_mask, match_mask) in reversed(list(enumerate(steps))):
        if end > low:
            end = low + (increase_mask & ((1 << (end - low)) - 1)).bit_length()
            if end > low and (match_mask >> (end - low - 1)) & 1:
                end -= 1
                alignment.append((row, end))
    return alignment[::-1]


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
