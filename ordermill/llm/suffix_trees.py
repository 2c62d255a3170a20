"""Builds the leaves of a corpus's sparse suffix tree and finds repeated windows in a subtree.

Every window of words has an anchor: the start of its minimizer, the n-gram of `ANCHOR_WORDS` words
with the lowest hash. This depends only on the window's content, so identical windows have anchors at
the same offset, and the suffixes starting there share a deep internal node. Indexing only those
suffixes therefore misses no duplicates, although about `window / 2` adjacent windows share an anchor.

A leaf stores the words of all the windows it anchors. A subtree therefore needs no other text, and
it compares the actual words rather than their hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from ordermill.llm.words import (
    SPACE,
    Words,
    mixed,
    offsets,
    concat_ranges,
    sliding_argmin,
    split_at,
)

ANCHOR_WORDS = 4

# A leaf spans `size` words from word offset `start` in its document; the first `lead` precede the anchor.
LEAF = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("lead", "<i2"),
        ("size", "<i2"),
    ]
)


@dataclass(frozen=True)
class Anchors:
    """Anchor positions in a `Words` batch, with the word ranges [`starts`, `ends`) their windows cover.

    `prefixes[n]` holds the hash of the first `n + 1` words of each anchor's suffix.
    """

    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefixes: list[np.ndarray]


def find_anchors(words: Words, window: int) -> Anchors:
    """Find the anchor of every sequence of `window` words that lies within a single text."""
    prefix_hashes = [word_hashes := words.hashes()]
    for length in range(1, min(ANCHOR_WORDS, window)):
        prefix_hashes.append(
            mixed(prefix_hashes[-1][:-1] * np.uint64(31) + word_hashes[length:])
        )
    window_starts = concat_ranges(
        words.firsts[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchors = sliding_argmin(
        prefix_hashes[-1] >> np.uint64(32), window - len(prefix_hashes) + 1
    )[window_starts]
    first_indices = np.flatnonzero(np.diff(anchors, prepend=-1))
    positions = anchors[first_indices]
    starts = window_starts[first_indices]
    ends = starts + np.diff(first_indices, append=len(window_starts)) + window - 1
    return Anchors(
        positions, starts, ends, [hashes[positions] for hashes in prefix_hashes]
    )


class _CompactTrie:
    """A compact trie of word sequences, stored as leaf ranks and a longest common prefix (LCP) array.

    An internal node is a range of adjacent leaves whose LCP is at least the node's depth.
    """

    def __init__(
        self,
        data: np.ndarray,
        word_offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        """Index the word ranges [`starts`, `ends`), which must be disjoint and ascending."""
        strings = split_at(data, word_offsets[np.column_stack([starts, ends]).ravel()])
        order = pc.sort_indices(strings.take(np.arange(0, len(strings), 2))).to_numpy()
        self._ranks = np.argsort(order)
        starts, sizes = starts[order], (ends - starts)[order]

        take_words = split_at(data, word_offsets).take
        self._parting = np.zeros(len(order) + 1, np.int64)
        matching, depth = np.arange(1, len(order)), 0
        while len(
            matching := matching[
                np.minimum(sizes[matching - 1], sizes[matching]) > depth
            ]
        ):
            is_equal = pc.equal(
                take_words(starts[matching - 1] + depth),
                take_words(starts[matching] + depth),
            )
            matching = matching[is_equal.to_numpy(zero_copy_only=False)]
            depth += 1
            self._parting[matching] = depth

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least `depth` words deep."""
        return np.cumsum(self._parting < depth)[self._ranks]

    def parent_depths(self) -> np.ndarray:
        """Return the length in words of each leaf's longest common prefix with any other leaf."""
        return np.maximum(self._parting[:-1], self._parting[1:])[self._ranks]


def find_repeated_windows(leaves: np.ndarray, text: bytes, window: int) -> np.ndarray:
    """Build the subtree for `leaves` and flag the windows that duplicate an earlier one.

    `text` contains the leaves' words, each followed by a space. Leaves under a deep node match to
    the right of their anchors; a second trie, over their reversed left contexts, extends the matches
    to the left. Result entry `[leaf, n]` is for the window starting `n` words before the leaf's anchor.
    """
    min_depth = min(ANCHOR_WORDS, window)
    is_repeated = np.zeros((len(leaves), window - min_depth + 1), bool)
    data = np.frombuffer(text, np.uint8)
    word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    leaf_offsets = offsets(leaves["size"])
    anchors = leaf_offsets[:-1] + leaves["lead"]
    right_trie = _CompactTrie(data, word_offsets, anchors, leaf_offsets[1:])

    candidates = np.flatnonzero(right_trie.parent_depths() >= min_depth)[::-1]
    if not len(candidates):
        return is_repeated
    reversed_words = np.roll(data[::-1], -1), len(data) - word_offsets[::-1]
    left_trie = _CompactTrie(
        *reversed_words,
        leaf_offsets[-1] - anchors[candidates],
        leaf_offsets[-1] - leaf_offsets[candidates],
    )

    # Use a dense rank so that a suffix received twice is not flagged as a duplicate of itself.
    sort_keys = np.array(
        [leaves["start"] + leaves["lead"], leaves["variant"], leaves["id"]]
    )[:, candidates]
    order = np.lexsort(sort_keys)
    ranks = offsets((sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0))
    leads = leaves["lead"][candidates[order]]
    sizes = leaves["size"][candidates[order]]
    for lead in range(is_repeated.shape[1]):
        has_window = (leads >= lead) & (sizes - leads >= window - lead)
        selected = order[has_window]
        selected_ranks = ranks[has_window]
        right_ids = right_trie.nodes(window - lead)[candidates[selected]]
        left_ids = left_trie.nodes(lead)[selected]
        window_keys = right_ids * len(candidates) + left_ids
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_repeated[candidates[selected], lead] = (
            selected_ranks > selected_ranks[first_indices][inverse]
        )
    return is_repeated
