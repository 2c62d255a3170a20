"""Removes duplicate substrings using prefix-partitioned suffix trees.

As in ERA (Mansour et al., VLDB 2011), the corpus's suffix tree is partitioned into subtrees by
prefixes that are extended until their suffixes fit in memory. Each task builds some of the subtrees.
See `suffix_trees` for which suffixes are indexed and how duplicates are detected in a subtree.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, struct

from ordermill.llm.columns import (
    SLICE_BYTES,
    count_shards,
    document_key,
    wrap_with_key,
    iter_slices,
    struct_array,
    sanitize_text,
    text_udf,
    unwrap_keyed_rows,
)
from ordermill.llm.spans import SPANS_TYPE, merge_spans, to_span_lists, remove_spans
from ordermill.llm.suffix_trees import (
    ANCHOR_WORDS,
    LEAF,
    Anchors,
    find_anchors,
    find_repeated_windows,
)
from ordermill.llm.words import Words, encode_utf8, offsets, concat_ranges
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize, materialized

Batches = Iterator[pa.RecordBatch]

GROUP_BYTES = 4 << 20

_SHUFFLE_BLOCK_BYTES = (
    4 << 20
)  # Text per slice; a slice's leaves are compressed together per group.
_COUNTERS_PER_GROUP = 16
_MIN_COUNTERS = 4096
_HOT_PREFIX_SHARE = 0.25  # Fraction of the average number of suffixes per group.
_MOST_LISTED = (
    1 << 20
)  # Maximum hot counters per prefix length; they take 8 MB in every task.
_BUFFER_SIZE_FACTOR = (
    6  # Leaves overlap, so they fill about half of a buffer this size.
)

_TRIMMED_TYPE = pa.struct(
    {
        "kept_text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": SPANS_TYPE,
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window: int,
    group_bytes: int = GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document
    id, then by position, and are evaluated against the original input. Adds these columns:

    - `kept_text`: the text with the duplicate words removed, otherwise unchanged.
    - `n_words` and `n_removed`.
    - `repeats`: the maximal removed spans, as word offsets [`start`, `end`).

    A task buffers the suffixes of about `group_bytes` of text at a time; this does not affect the
    result. Null and empty texts have no words and an empty `kept_text`. Rows with the same id and
    text count as one document and get the same result. Null ids sort last, and different texts with
    the same id are ordered by hash. Existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    if not 1 <= window < 2**14:
        raise ValueError("The window must have between 1 and 16,383 words.")
    corpus = docs.select(
        *document_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )
    partitioner = _build_prefix_partitioner(
        corpus, window, count_shards(corpus, "text", group_bytes)
    )
    search_subtree = _make_subtree_search(window, _BUFFER_SIZE_FACTOR * group_bytes)
    spans = (
        corpus.mapInArrow(
            partial(_build_shuffle_blocks, partitioner),
            "group long, leaves binary, text binary",
        )
        .groupBy("group")
        .applyInArrow(search_subtree, "id long, variant long, start long, end long")
    )
    # The span set is bounded by the document's length, regardless of how many duplicate rows it has.
    spans_by_doc = (
        materialize(spans, free_shuffles=True)
        .groupBy("id", "variant")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    joined = lookup_join(
        wrap_with_key(docs, id_col, text_col), spans_by_doc, ["id", "variant"]
    )
    return unwrap_keyed_rows(
        joined,
        text_udf(_trim, _TRIMMED_TYPE)(sanitize_text(col("doc")[text_col]), "spans"),
    )


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns each suffix to a group by its shortest prefix that is not a hot key.

    Prefixes are hashed into `counters` buckets, so each count is an upper bound. `crowded[n]` holds
    the sorted indices of the hot counters for prefixes of `n + 1` words. `least_words` is the
    minimum prefix length.
    """

    window: int
    groups: int
    counters: int
    least_words: int
    crowded: dict[int, np.ndarray]

    def groups_of(self, anchors: Anchors) -> np.ndarray:
        """Return the group id of each anchor's suffix, or -1 if its longest prefix is still hot."""
        group_ids = np.full(len(anchors.positions), -1)
        unassigned = np.arange(len(group_ids))
        for level in range(self.least_words - 1, len(anchors.prefixes)):
            counter_ids = _get_counter_indices(
                anchors.prefixes[level][unassigned], self.counters
            )
            hot_ids = self.crowded.get(level, [])
            not_hot = np.searchsorted(hot_ids, counter_ids) == np.searchsorted(
                hot_ids, counter_ids, "right"
            )
            group_ids[unassigned[not_hot]] = counter_ids[not_hot] % self.groups
            unassigned = unassigned[~not_hot]
        return group_ids


def _get_counter_indices(prefix_hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return (prefix_hashes % np.uint64(n_counters)).view(np.int64)


def _build_prefix_partitioner(
    corpus: DataFrame, window: int, groups: int
) -> _PrefixPartitioner:
    """Count prefixes of every length in one pass and build a partitioner from the counts."""
    n_counters = max(_MIN_COUNTERS, _COUNTERS_PER_GROUP * groups)

    def count_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], SLICE_BYTES):
                anchors = find_anchors(Words(encode_utf8(batch["text"][rows])), window)
                for level, hashes in enumerate(anchors.prefixes):
                    counter_ids, counts = np.unique(
                        _get_counter_indices(hashes, n_counters), return_counts=True
                    )
                    levels = np.full(len(counter_ids), level)
                    yield pa.record_batch(
                        [levels, counter_ids, counts], ["level", "counter", "n"]
                    )

    prefix_counts = (
        corpus.select("text")
        .mapInArrow(count_prefixes, "level long, counter long, n long")
        .groupBy("level", "counter")
        .agg(F.sum("n").alias("n"))
    )
    with materialized(prefix_counts) as materialized_counts:
        return _build_partitioner_from_counts(
            materialized_counts, window, groups, n_counters
        )


def _build_partitioner_from_counts(
    counts: DataFrame, window: int, groups: int, n_counters: int
) -> _PrefixPartitioner:
    """Build a partitioner that tracks at most `_MOST_LISTED` hot counters per prefix length.

    If a length exceeds that limit, all of its prefixes are extended. At the maximum length, only the
    hottest counters are tracked and the rest are not split across groups. In both cases, identical
    windows are still compared.
    """
    n_suffixes = counts.filter("level = 0").agg(F.sum("n")).first()[0] or 0
    hot_counts = counts.filter(col("n") > _HOT_PREFIX_SHARE * n_suffixes / groups)
    n_hot = dict(hot_counts.groupBy("level").count().collect())
    max_overflow_length = max(
        (level + 1 for level in n_hot if n_hot[level] > _MOST_LISTED), default=0
    )
    min_words = min(max_overflow_length + 1, ANCHOR_WORDS, window)

    def collect_hot_counters(level: int) -> np.ndarray:
        ranked = hot_counts.filter(col("level") == level).orderBy(desc("n"), "counter")
        return np.sort(
            ranked.limit(min(n_hot[level], _MOST_LISTED)).toArrow()["counter"]
        )

    hot_counters = {
        level: collect_hot_counters(level) for level in n_hot if level + 1 >= min_words
    }
    return _PrefixPartitioner(window, groups, n_counters, min_words, hot_counters)


def _leaves(
    words: Words, doc_keys: np.ndarray, partitioner: _PrefixPartitioner
) -> np.ndarray:
    """Return the leaves of a document batch as four array rows: group, start, anchor and end.

    To avoid skew, suffixes whose prefixes are all hot (e.g. a passage shared by most documents) are
    grouped by input partition id, so they are distributed like the input. Only the first occurrence
    of each of their windows is also routed by a hash of the full window, for global comparison.
    """
    window = partitioner.window
    anchors = find_anchors(words, window)
    group_ids = partitioner.groups_of(anchors)
    is_hot = group_ids < 0
    group_ids[is_hot] = TaskContext.get().partitionId() % partitioner.groups

    starts = concat_ranges(
        anchors.starts[is_hot], (anchors.ends - anchors.starts)[is_hot] - window + 1
    )
    ids, variants = doc_keys[:, np.searchsorted(words.firsts, starts, "right") - 1]
    starts_desc = starts[np.lexsort([variants, ids])[::-1]]
    first_occurrences = dict(
        zip(words.phrases(starts_desc, starts_desc + window), starts_desc.tolist())
    )
    first_starts = np.fromiter(first_occurrences.values(), np.int64)
    target_groups = (
        np.fromiter(map(zlib.crc32, first_occurrences), np.int64) % partitioner.groups
    )
    return np.hstack(
        [
            [group_ids, anchors.starts, anchors.positions, anchors.ends],
            [target_groups, first_starts, first_starts, first_starts + window],
        ]
    )


def _build_shuffle_blocks(partitioner: _PrefixPartitioner, batches: Batches) -> Batches:
    """Yield one row of compressed leaves per group and document slice."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], _SHUFFLE_BLOCK_BYTES)
    ):
        words = Words(encode_utf8(docs["text"]))
        doc_keys = np.array([docs["id"].to_numpy(), docs["variant"].to_numpy()])
        raw_leaves = _leaves(words, doc_keys, partitioner)
        group_ids, starts, anchors, ends = raw_leaves[
            :, np.argsort(raw_leaves[0], kind="stable")
        ]
        doc_indices = np.searchsorted(words.firsts, starts, "right") - 1
        fields = [
            *doc_keys[:, doc_indices],
            starts - words.firsts[doc_indices],
            anchors - starts,
            ends - starts,
        ]
        leaves = np.asarray(np.rec.fromarrays(fields, LEAF))
        phrases = list(words.phrases(starts, ends))
        unique_groups, group_starts = np.unique(group_ids, return_index=True)
        group_slices = list(map(slice, group_starts, [*group_starts[1:], None]))
        yield pa.record_batch(
            {
                "group": unique_groups,
                "leaves": pa.array(
                    [compress(leaves[s].tobytes()) for s in group_slices], pa.binary()
                ),
                "text": pa.array(
                    [compress(_join_phrases(phrases[s])) for s in group_slices],
                    pa.binary(),
                ),
            }
        )


def _join_phrases(phrases: Iterable[bytes]) -> bytes:
    return b" ".join([*phrases, b""])


def _make_subtree_search(
    window: int, buffer_bytes: int
) -> Callable[[Batches], Batches]:
    """Return a function that finds the duplicate word spans in one group's shuffle blocks.

    When the buffer exceeds `buffer_bytes`, it emits the spans found so far and evicts leaves that
    contain only duplicates. Memory use per window therefore stays bounded, even if the window occurs
    in every input partition or in any number of duplicate rows.
    """

    def search_subtree(batches: Batches) -> Batches:
        decompress = zstandard.ZstdDecompressor().decompress
        leaf_buffer = bytearray()
        text_buffer = bytearray()
        limit = buffer_bytes
        for batch in batches:
            for leaf_block, text_block in zip(
                encode_utf8(batch["leaves"]), encode_utf8(batch["text"])
            ):
                if len(text_buffer) > limit:
                    leaves = np.frombuffer(leaf_buffer, LEAF)
                    is_repeated = find_repeated_windows(leaves, text_buffer, window)
                    yield _build_repeated_spans(leaves, is_repeated, window)
                    _, unique_indices = np.unique(
                        leaves.view(f"S{LEAF.itemsize}"), return_index=True
                    )
                    retained = unique_indices[
                        (is_repeated.sum(axis=1) <= leaves["size"] - window)[
                            unique_indices
                        ]
                    ]
                    bounds = offsets(leaves["size"])
                    phrases = Words([bytes(text_buffer)]).phrases(
                        bounds[:-1][retained], bounds[1:][retained]
                    )
                    leaf_buffer = bytearray(leaves[retained].tobytes())
                    text_buffer = bytearray(_join_phrases(phrases))
                    limit = max(buffer_bytes, 2 * len(text_buffer))
                leaf_buffer += decompress(leaf_block)
                text_buffer += decompress(text_block)
        leaves = np.frombuffer(leaf_buffer, LEAF)
        yield _build_repeated_spans(
            leaves, find_repeated_windows(leaves, text_buffer, window), window
        )

    return search_subtree


def _build_repeated_spans(
    leaves: np.ndarray, is_repeated: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge each leaf's repeated windows into one word span, since they all overlap at its anchor."""
    has_repeats = is_repeated.any(axis=1)
    leaves = leaves[has_repeats]
    is_repeated = is_repeated[has_repeats]
    anchors = leaves["start"].astype(np.int64) + leaves["lead"]
    max_lead = is_repeated.shape[1] - 1 - is_repeated[:, ::-1].argmax(axis=1)
    return pa.record_batch(
        {
            "id": leaves["id"].copy(),
            "variant": leaves["variant"].copy(),
            "start": anchors - max_lead,
            "end": anchors - is_repeated.argmax(axis=1) + window,
        }
    )


def _trim(texts: pa.Array, spans: pa.Array) -> pa.Array:
    encoded_texts = encode_utf8(texts)
    words = Words(encoded_texts)
    merged_spans = [merge_spans(doc_spans) for doc_spans in to_span_lists(spans)]
    trimmed_texts = [
        remove_spans(text, words.starts_in(i), merged_spans[i])
        for i, text in enumerate(encoded_texts)
    ]
    return struct_array(
        kept_text=pa.array(trimmed_texts, pa.string()),
        n_words=words.counts,
        n_removed=[
            sum(end - start for start, end in doc_spans) for doc_spans in merged_spans
        ],
        repeats=pa.array(merged_spans, SPANS_TYPE),
    )
