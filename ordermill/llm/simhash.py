"""Near-duplicate detection using SimHash and a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pair co-occurrences are counted across these
lists, and the exact distance is computed only for candidate pairs with enough matching bytes.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from ordermill.llm.columns import (
    document_key,
    wrap_with_key,
    quoted_col,
    sanitize_text,
    text_udf,
)
from ordermill.llm.words import Words, encode_utf8, offsets, concat_ranges
from ordermill.operators.components import connected_components
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize, materialized

SEED = 42
BLOCK_SIZE = 8192

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_SHARD_KEYS = ["positions", "bytes"]
_TILE_KEYS = [*_SHARD_KEYS, "low", "high"]
_ENTRY_COLUMNS = [*_TILE_KEYS, "block", "fingerprint"]
_SPARSE_TILE_THRESHOLD = (
    256  # Largest tile size for which enumerating candidate pairs is cheap.
)
_ENTRIES_PER_BATCH = 1024


def simhash(text: str | Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. ASCII letters
    are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than a shingle is treated as one shingle, and text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words([text.lower() for text in encode_utf8(texts)])
        shingle_sizes = np.minimum(words.counts, shingle_words)
        shingle_counts = words.counts - shingle_sizes + (shingle_sizes > 0)
        starts = concat_ranges(words.firsts[:-1], shingle_counts)
        shingles = words.phrases(
            starts, starts + np.repeat(shingle_sizes, shingle_counts)
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
        )

    return text_udf(compute_fingerprints, pa.int64())(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int,
    max_distance: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per input row with `doc_id`, its `simhash` as `fingerprint`, and `component_id`
    (the smallest ID in the group, or null if all IDs are null). Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and a shared ID does
    not link rows. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    component_ids = aggregate(members, ["component"], "min(doc_id) AS component_id")
    return lookup_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int,
    max_distance: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by row hashes.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    canonical_keys = aggregate(
        members, ["component"], "min(struct(id, variant)) AS first"
    )
    dedup_window = Window.partitionBy("id", "variant").orderBy(
        xxhash64(col("doc").cast("string"))
    )
    return (
        wrap_with_key(docs, id_col, text_col)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(canonical_keys.select("first.*"), ["id", "variant"], "left_semi")
        .select("doc.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's keys, `fingerprint` and `component` (a representative fingerprint)."""
    fingerprinted_docs = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        *document_key(id_col, text_col),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    with materialized(fingerprinted_docs) as fingerprints:
        components = connected_components(
            find_near_duplicate_edges(fingerprints, max_distance)
        )
        labels = components.selectExpr("node AS fingerprint", "component")
        labelled_docs = lookup_join(fingerprints, labels, ["fingerprint"])
        return materialize(
            labelled_docs.withColumn("component", coalesce("component", "fingerprint"))
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return `fingerprint` edges `(a, b)` with the same connectivity as all near-duplicate pairs.

    A single-byte posting list holds 1/256 of the corpus, so the index is sharded by the first
    `key_bytes` bytes in which a pair matches. By default, `_build_sharded_index` picks the key
    size. Oversized shards are split into blocks of about `block_size`, and each pair of blocks is
    processed as a separate tile. Neither setting changes the resulting components. Fingerprints
    are deduplicated before indexing.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("A shared byte is only guaranteed for distances from 0 to 7.")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    tiles = (
        _build_sharded_index(distinct_fingerprints, max_distance, block_size, key_bytes)
        .withColumn("block", expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_ENTRY_COLUMNS)
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            is_dense = (
                len(rows) > _SPARSE_TILE_THRESHOLD and len(_find_tile_starts(rows)) == 1
            )
            roots = (_cluster_dense_tile if is_dense else _cluster_sparse_tiles)(
                rows, max_distance
            )
            is_non_root = roots != np.arange(len(rows))
            yield pa.record_batch(
                [rows[roots[is_non_root], -1], rows[is_non_root, -1]], ["a", "b"]
            )

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_ENTRY_COLUMNS)
    return sorted_tiles.mapInArrow(find_partition_edges, "a long, b long").distinct()


def _build_sharded_index(
    fingerprints: DataFrame, max_distance: int, block_size: int, key_bytes: int | None
) -> DataFrame:
    """Return one row per (fingerprint, shard), with the number of `blocks` the shard needs.

    Unless `key_bytes` is set, the initial key size is chosen so that uniformly distributed
    fingerprints produce sparse shards. The key then grows while tiling clusters of near duplicates
    would more than double the number of index entries.
    """
    num_fingerprints = fingerprints.count()
    max_key_size = 8 - max_distance
    min_key_size = key_bytes or max(
        2, math.ceil(math.log(1 + 2 * num_fingerprints / _SPARSE_TILE_THRESHOLD, 256))
    )
    for key_size in range(min(min_key_size, max_key_size), max_key_size + 1):
        masks = [
            int.from_bytes(
                bytes(255 * (n in key_positions) for n in range(8)),
                "little",
                signed=True,
            )
            for key_positions in combinations(range(max_distance + key_size), key_size)
        ]
        entries = fingerprints.select(
            "fingerprint", explode(lit(masks).cast("array<long>")).alias("positions")
        ).withColumn("bytes", expr("fingerprint & positions"))
        blocks_expr = f"ceil(count(*) / {block_size}) AS blocks"
        oversized_shards = materialize(
            aggregate(entries, _SHARD_KEYS, "count(*) AS n", blocks_expr).filter(
                "blocks > 1"
            )
        )
        num_extra_entries = oversized_shards.selectExpr(
            "coalesce(sum(double(n) * (blocks - 1)), 0)"
        ).first()[0]
        if key_bytes or num_extra_entries <= num_fingerprints * len(masks):
            break
    return lookup_join(entries, oversized_shards, _SHARD_KEYS).fillna({"blocks": 1})


def _find_tile_starts(rows: np.ndarray) -> np.ndarray:
    key_changed = (rows[1:, : len(_TILE_KEYS)] != rows[:-1, : len(_TILE_KEYS)]).any(
        axis=1
    )
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted index entries into arrays holding one dense tile or several sparse tiles."""
    buffer = np.empty((0, len(_ENTRY_COLUMNS)), np.int64)
    for batch in batches:
        buffer = np.vstack(
            [buffer, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        starts = _find_tile_starts(buffer)
        is_dense = np.diff(starts, append=len(buffer)) > _SPARSE_TILE_THRESHOLD
        is_boundary = (
            is_dense[:-1] | is_dense[1:] | (np.diff(starts // _ENTRIES_PER_BATCH) > 0)
        )
        *complete_batches, buffer = np.split(buffer, starts[1:][is_boundary])
        yield from complete_batches
    if len(buffer):
        yield buffer


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)


def _get_remaining_positions(
    rows: np.ndarray, max_distance: int
) -> tuple[np.ndarray, int]:
    """Return a mask of the byte positions after each entry's key, and how many must match."""
    key_mask = _to_byte_matrix(rows[:, 0]) > 0
    # Key bytes are known to match. If no further match is needed, leave the last one to be counted.
    known_matches = min(int(key_mask[0].sum()), 7 - max_distance)
    return (
        np.cumsum(key_mask, axis=1) - key_mask >= known_matches,
        8 - max_distance - known_matches,
    )


def _cluster_sparse_tiles(rows: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each entry's component root for small tiles, processing all posting lists at once."""
    starts = _find_tile_starts(rows)
    fingerprints = rows[:, -1].astype(np.uint64)
    tile_ids = np.repeat(starts, np.diff(starts, append=len(rows)))
    position_mask, min_matches = _get_remaining_positions(rows, max_distance)
    entries, positions = np.nonzero(position_mask)

    terms = (tile_ids[entries] * 8 + positions) * 256 + _to_byte_matrix(fingerprints)[
        entries, positions
    ]
    postings = entries[np.argsort(terms, kind="stable")]
    _, list_sizes = np.unique(terms, return_counts=True)
    next_indices = np.arange(1, len(postings) + 1)
    pair_counts = np.repeat(offsets(list_sizes)[1:], list_sizes) - next_indices
    pair_keys = (
        np.repeat(postings, pair_counts) * len(rows)
        + postings[concat_ranges(next_indices, pair_counts)]
    )
    unique_pairs, match_counts = np.unique(pair_keys, return_counts=True)

    src, dst = np.divmod(unique_pairs[match_counts >= min_matches], len(rows))
    within_distance = (
        np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
    )
    return _find_component_roots(len(rows), src[within_distance], dst[within_distance])


def _cluster_dense_tile(rows: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each entry's component root for one large tile, using memory linear in the tile size.

    The low block's posting lists are stored as rows of an indicator matrix. Each high-block entry
    sums the rows for its own bytes, so the full list of candidate pairs is never materialized.
    """
    low, high, block = rows[:, len(_SHARD_KEYS) : -1].T
    fingerprints = rows[:, -1].astype(np.uint64)
    num_indexed = np.count_nonzero(block == low)
    position_mask, min_matches = _get_remaining_positions(rows[:1], max_distance)
    terms = (256 * np.arange(8) + _to_byte_matrix(fingerprints))[:, position_mask[0]]
    postings = np.zeros((8 * 256, num_indexed), np.uint8)
    postings[terms[:num_indexed], np.arange(num_indexed)[:, None]] = 1

    roots = np.arange(len(rows), dtype=np.int32)
    for entry in np.flatnonzero(block == high).tolist():
        end = min(entry, num_indexed)
        match_counts = postings[terms[entry], :end].sum(axis=0, dtype=np.uint8)
        candidates = np.flatnonzero(match_counts >= min_matches)
        matched_roots = roots[
            candidates[
                np.bitwise_count(fingerprints[candidates] ^ fingerprints[entry])
                <= max_distance
            ]
        ]
        if len(matched_roots):
            roots[entry] = root = matched_roots.min()
            for other_root in set(matched_roots[matched_roots != root].tolist()):
                roots[roots == other_root] = root
    return roots


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node to the smallest in its component, so dense groups need one edge per member."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
