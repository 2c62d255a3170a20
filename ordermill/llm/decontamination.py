"""Detects and removes benchmark passages by streaming the corpus through a suffix automaton."""

import re
import string
from collections.abc import Iterable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.columns import (
    count_shards,
    wrap_with_key,
    sanitize_text,
    text_udf,
    unwrap_keyed_rows,
)
from ordermill.llm.spans import SPANS_TYPE, merge_spans, to_span_lists, remove_spans
from ordermill.llm.suffix_automaton import SuffixAutomaton
from ordermill.llm.window_screen import build_window_prefilter
from ordermill.llm.words import Words, encode_utf8
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize, materialized

AUTOMATON_BYTES = (
    2 << 20
)  # Benchmark text per automaton; memory use is about 100 times this.
_BLOCK_RATIO = (
    8  # Ratio of scanned text to indexed text; amortizes building the automaton.
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_WORD = re.compile(b"[%s]+" % _WORD_BYTES)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "hit_spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "contaminated": pa.bool_(),
        "cut_text": pa.string(),
    }
)
_HITS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int64(),
        "longest": pa.int64(),
        "spans": SPANS_TYPE,
        "items": pa.list_(pa.string()),
    }
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int,
    max_coverage: float,
    automaton_bytes: int = AUTOMATON_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match every document against the `item_id` and `text` rows of `benchmark`.

    A-Z are lowercased and ASCII punctuation separates words. A word is a hit if it is part of a
    sequence matching `window` consecutive words of an item, or an entire shorter item. Adds:

    - `n_words`, `n_hit`, and `hit_spans` as word offsets from `start` to `end` (exclusive).
    - `longest_match`: the length in words of the longest match with a single item, or 0.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `contaminated`: true if there are hits and they cover at least `max_coverage` of the words.
    - `cut_text`: the original text with the matched words removed; null if there are no hits.

    A benchmark of up to `automaton_bytes` takes one pass and no shuffle. A larger one is split into
    shards of about that size, and the corpus is read twice regardless of the shard count. Each task
    builds the automaton for one shard and scans one block of the candidate texts that pass
    `build_window_prefilter`, so candidates are shuffled once per shard. The result is the same.

    Null and empty texts have no words, and such items match nothing. An item with a null id still
    matches but is omitted from `item_ids`. Duplicate rows are preserved, and document ids do not
    affect the result. Output columns overwrite input columns of the same name. An empty benchmark
    matches nothing, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    num_shards = count_shards(items, "text", automaton_bytes)
    threshold = Fraction(max_coverage).limit_denominator(10**6)
    keyed_docs = wrap_with_key(docs, id_col, text_col)
    text = sanitize_text(col("doc")[text_col])

    def build_overlap_col(automaton: SuffixAutomaton, *hit_cols: str) -> Column:
        return text_udf(partial(_compute_overlap, automaton, threshold), _OVERLAP_TYPE)(
            text, *hit_cols
        )

    if num_shards == 1:
        return unwrap_keyed_rows(
            keyed_docs,
            build_overlap_col(_build_automaton(items.distinct().collect(), window)),
        )
    prefilter = build_window_prefilter(
        items, _tokenize_batch, window, num_shards * automaton_bytes
    )
    filtered_docs = keyed_docs.where(prefilter(text)).select(
        "id", "variant", text.alias("text")
    )
    with materialized(filtered_docs.distinct()) as candidates:
        num_blocks = count_shards(candidates, "text", _BLOCK_RATIO * automaton_bytes)
        doc_hits = aggregate(
            _find_hits_by_partition(
                items.distinct(), num_shards, candidates, num_blocks, window
            ),
            ["id", "variant"],
            "max(longest) AS longest",
            "flatten(collect_list(spans)) AS spans",
            "flatten(collect_list(items)) AS items",
        )
        joined = lookup_join(
            keyed_docs, materialize(doc_hits, free_shuffles=True), ["id", "variant"]
        )
    return unwrap_keyed_rows(
        joined,
        build_overlap_col(_build_automaton([], window), "longest", "spans", "items"),
    )


def _find_hits_by_partition(
    items: DataFrame,
    num_shards: int,
    candidates: DataFrame,
    num_blocks: int,
    window: int,
) -> DataFrame:
    """Scan every (benchmark shard, candidate block) pair; return a row per matching shard and doc."""

    def hash_to_bucket(num_buckets: int, *key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1).cast("long")))

    def scan_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return _HITS_SCHEMA.empty_table()
        automaton = _build_automaton(
            zip(shard["item_id"].to_pylist(), shard["text"].to_pylist()), window
        )
        hits = []
        for doc in block.select(["id", "variant", "text"]).to_pylist():
            longest, spans, item_ids = automaton.scan(
                _tokenize(doc.pop("text").encode())
            )
            if spans:
                hits.append(
                    {
                        **doc,
                        "longest": longest,
                        "spans": merge_spans(spans),
                        "items": [*item_ids],
                    }
                )
        return pa.Table.from_pylist(hits, _HITS_SCHEMA)

    items = items.withColumns(
        {
            "part": hash_to_bucket(num_shards, "item_id", "text"),
            "block": explode_buckets(num_blocks),
        }
    )
    texts = candidates.withColumns(
        {
            "part": explode_buckets(num_shards),
            "block": hash_to_bucket(num_blocks, "id", "variant"),
        }
    )
    cogrouped = items.groupBy("part", "block").cogroup(texts.groupBy("part", "block"))
    return cogrouped.applyInArrow(scan_block, from_arrow_schema(_HITS_SCHEMA))


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window: int
) -> SuffixAutomaton:
    return SuffixAutomaton(
        [(item_id, _tokenize(text.encode())) for item_id, text in items], window
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _tokenize_batch(texts: pa.Array) -> Words:
    return Words([text.translate(_NORMALIZATION_TABLE) for text in encode_utf8(texts)])


def _compute_overlap(
    automaton: SuffixAutomaton,
    max_coverage: Fraction,
    texts: pa.Array,
    *hit_arrays: pa.Array,
) -> pa.Array:
    """Compute each text's overlap, merging in any precomputed hits from the benchmark shards."""
    prior_hits = [(0, [], [])] * len(texts)
    if hit_arrays:
        prior_hits = zip(
            hit_arrays[0].to_pylist(),
            to_span_lists(hit_arrays[1]),
            hit_arrays[2].to_pylist(),
        )
    overlaps = []
    for text, (prior_longest, prior_spans, prior_item_ids) in zip(
        encode_utf8(texts), prior_hits
    ):
        words = _tokenize(text)
        longest, spans, item_ids = automaton.scan(words)
        spans = merge_spans(spans + prior_spans)
        num_hits = sum(end - start for start, end in spans)
        cleaned_text = (
            remove_spans(text, [word.start() for word in _WORD.finditer(text)], spans)
            if num_hits
            else None
        )
        overlaps.append(
            {
                "n_words": len(words),
                "n_hit": num_hits,
                "longest_match": max(longest, prior_longest or 0),
                "hit_spans": spans,
                "item_ids": sorted(item_ids.union(prior_item_ids or ()) - {None}),
                "contaminated": num_hits > 0 and num_hits >= max_coverage * len(words),
                "cut_text": cleaned_text,
            }
        )
    return pa.array(overlaps, _OVERLAP_TYPE)
