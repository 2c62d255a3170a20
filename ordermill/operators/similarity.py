"""An exact edit-distance self-join whose per-row cost does not grow with block size."""

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize


def find_similar_pairs(df: DataFrame, max_edits: int) -> DataFrame:
    """Find all pairs of `(id, block, text)` rows in the same block within `max_edits` edits.

    Returns one row per pair: `id`, `other_id` (the higher ID), `text`, `other_text` and `edits`.

    A text is flagged `crowded` if its block has so many texts of the same length that pairwise
    comparison would cost more than generating its deletion variants. Two flagged texts are
    compared only if they share a variant. The few unflagged texts are compared with all texts of
    similar length in their block.
    """
    with_length_df = df.selectExpr("id", "block", "text", "length(text) AS size")
    length_groups = aggregate(
        with_length_df,
        ["block", "size"],
        f"count(*) > pow(size, {max_edits}) / 10 AS crowded",
    )
    texts = materialize(
        lookup_join(with_length_df, length_groups.filter("crowded"), ["block", "size"])
    )

    candidates = _candidates_by_length(texts, max_edits).unionByName(
        _candidates_by_deletion_variant(texts.filter("crowded"), max_edits)
    )
    return candidates.selectExpr(
        "least(id, other_id) AS id",
        "greatest(id, other_id) AS other_id",
        "IF(id < other_id, text, other_text) AS text",
        "IF(id < other_id, other_text, text) AS other_text",
        f"levenshtein(text, other_text, {max_edits}) AS edits",
    ).filter("edits >= 0")


def _candidates_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate candidate pairs of similar length where at least one text is not `crowded`."""
    lengths_expr = f"explode(sequence(size - {max_edits}, size + {max_edits})) AS size"
    probe_df = texts.filter("crowded IS NULL").selectExpr(
        "id", "text", "block", lengths_expr
    )
    other_df = texts.selectExpr(
        "id AS other_id", "text AS other_text", "block", "size", "crowded"
    )
    return (
        probe_df.hint("merge")
        .join(other_df, ["block", "size"])
        .filter("crowded OR id < other_id")
        .selectExpr("id", "other_id", "text", "other_text")
    )


def _candidates_by_deletion_variant(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate candidate pairs that match after deleting up to `max_edits` characters from each.

    There are no false negatives: for any pair within the edit distance, deleting the substituted
    and inserted characters gives a shared variant.
    """
    # Repartition before exploding, which multiplies the row count by several hundred.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = texts.repartition(num_partitions, "id")
    variants = partitioned_df.selectExpr(
        "id", "xxhash64(block) AS block", "text", "1 AS cut"
    )
    for _ in range(max_edits):
        # Delete left to right so each set of positions occurs once. Deleting past the end is a no-op.
        variants = variants.selectExpr(
            "id", "block", "text", "explode(sequence(cut, length(text) + 1)) AS cut"
        ).selectExpr("id", "block", "overlay(text, '', cut, 1) AS text", "cut")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    signatures = variants.selectExpr("xxhash64(block, text) AS signature", "id").hint(
        "merge"
    )
    pairs = (
        signatures.join(
            signatures.selectExpr("signature", "id AS other_id"), "signature"
        )
        .filter("id < other_id")
        .selectExpr("id", "other_id")
        .distinct()
    )
    other_df = texts.selectExpr("id AS other_id", "text AS other_text", "block")
    return (
        pairs.join(texts, "id")
        .join(other_df, ["other_id", "block"])
        .selectExpr("id", "other_id", "text", "other_text")
    )
