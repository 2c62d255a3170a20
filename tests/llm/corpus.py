"""Test documents and helpers. All text, including the malformed samples, is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id variant doc given row group shard spans start length n tokens fingerprint component copy "
    "host label tags features Score n_words n_tokens kept_text cut_text lang_pred a.b c`d"
).split()

Doc = tuple[int | None, str | None]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_docs() -> list[Doc]:
    """Return docs with nulls, empty/blank/long text, duplicate rows and ids, and extreme ids."""
    return [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (1, random_text(2, 45)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\v\f"),
        (5, "one"),
        (6, "Grüße\u00a0世界 \U0001f600 İ\x00\x1c nul\u2003end"),
        (7, random_text(3, 190_000)),
        (8, "x" * 30_000),
        (-(2**63), random_text(4, 30)),
        (2**63 - 1, random_text(5, 30)),
        (None, random_text(6, 30)),
        (None, random_text(7, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, docs: Sequence[Doc], clashing: bool = False
) -> DataFrame:
    """Build a three-partition `doc_id`/`text` DataFrame, optionally with `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]


def assert_columns_pass_through(df: DataFrame, *added_cols: str) -> None:
    """Assert that `CONFLICTING_COLUMNS` are preserved, except those replaced by `added_cols`."""
    replaced_cols = {name.lower() for name in added_cols}
    preserved_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_cols
    ]
    assert df.columns == ["doc_id", "text", *preserved_cols, *added_cols]
