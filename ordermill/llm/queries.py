"""Queries that run the text operators with production settings on a dataset's tables."""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ordermill.llm.decontamination import find_benchmark_overlap
from ordermill.llm.html_extraction import extract_main_text
from ordermill.llm.language import identify_language, train_language_model
from ordermill.llm.packing import pack_balanced
from ordermill.llm.quality import QualityModel, score_quality, train_quality_model
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.substring_dedup import remove_duplicate_substrings
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.token_matrices import pack_matrices, write_matrices
from ordermill.llm.tokenizer import ByteBpe
from ordermill.storage.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MATRIX_WIDTH = 2048
REPEAT_WINDOW = 20
GOOD_SCORE = 0.7
NEAR_DUPLICATES = {"shingle_words": 4, "max_distance": 4}
CONTAMINATION = {"window": 13, "max_coverage": 0.05}
SEQUENCES = {"capacity": 1024, "end_id": 0}

_load_cached_tokenizer = cache(ByteBpe)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return _load_cached_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on `labels.quality`, holding out one of four folds for evaluation."""
    training_labels = labels.filter(~_in_fold(2, of=4))
    return train_quality_model(
        docs, training_labels, label_col="quality", metadata=["n_chars"]
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` among `of` stable folds. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed matrices of token IDs, and return their rows."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer()
    end_id = tokenizer.token_id("<|endoftext|>")
    packed_df = pack_matrices(docs, tokenizer, width=MATRIX_WIDTH, end_id=end_id)
    return write_matrices(
        packed_df, (scratch_folder(spark, "tokens") / "matrices").path
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed-word count and retained-text hash."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=REPEAT_WINDOW
    )
    normalised_text = trim(regexp_replace("kept_text", r" \s+|[\t-\r]\s*", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), load_tokenizer())
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATES
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's placement in the cost-balanced sequences and its token ID checksum."""
    chunks_df = pack_balanced(
        read_table(spark, data_dir, "documents"), load_tokenizer(), **SEQUENCES
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics and a hash of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark, **CONTAMINATION).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
