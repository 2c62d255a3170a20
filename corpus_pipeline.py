"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages
except the last preserve the input columns. Null text is treated as empty, null IDs sort last, long
texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct, when

from ordermill.llm import queries
from ordermill.llm.decontamination import find_benchmark_overlap
from ordermill.llm.packing import pack_balanced
from ordermill.llm.quality import score_quality
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.substring_dedup import remove_duplicate_substrings
from ordermill.storage.scratch import scratch_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by quality classifier score, keeping all rows if none are labelled.

    Null and empty texts are scored normally. Duplicate rows are kept or dropped together.
    """
    model = queries.fit_quality_classifier(
        docs, queries.read_table(spark, data_dir, "labels")
    )
    if not model.examples:
        return docs
    scored = score_quality(_set_aside(docs), model)
    return _apply_rewritten_text(
        scored.filter(col("score") >= queries.GOOD_SCORE), lit(None)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    All texts with no words form a single group. Ties on ID are broken by row hash.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATES)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence and dropping rows that lose every word.

    Texts with no words are unchanged. Rows with the same ID and text are treated as one document
    and are not deduplicated against each other.
    """
    deduped = remove_duplicate_substrings(
        _set_aside(docs), window=queries.REPEAT_WINDOW
    )
    filtered = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return _apply_rewritten_text(filtered, when(col("n_removed") > 0, col("kept_text")))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop contaminated rows and remove benchmark passages from rows with only minor overlap.

    Texts with no words are unchanged. Duplicate rows are kept or dropped together.
    """
    benchmark = queries.read_table(spark, data_dir, "benchmark")
    overlap = find_benchmark_overlap(
        _set_aside(docs), benchmark, **queries.CONTAMINATION
    )
    return _apply_rewritten_text(overlap.filter("NOT contaminated"), col("cut_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in the packed sequences.

    Empty text produces only the end token. Duplicate rows are packed separately, and other input
    columns are dropped.
    """
    chunks = pack_balanced(docs, queries.load_tokenizer(), **queries.SEQUENCES)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, so losing
    an executor does not recompute earlier stages. Each checkpoint is deleted once the next one has
    been written.
    """
    docs = queries.read_table(spark, data_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        checkpoint = scratch_folder(spark, name)
        result.write.parquet(checkpoint.path, mode="append")
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = spark.read.schema(result.schema).parquet(checkpoint.path)
        previous_checkpoint = checkpoint
    return docs


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the rest of the row in `given` to avoid name clashes."""
    original_row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "n_chars", original_row.alias("given"))


def _apply_rewritten_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the original columns, updating `text` and `n_chars` where `new_text` is not null."""
    updated_row = (
        col("given")
        .withField("text", coalesce(new_text, "text"))
        .withField("n_chars", coalesce(length(new_text), "n_chars"))
    )
    return df.select(updated_row.alias("row")).select("row.*")
