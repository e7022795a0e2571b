"""Queries that run the corpus operators on Parquet tables and return compact results for comparison across runs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe
from larder.llm.decontamination import find_contamination
from larder.llm.jaccard_join import jaccard_join
from larder.llm.line_dedup import delete_blocks, find_common_blocks
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.suffix_array_dedup import remove_repeated_bytes
from larder.llm.toxicity import ToxicityModel
from larder.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set used to evaluate the toxicity model."""
    return F.crc32(doc_id.cast("string")) % LABEL_FOLDS == 0


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on the ``toxic`` labels, excluding the holdout set."""
    return ToxicityModel.fit(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by a 50-byte substring of an earlier document, and hash the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its near-duplicate component."""
    return jaccard_join(read_table(spark, data_dir, "documents")).components()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 50-word passage of an earlier document, and hash the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
        }
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's ten-word overlaps with the benchmark: matched words, items and spans to remove."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic sentence, from a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"),
        F.array_max(F.arrays_zip("offending.score", "offending.text"))["text"].alias(
            "worst_sentence"
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines shared with earlier documents, and return the remaining text with removal statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_blocks(docs, find_common_blocks(docs)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("source_ids").cast("long").alias("n_sources"),
        F.get("source_ids", 0).alias("first_source_id"),
        "document.text",
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
