"""Training corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Every stage drops rows with a null ``doc_id``, and rows that share a ``doc_id`` are
kept or dropped together. Null or empty text passes every stage and produces no tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe
from larder.llm.decontamination import find_contamination
from larder.llm.jaccard_join import jaccard_join
from larder.llm.line_dedup import delete_blocks, find_common_blocks
from larder.llm.queries import load_default_vocabulary, read_table, train_toxicity
from larder.llm.tasks import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    scored_docs = train_toxicity(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return _exclude_rejected_docs(docs, scored_docs.filter("score >= 0.5"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks duplicated from an earlier document, and drop documents that become blank as a result."""
    deduplicated = delete_blocks(docs, find_common_blocks(docs)).filter(
        F.col("doc_id").isNotNull()
    )
    is_changed = F.col("n_removed") > 0
    document = F.col("document")
    if "n_chars" in docs.columns:
        new_length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(is_changed, new_length).otherwise(document["n_chars"])
        )
    return (
        deduplicated.filter(~is_changed | F.col("document.text").rlike(r"\S"))
        .select(document.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first document in each cluster of near-duplicates."""
    return _exclude_rejected_docs(
        docs, jaccard_join(docs).components().filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Removing only the matched span could leak the answer."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected_docs(docs, contamination.filter(F.size("spans") > 0))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return ``doc_id``, the token ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, load_default_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_rejected_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    # Materialize the IDs so Spark knows their size and can broadcast them if small, avoiding a shuffle of the text.
    rejected_ids = stored(rejected_docs.select("doc_id"), "rejected")
    return docs.filter(F.col("doc_id").isNotNull()).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
