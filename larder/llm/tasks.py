"""Run Arrow UDFs over documents and groups, and materialise intermediate results in shared storage."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import bounded_slices, sizes_to_offsets
from larder.llm.texts import Texts
from larder.plans.skew import get_shuffle_partitions
from larder.session import new_scratch_path

SHARD_BYTES_CONF = "spark.larder.shardBytes"
DEFAULT_SHARD_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HOT_KEYS_PER_TASK = 4
SPANS_TYPE = "array<struct<start: long, end: long>>"

Columns = Mapping[str, Any]


def get_shard_bytes(spark: SparkSession) -> int:
    """Return the target shard size in bytes. A task needs up to 50x this in memory. It never affects results."""
    shard_bytes = int(spark.conf.get(SHARD_BYTES_CONF, str(DEFAULT_SHARD_BYTES)))
    if shard_bytes < 1:
        raise ValueError(f"{SHARD_BYTES_CONF} must be at least 1, not {shard_bytes}")
    return shard_bytes


def documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, dropping null ids and treating null text as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return df.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def sanitize_documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Like ``documents``, but replace invalid UTF-8, which Spark allows in strings, with U+FFFD."""
    return documents(df, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table with ``schema`` from lists and arrays keyed by column name.

    The function runs as the last step of processing a shard, so it also releases freed memory to the OS.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_table(columns: Columns) -> pa.Table:
        table = pa.table(
            {name: columns[name] for name in arrow_schema.names}, arrow_schema
        )
        _release_free_memory()
        return table

    return build_table


def map_batches(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Apply ``func`` to shard-sized batches of documents within each partition, without a shuffle."""
    shard_bytes = get_shard_bytes(docs.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy()),
                shard_bytes,
            ):
                yield from build_table(func(batch[row_slice])).to_batches()

    terminated_text = F.concat("text", F.lit("\n")).cast("binary")
    return (
        documents(docs, *extra_cols)
        .withColumn("text", terminated_text)
        .mapInArrow(process_partition, schema)
    )


def map_texts(
    docs: DataFrame, func: Callable[[Texts], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but pass only the ids and texts to ``func``."""
    return map_batches(docs, lambda batch: func(Texts.from_arrow(batch)), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    build_table = make_table_builder(schema)
    return df.groupBy(key).applyInArrow(lambda group: build_table(func(group)), schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the output is compressed and columnar, and upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def skew_aware_join(
    df: DataFrame, key_counts: DataFrame, key: str, count: Column
) -> DataFrame:
    """Join ``df`` to ``key_counts``, which has one narrow row per ``key`` with its exact row ``count`` in ``df``.

    The most frequent keys, a few per task, use a broadcast join so that their rows are not shuffled. Any remaining
    key accounts for only a fraction of an average shuffle partition.
    """
    key_counts = stored(key_counts, f"{key}-counts")
    hot_keys = F.broadcast(
        key_counts.orderBy(count.desc(), key).limit(
            HOT_KEYS_PER_TASK * get_shuffle_partitions(df)
        )
    )
    return df.join(hot_keys, key).union(
        df.join(hot_keys, key, "left_anti").join(key_counts, key)
    )


def _release_free_memory() -> None:
    """Release unused Arrow and malloc memory, since reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
