"""Skewed key detection and salted joins that avoid straggler tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import get_max_group_rows, materialize

SAMPLED_ROWS_PER_SKEWED_KEY = 100
MAX_BROADCAST_ROWS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to a fixed partition count before expensive work, since AQE would coalesce by input size."""
    return df.repartition(get_shuffle_partitions(df), *partition_cols)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize and count a narrow DataFrame, adding a broadcast hint if it is small enough."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def build_skewed_key_predicate(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> Column | None:
    """Return a predicate matching skewed keys, or None if there are none.

    A key is skewed if its row count exceeds both ``spark.larder.groupRows`` and the average shuffle
    partition size. Counts are estimated eagerly by a small job over a hash sample of ``id_cols``, which
    must uniquely identify rows. The estimate affects only the choice of plan, not the query result.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    stride = max(1, max_group_rows // SAMPLED_ROWS_PER_SKEWED_KEY)
    key_hash = F.xxhash64(*keys)
    sample = df.filter(F.xxhash64(*id_cols) % stride == 0).select(
        key_hash.alias("key_hash")
    )
    # The rollup adds the total sample size under a null key.
    candidates = (
        sample.rollup("key_hash")
        .count()
        .filter(F.col("count") > max_group_rows / stride)
    )
    # Keys above the average partition size are always fewer than the partitions, so take() misses none.
    key_counts = dict(
        candidates.orderBy(F.desc("count")).take(get_shuffle_partitions(df) + 1)
    )
    avg_partition_rows = key_counts.pop(None, 0) / get_shuffle_partitions(df)
    skewed_hashes = [
        hash_value
        for hash_value, count in key_counts.items()
        if count > avg_partition_rows
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting only the skewed keys.

    AQE cannot split a skewed join whose other side was just aggregated on the join key,
    which is how most lookup tables are built. ``how`` must not keep unmatched rows of ``lookup``.
    """
    is_skewed = build_skewed_key_predicate(df, keys, id_cols)
    if is_skewed is None:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(is_skewed, get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("salt", F.pmod(F.hash(*id_cols), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
