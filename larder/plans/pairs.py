"""Item co-occurrence counting without generating every pair in every group.

Three exact optimizations keep the work close to the output size. Groups with identical item sets are
deduplicated and weighted. When a pair must share several groups, prefix filtering excludes each item's
largest groups from pair generation and looks them up afterwards. The remaining groups are split into
tiles, so no task generates more than one tile's worth of pairs from a single group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.skew import spread
from larder.session import materialize

TILE_ITEMS = 256


def count_cooccurrences(
    members: DataFrame,
    min_shared: int = 1,
    span: str | None = None,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share at least ``min_shared`` groups, with the count in ``shared``.

    ``members`` must contain distinct ``group``, ``item`` rows and is read twice. ``span`` optionally names
    a column that is constant within a group; its minimum and maximum over the shared groups are returned
    as ``first_shared`` and ``last_shared``.
    """
    weighted = _dedupe_groups(members, span)
    if min_shared == 1:
        cooccurrences = _generate_tiled_pairs(weighted, tile_items)
    else:
        cooccurrences = _generate_prefix_filtered_pairs(
            materialize(weighted), min_shared, tile_items
        )
    pairs = _aggregate_by_pair(cooccurrences).filter(F.col("shared") >= min_shared)
    return pairs if span else pairs.drop("first_shared", "last_shared")


def _dedupe_groups(members: DataFrame, span: str | None) -> DataFrame:
    """Keep the members of one group per distinct item set; ``shared`` counts the groups with that set."""
    # The size and two independent 64-bit hashes identify a set without collecting it.
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    span_value = F.min(span) if span else F.lit(0)
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), *digests, span_value.alias("span")
    )
    representatives = (
        groups.filter("size > 1")
        .groupBy("size", "digest_1", "digest_2")
        .agg(
            F.min("group").alias("group"),
            F.count("*").alias("shared"),
            F.min("span").alias("first_shared"),
            F.max("span").alias("last_shared"),
        )
    )
    return members.select("group", "item").join(
        representatives.drop("digest_1", "digest_2"), "group"
    )


def _generate_tiled_pairs(weighted: DataFrame, tile_items: int) -> DataFrame:
    num_tiles = F.ceil(F.col("size") / tile_items)
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = (
        weighted.withColumn("tile_a", item_tile)
        .withColumn("tile_b", all_tiles)
        .withColumnRenamed("item", "item_a")
    )
    right = weighted.select(
        "group",
        F.col("item").alias("item_b"),
        item_tile.alias("tile_b"),
        all_tiles.alias("tile_a"),
    )
    join_keys = ["group", "tile_a", "tile_b"]
    return (
        spread(left, *join_keys)
        .join(spread(right, *join_keys).hint("merge"), join_keys)
        .filter("item_a < item_b")
    )


def _generate_prefix_filtered_pairs(
    weighted: DataFrame, min_shared: int, tile_items: int
) -> DataFrame:
    """Generate pairs, deferring each item's largest groups while their total weight is below ``min_shared``.

    The smallest group shared by a qualifying pair stays in the prefix of both items, so no such pair is
    missed. The counts from the deferred groups are joined back afterwards.
    """
    large_groups = weighted.filter(F.col("size") > tile_items)
    if large_groups.isEmpty():
        return _generate_tiled_pairs(weighted, tile_items)
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "group")
    deferred = materialize(
        large_groups.withColumn("rank", F.row_number().over(largest_first))
        .filter(F.col("rank") < min_shared)
        .withColumn("shared_so_far", F.sum("shared").over(largest_first))
        .filter(F.col("shared_so_far") < min_shared)
        .select("group", "item")
    )
    prefix = weighted.join(deferred, ["group", "item"], "left_anti")
    pairs = materialize(_aggregate_by_pair(_generate_tiled_pairs(prefix, tile_items)))

    def join_deferred(
        deferred_col: str, other_col: str, members: DataFrame
    ) -> DataFrame:
        candidates = pairs.select("item_a", "item_b").join(
            deferred.withColumnRenamed("item", deferred_col), deferred_col
        )
        return candidates.join(
            members.withColumnRenamed("item", other_col), ["group", other_col]
        ).select(pairs.columns)

    return pairs.union(join_deferred("item_a", "item_b", large_groups)).union(
        join_deferred("item_b", "item_a", prefix)
    )


def _aggregate_by_pair(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared"),
        F.min("first_shared").alias("first_shared"),
        F.max("last_shared").alias("last_shared"),
    )
