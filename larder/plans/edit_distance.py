"""Exact edit-distance matching using equi-joins on hashed signatures instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.plans.skew import join_lookup, spread
from larder.session import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges ``a, b`` connecting the distinct ``name`` values that are one edit apart.

    Patterns are generated by replacing a character with a wildcard or inserting one. Names that share a
    pattern are all one edit apart, so linking each to the minimum name is enough to connect them.
    """
    name, cut = F.col("name"), F.col("cut")
    cuts = spread(names, "name").withColumn(
        "cut", F.explode(F.sequence(F.lit(0), 2 * F.length(name)))
    )
    prefix = F.left(name, F.shiftright(cut, 1))
    suffix = F.substr(name, F.shiftright(cut + 1, 1) + 1)
    patterns = cuts.select(
        name,
        F.xxhash64(prefix, suffix).alias("high"),
        F.xxhash64(suffix, prefix).alias("low"),
    )
    # A pattern matches at most one name per character of the alphabet, so collect_list is bounded.
    buckets = (
        patterns.repartition("high", "low")
        .groupBy("high", "low")
        .agg(F.collect_list("name").alias("names"))
    )
    edges = buckets.filter(F.size("names") > 1).select(
        F.array_min("names").alias("a"), F.explode("names").alias("b")
    )
    return edges.filter(F.levenshtein("a", "b", 1) == 1)


def match_within_two_edits(names: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all ``name``, ``key`` pairs with an edit ``distance`` of at most two. May contain duplicates.

    Two edits leave at least one of a key's three segments intact, so segments serve as blocking keys.
    Some segments are very frequent, such as those of ingredients that every kitchen stocks. If a segment
    has more keys than those keys have two-character deletion variants, the join uses the variants instead,
    which yields only near matches. In both cases the work per name is bounded by its length.
    """
    key_segments = _hash_segments(keys, "key", slack=0)
    is_frequent = F.count("*") > F.max(F.length("key")) ** 2 / 2
    segment_flags = key_segments.groupBy("segment").agg(is_frequent.alias("crowded"))
    name_segments = _hash_segments(spread(names, "name"), "name", slack=MAX_EDITS)
    probes = materialize(
        join_lookup(name_segments, segment_flags, ["segment"], ["name", "segment"])
    )
    candidates = (
        probes.filter("NOT crowded")
        .join(key_segments.hint("merge"), "segment")
        .select("name", "key")
    )

    frequent_probes = probes.filter("crowded")
    if not frequent_probes.isEmpty():
        frequent_segment_keys = key_segments.join(
            frequent_probes.select("segment").distinct(), "segment", "left_semi"
        )
        deletion_matches = _hash_deletion_variants(frequent_probes, "name").join(
            _hash_deletion_variants(frequent_segment_keys, "key").hint("merge"),
            "remainder",
        )
        candidates = candidates.union(deletion_matches.select("name", "key").distinct())
    return candidates.withColumn(
        "distance", F.levenshtein("name", "key", MAX_EDITS)
    ).filter("distance >= 0")


def _hash_segments(df: DataFrame, column: str, slack: int) -> DataFrame:
    """Hash each string's segments, plus every substring where ``slack`` edits could have moved a key's segments."""
    placements = [
        f"named_struct('part', {part}, 'growth', {growth}, 'shift', {shift})"
        for part in range(_NUM_SEGMENTS)
        for growth in range(-slack, slack + 1)
        for shift in range(-slack, slack + 1)
        # At least one intact segment has at most one edit per segment before it and one per segment after it.
        if abs(shift) <= part and abs(growth - shift) <= MAX_EDITS - part
    ]
    key_length = F.length(column) - F.col("growth")
    part = F.col("part")

    def get_offset(segment_index: Column) -> Column:
        return F.floor(key_length * segment_index / _NUM_SEGMENTS).cast("int")

    segment_text = F.substr(
        column,
        get_offset(part) + F.col("shift") + 1,
        get_offset(part + 1) - get_offset(part),
    )
    exploded = df.select(column, F.inline(F.expr(f"array({', '.join(placements)})")))
    return exploded.select(
        column, F.xxhash64(key_length, part, segment_text).alias("segment")
    )


def _hash_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Hash every variant of each string obtained by deleting up to two characters."""

    def expand_deletions(variants: DataFrame) -> DataFrame:
        # A position past the end of the string leaves it unchanged.
        positions = F.sequence(F.col("position"), F.length("remainder") + 1)
        remainder = F.overlay("remainder", F.lit(""), "position", 1)
        return variants.withColumn("position", F.explode(positions)).withColumn(
            "remainder", remainder
        )

    distinct_values = spread(df.select(column), column).distinct()
    originals = distinct_values.withColumns(
        {"remainder": F.col(column), "position": F.lit(1)}
    )
    return expand_deletions(expand_deletions(originals)).select(
        column, F.xxhash64("remainder").alias("remainder")
    )
