"""Exact, size-aware Jaccard similarity self-join on word shingles.

1. Count shingle frequencies across the corpus. Prune documents with too few shared shingles to match, and
   deduplicate identical sets.
2. Apply prefix filtering: matching sets share at least two of their rarest shingles, giving an overlap join.
3. Generate candidates. Small prefixes enumerate their 2-subsets and join on them. Large prefixes scan the posting
   lists of their shingles and count co-occurrences. The size boundary is chosen to minimise the total cost.
4. Verify candidates against their full sets, and compute the connected components of the resulting links.

A large cluster of near-duplicates would make step 3 quadratic, so members of each long posting list are first verified
against its most representative member, and pairs already connected are skipped. There is no capping or sampling.
Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import sizes_to_offsets, to_list_array
from larder.llm.hashing import ngram_hashes
from larder.llm.shards import HashCounter, Shards
from larder.llm.tasks import Columns, skew_aware_join, stored
from larder.llm.texts import LOWERCASE_TABLE, Texts
from larder.plans.components import connected_components
from larder.plans.skew import join_lookup, spread

LONG_POSTING_LIST_SIZE = 32
SETS_PER_TILE = 256
# Each subset row goes through four shuffles, which costs about as much as comparing this many posting list entries.
SUBSET_COST = 100
# Larger prefixes have too many subsets to fit in one row, so they scan posting lists regardless of cost.
MAX_SIZE_BOUNDARY = 1024

_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, rest array<long>"
)
_NO_HASHES = np.empty(0, np.uint64)


@dataclass(frozen=True)
class JaccardJoin:
    """Result of ``jaccard_join``. ``sizes`` holds each row's ``doc_id`` and ``n_shingles``.

    Documents with identical sets are represented by the smallest id. ``copies`` pairs that representative ``a`` with
    each duplicate ``b``. ``links`` holds matching representatives ``a`` and ``b`` with their ``similarity``.
    """

    sizes: DataFrame
    copies: DataFrame
    links: DataFrame

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        nodes = connected_components(self.links.select("a", "b").union(self.copies))
        component_ids = nodes.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labels = join_lookup(nodes, component_ids, ["component"], ["node"]).select(
            "node", "component_id"
        )
        labelled = self.sizes.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def jaccard_join(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    every_pair: bool = False,
    boundary: int | None = None,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Text is split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``shingle_words`` words is a single shingle; null or blank text has none and never matches.
    Rows with a null id are dropped. Rows that share an id each get a result and count as linked. Other columns are
    ignored.

    Within a large cluster of near-duplicates, transitively implied links are omitted unless ``every_pair`` is set,
    which is quadratic in the cluster size. The connected components are the same either way.
    ``boundary`` overrides the maximum size of a small prefix and does not affect the result.
    """
    if not 50 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be above 50 and at most 100, and shingle_words at least 1"
        )
    shards = Shards.of(docs)
    counter = HashCounter.sized_for(shards)
    counts = counter.count(shards, lambda texts: _shingle_sets(texts, shingle_words)[0])
    doc_sets = stored(
        shards.map_with(
            counts,
            partial(_order_shingles_by_frequency, counter, percent, shingle_words),
            _SETS_SCHEMA,
        ),
        "shingles",
    )

    eligible_sets = doc_sets.filter(F.col("digest").isNotNull())
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in ("size", "prefix", "rest")
    ]
    distinct_sets = stored(
        eligible_sets.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *agg_exprs
        ),
        "distinct-sets",
    )
    representatives = distinct_sets.select("digest", F.col("doc_id").alias("a"))
    duplicates = join_lookup(
        eligible_sets.select("digest", F.col("doc_id").alias("b")),
        representatives,
        ["digest"],
        ["b"],
    )

    postings = _shared_postings(distinct_sets, percent)
    hub_candidates = postings.filter(
        (F.col("length") > LONG_POSTING_LIST_SIZE)
        & F.lit(not every_pair)
        & F.expr("hub != doc_id")
    )
    hub_links = stored(
        _verify_candidates(
            hub_candidates.select("hub", "doc_id").distinct().toDF("a", "b"),
            distinct_sets,
            percent,
        ),
        "hub-links",
    )
    groups = connected_components(hub_links.select("a", "b")).toDF("doc_id", "group")
    grouped_postings = postings.join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    multi_group_postings = stored(
        _filter_multi_group_blocks(grouped_postings.drop("length", "hub")), "open-lists"
    )

    links = _verify_candidates(
        _size_aware_candidates(multi_group_postings, boundary), distinct_sets, percent
    ).union(hub_links)
    sizes = doc_sets.select("doc_id", F.col("size").alias("n_shingles"))
    return JaccardJoin(sizes, duplicates.filter("a != b").select("a", "b"), links)


def choose_size_boundary(costs: Iterable[tuple[int, int, int]]) -> int:
    """Return the lowest-cost size limit for subset enumeration, given (size, set count, entries scanned) tuples."""
    sizes, cost_deltas = [0], [0]
    for size, num_sets, scan_cost in sorted(costs):
        sizes.append(size)
        cost_deltas.append(SUBSET_COST * num_sets * size * (size - 1) // 2 - scan_cost)
    return min(zip(accumulate(cost_deltas), sizes))[1]


def _shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes as a flat array with offsets."""
    words = texts.words(LOWERCASE_TABLE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, width)
    doc_shingles = [
        (
            np.sort(shingles[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.doc_offsets.tolist())
    ]
    values = np.concatenate(doc_shingles)
    offsets = sizes_to_offsets(list(map(len, doc_shingles)))
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(values[1:] == values[:-1]) + 1, offsets
    )
    return np.delete(values, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def _order_shingles_by_frequency(
    counter: HashCounter,
    percent: int,
    width: int,
    _: int,
    texts: Texts,
    received: pa.Table,
) -> Columns:
    """Order each eligible set's shared shingles rarest first, emitting them only once per distinct set in a shard."""
    hashes, offsets = _shingle_sets(texts, width)
    counts = counter.read(hashes, received)
    sizes = np.diff(offsets)
    num_shared = np.diff(sizes_to_offsets(counts > 1)[offsets])
    min_overlap = -(-sizes * percent // 100)
    digests = [None] * len(sizes)
    prefixes = [_NO_HASHES] * len(sizes)
    suffixes = [_NO_HASHES] * len(sizes)
    seen = set()
    for row in np.flatnonzero((num_shared >= min_overlap) & (sizes > 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = hashlib.blake2b(hashes[doc_slice], digest_size=16).digest()
        if digests[row] not in seen:
            seen.add(digests[row])
            rarest_first = hashes[doc_slice][
                np.argsort(counts[doc_slice], kind="stable")
            ][-num_shared[row] :]
            prefixes[row], suffixes[row] = np.split(
                rarest_first, [num_shared[row] - min_overlap[row] + 2]
            )

    def to_nullable_lists(arrays: list[np.ndarray]) -> pa.Array:
        list_array = to_list_array(
            np.concatenate(arrays).view(np.int64),
            sizes_to_offsets(list(map(len, arrays))),
        )
        return list_array.take(
            pa.array(
                [row if len(prefix) else None for row, prefix in enumerate(prefixes)],
                pa.int64(),
            )
        )

    return {
        "doc_id": texts.ids,
        "size": sizes,
        "digest": digests,
        "prefix": to_nullable_lists(prefixes),
        "rest": to_nullable_lists(suffixes),
    }


def _shared_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build posting lists for prefix shingles, keeping entries that could match another entry in the same list.

    If a shingle is one of the first two that a pair shares, the overlap is at most two plus the number of shingles
    after it in either set. This positional filter gives each entry a ``reach``: the maximum size of a set it can
    match through this list. A list's ``hub`` is the member with the fewest unshared shingles.
    """
    num_shared = F.size("prefix") + F.size("rest")
    postings = shingle_sets.select(
        "doc_id", "size", num_shared.alias("shared"), "prefix"
    )
    postings = postings.select(
        "doc_id", "size", "shared", F.posexplode("prefix").alias("rank", "block")
    )
    postings = postings.withColumn(
        "reach", F.expr(f"(shared - rank + 1L) * {100 + percent} div {percent} - size")
    )
    block_stats = postings.groupBy("block").agg(
        F.count("*").alias("length"),
        F.min_by(
            "doc_id", F.expr("size - shared + pmod(xxhash64(doc_id), 1e9) / 1e9")
        ).alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    postings_with_stats = skew_aware_join(
        postings, block_stats.filter("length > 1"), "block", F.col("length")
    )
    filtered_postings = postings_with_stats.filter(
        "least_size <= reach AND size <= most_reach"
    )
    return stored(
        filtered_postings.select("block", "doc_id", "size", "reach", "length", "hub"),
        "postings",
    )


def _filter_multi_group_blocks(members: DataFrame) -> DataFrame:
    """Keep members of blocks that span multiple groups, flagging those outside the block's largest group."""
    block_stats = (
        members.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    joined = skew_aware_join(
        members,
        block_stats.filter("outsiders > 0"),
        "block",
        F.expr("insiders + outsiders"),
    )
    return joined.withColumn("is_outsider", F.col("group") != F.col("largest")).drop(
        "largest"
    )


def _size_aware_candidates(postings: DataFrame, boundary: int | None) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` from different groups that co-occur in at least two posting lists."""
    scan_cost = F.col("outsiders") + F.when(
        F.col("is_outsider"), F.col("insiders") - 1
    ).otherwise(0)
    prefixes = postings.groupBy("doc_id", "size", "group").agg(
        F.array_sort(F.collect_list(F.struct("block", "reach"))).alias("blocks"),
        F.sum(scan_cost).alias("scanned"),
    )
    prefixes = stored(
        prefixes.withColumn("width", F.size("blocks")).filter("width > 1"), "prefixes"
    )
    if boundary is None:
        costs = (
            prefixes.filter(F.col("width") <= MAX_SIZE_BOUNDARY)
            .groupBy("width")
            .agg(F.count("*"), F.sum("scanned"))
        )
        boundary = choose_size_boundary(costs.collect())

    is_large = F.col("width") > boundary
    members = postings.join(
        prefixes.select("doc_id", "size", is_large.alias("scans")), ["doc_id", "size"]
    )
    members = members.withColumns({"weight": F.lit(1)})
    if boundary > 1:
        subsets = prefixes.filter(~is_large).select(
            F.inline(_pair_subsets("blocks")), "doc_id", "size", "group"
        )
        members = members.unionByName(
            _filter_multi_group_blocks(subsets).withColumns(
                {"scans": F.lit(True), "weight": F.lit(2)}
            )
        )
    overlaps = (
        _pair_block_members(members)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("overlap"))
    )
    return overlaps.filter("overlap >= 2").select("a", "b")


def _pair_subsets(prefix_col: str) -> Column:
    """Enumerate the 2-subsets of a sorted prefix, hashing each into its own blocking key."""

    def build_subset(first: Column, second: Column) -> Column:
        max_match_size = F.least(first.reach, second.reach)
        return F.struct(
            F.xxhash64(first.block, second.block).alias("block"),
            max_match_size.alias("reach"),
        )

    def pair_with_following(first: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix_col, index + 2, F.size(prefix_col)),
            lambda second: build_subset(first, second),
        )

    return F.flatten(F.transform(prefix_col, pair_with_following))


def _pair_block_members(members: DataFrame) -> DataFrame:
    """Self-join each block, pairing members flagged ``scans`` with size-compatible members of other groups.

    Blocks are split into tiles, with members outside the largest group in the lowest-numbered tiles. Tiles of the
    largest group are never joined with each other.
    """
    num_other_tiles = F.ceil(F.col("outsiders") / SETS_PER_TILE)
    num_largest_tiles = F.ceil(F.col("insiders") / SETS_PER_TILE)
    doc_hash = F.xxhash64("doc_id")
    in_other_group = F.col("is_outsider")
    tiled = members.select(
        "block",
        "weight",
        F.when(in_other_group, F.pmod(doc_hash, num_other_tiles)).otherwise(
            num_other_tiles + F.pmod(doc_hash, num_largest_tiles)
        ),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_other_group, num_other_tiles + num_largest_tiles).otherwise(
                    num_other_tiles
                )
                - 1,
            )
        ),
        F.struct("doc_id", "size", "reach", "group", "scans"),
    )
    join_keys = ["block", "weight", "tile_a", "tile_b"]
    left = tiled.toDF(*join_keys, "a").filter("a.scans")
    right = tiled.toDF("block", "weight", "tile_b", "tile_a", "b")
    pairs = spread(left, *join_keys).join(
        spread(right, *join_keys).hint("merge"), join_keys
    )
    pairs = pairs.filter("a.group != b.group AND (a.doc_id < b.doc_id OR NOT b.scans)")
    pairs = pairs.filter("a.size <= b.reach AND b.size <= a.reach")
    return pairs.select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), "weight"
    )


def _verify_candidates(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep pairs that meet the similarity threshold. A large group's hub is a hot join key, so it is salted."""
    pairs = stored(pairs, "candidates")
    for side in ("b", "a"):
        full_sets = shingle_sets.select(
            "doc_id", "size", F.concat("prefix", "rest")
        ).toDF(side, f"size_{side}", f"shingles_{side}")
        pairs = join_lookup(pairs, full_sets, [side], ["a", "b"])
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    overlaps = pairs.select(
        "a",
        "b",
        intersection_size.alias("common"),
        (F.col("size_a") + F.col("size_b")).alias("total"),
    )
    union_size = F.col("total") - F.col("common")
    matches = overlaps.filter(100 * F.col("common") >= percent * union_size)
    return matches.select("a", "b", (F.col("common") / union_size).alias("similarity"))
