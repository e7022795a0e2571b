"""Tests that the query plans match brute-force results on synthetic data and spread skewed keys across partitions."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.consumption import pair_consecutive_counts
from larder.plans.components import connected_components
from larder.plans.edit_distance import build_one_edit_edges, match_within_two_edits
from larder.plans.pairs import count_cooccurrences
from larder.plans.skew import build_skewed_key_predicate, join_lookup
from larder.session import MAX_GROUP_ROWS_KEY, get_checkpoint_dir, materialize
from tests.comparing import values


@pytest.fixture(autouse=True)
def as_on_a_cluster(set_conf):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_GROUP_ROWS_KEY, 100)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.partition
        for row in df.withColumn("partition", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def random_words(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("ab🍜", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def test_only_overrepresented_keys_are_flagged_as_skewed(spark):
    df = spark.range(9000).withColumn("key", F.expr("IF(id % 3 = 0, NULL, id % 50)"))
    assert values(
        df.filter(build_skewed_key_predicate(df, ["key"], ["id"]))
        .select("key")
        .distinct(),
        "key",
    ) == [(None,)]
    assert build_skewed_key_predicate(df.dropna(), ["key"], ["id"]) is None


def test_lookup_join_distributes_skewed_key_without_duplicating_rows(spark):
    df = spark.range(4000).withColumn("key", F.expr("IF(id < 3600, 0, id)"))
    joined = join_lookup(
        df, df.filter("id < 3900").groupBy("key").count(), ["key"], ["id"], "left"
    )
    assert Counter(values(joined, "count")) == {(3600,): 3600, (1,): 300, (None,): 100}
    assert max_partition_fraction(joined) < 0.5


@pytest.mark.parametrize(
    "seconds_apart", [0, 900], ids=["copies at one moment", "around the clock"]
)
def test_count_pairing_distributes_skewed_ingredient_across_partitions(
    spark, seconds_apart
):
    events = spark.range(6000).selectExpr(
        "id AS row_id",
        "'soup' AS ingredient",
        f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id * {seconds_apart}) AS date",
    )
    paired = pair_consecutive_counts(
        events.withColumn("stock", F.col("row_id")), events.withColumn("flow", F.lit(1))
    )
    flows = [1] * 6000 if seconds_apart else [6000] + [0] * 5999
    assert values(paired, "stock", "previous_stock", "flow") == list(
        zip(range(6000), [None, *range(5999)], flows)
    )
    assert max_partition_fraction(paired) < 0.25


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(1)
    edges = [(f"chain {n:04}", f"chain {n + 1:04}") for n in range(600)] + [
        ("hub", f"spoke {n}") for n in range(500)
    ]
    edges += [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)
    ] + [("loop", "loop")]
    components = values(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        "node",
        "component",
    )
    assert len(dict(components)) == len(components)
    assert find_connected_components(components) == find_connected_components(edges)
    assert len({component for _, component in components}) == len(
        find_connected_components(edges)
    )


def test_contraction_is_independent_of_edge_order(spark, set_conf, monkeypatch):
    monkeypatch.setattr("larder.plans.components.EDGES_PER_CHUNK", 100)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    set_conf("spark.sql.shuffle.partitions", 1)
    set_conf(MAX_GROUP_ROWS_KEY, 59)
    edges = [(n, n + 1) for n in range(300)]

    def get_first_contraction(edge_rows):
        with mock.patch(
            "larder.plans.components.materialize", wraps=materialize
        ) as materialize_spy:
            connected_components(spark.createDataFrame(edge_rows, "a long, b long"))
        return values(materialize_spy.call_args_list[1].args[0], "node", "component")

    assert get_first_contraction(edges) == get_first_contraction(
        random.Random(1).sample(edges, len(edges))
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_cooccurrence_counts_are_exact_with_duplicate_and_large_groups(
    spark, min_shared
):
    rng = random.Random(min_shared)
    groups = [rng.sample(range(60), rng.choice([1, 2, 3, 5, 9, 12])) for _ in range(50)]
    groups += [list(range(60)), list(range(10, 50)), *groups[:15], *groups[:5]]
    members = [
        (group, item, -group) for group, items in enumerate(groups) for item in items
    ]
    cooccurrences = {}
    for group, items in enumerate(groups):
        for pair in itertools.combinations(sorted(items), 2):
            cooccurrences.setdefault(pair, []).append(-group)

    pairs = count_cooccurrences(
        spark.createDataFrame(members, "group int, item int, at int"),
        min_shared,
        "at",
        tile_items=8,
    )

    expected = sorted(
        (*pair, len(ts), min(ts), max(ts))
        for pair, ts in cooccurrences.items()
        if len(ts) >= min_shared
    )
    assert (
        values(pairs, "item_a", "item_b", "shared", "first_shared", "last_shared")
        == expected
    )


@pytest.mark.parametrize(
    "key_count", [12, 500], ids=["rare segments", "crowded segments"]
)
def test_finds_all_pairs_within_two_edits(spark, key_count):
    names = random_words(1, 600, 9)
    keys = random_words(2, key_count, 9)
    matches = match_within_two_edits(
        spark.createDataFrame(names, "string").toDF("name"),
        spark.createDataFrame(keys, "string").toDF("key"),
    )
    distances = (
        (name, key, edit_distance(name, key)) for name in names for key in keys
    )
    assert set(values(matches, "name", "key", "distance")) == {
        pair for pair in distances if pair[2] <= 2
    }


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    names = random_words(3, 250, 9)
    edges = values(
        build_one_edit_edges(spark.createDataFrame(names, "string").toDF("name")),
        "a",
        "b",
    )
    brute_force_edges = [
        pair for pair in itertools.combinations(names, 2) if edit_distance(*pair) == 1
    ]
    assert find_connected_components(edges) == find_connected_components(
        brute_force_edges
    )


def test_cluster_requires_shared_checkpoint_dir():
    yarn_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(yarn_session)
