"""Connected components by iterative local contraction.

Each iteration range-partitions the edges, which co-locates neighbourhoods but splits high-degree nodes, and
contracts each partition-local component into its node of lowest random priority. The remaining edges between
those nodes form the next iteration's graph. Each iteration is expected to eliminate a constant fraction of
the nodes, so even long chains converge in a logarithmic number of iterations.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.skew import join_lookup
from larder.session import get_max_group_rows, materialize

EDGES_PER_CHUNK = 1_000_000
GROUPS_PER_RANGE = 5

Batches = Iterator[pd.DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the string or integer columns ``a`` and ``b`` to its ``component``, a representative node."""
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    schema = f"node {node_type}, root {node_type}"
    max_local_edges = GROUPS_PER_RANGE * get_max_group_rows(edges.sparkSession)
    for iteration in itertools.count():
        # Materialize because range partitioning reads its input twice, the first time to sample it.
        edges = materialize(edges)
        if edges.count() <= max_local_edges:
            # The remaining edges fit in a single partition, so one final contraction is enough.
            final_roots = edges.coalesce(1).mapInPandas(
                _make_local_root_finder(iteration, max_local_edges), schema
            )
            levels.append(materialize(final_roots.toDF("node", "component")))
            break
        symmetric_edges = edges.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
        )
        # Shuffle order is nondeterministic, so sort to give a retried task the same chunks. Mixing roots from
        # attempts with different chunks could put connected nodes in separate components.
        partitioned_edges = symmetric_edges.repartitionByRange(
            "a", "b"
        ).sortWithinPartitions("a", "b")
        roots = partitioned_edges.mapInPandas(
            _make_local_root_finder(iteration, EDGES_PER_CHUNK), schema
        )
        level = materialize(
            roots.groupBy("node").agg(
                F.min("root").alias("component"), F.collect_set("root").alias("roots")
            )
        )
        levels.append(level.drop("roots"))
        edges = (
            level.select(F.col("component").alias("a"), F.explode("roots").alias("b"))
            .where("a != b")
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = join_lookup(
            level,
            components.toDF("component", "merged_into"),
            ["component"],
            ["node"],
            "left",
        )
        components = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame that is unique on ``node_col``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _make_local_root_finder(
    iteration: int, chunk_size: int
) -> Callable[[Batches], Batches]:
    """Build one iteration's UDF, which processes edges in bounded chunks and depends only on NumPy and pandas."""

    def read_next_chunk(batches: Batches) -> list[pd.DataFrame]:
        chunk, edge_count = [], 0
        while edge_count <= chunk_size and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            edge_count += len(batch)
        return chunk

    def find_local_roots(batches: Batches) -> Batches:
        while chunk := read_next_chunk(batches):
            codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            priority_order = np.argsort(
                pd.util.hash_array(nodes, hash_key=f"{iteration:016d}")
            )
            endpoints = np.argsort(priority_order)[codes].reshape(-1, 2)
            parent = np.arange(len(nodes))
            # Union-find: attach each root to its lowest neighbour and compress paths until no edge spans two trees.
            while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
                np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
                while not np.array_equal(parent[parent], parent):
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pd.DataFrame(
                {"node": nodes[priority_order], "root": nodes[priority_order[parent]]}
            )

    return find_local_roots
