"""Distributed connected components, without loading the whole graph into any one task.

Nodes are hash-partitioned. In each iteration, a partition finds the components of the edges
incident to its nodes and contracts each into a two-level star: every node points to a leader, the
component's first node in that node's partition, and only leaders point to the root. This avoids
skew even if one component holds a third of all nodes. The propagation distance doubles with each
iteration, and the algorithm converges when no partition changes.

This is Hash-to-Min (Rastogi et al., 2013) with the partition-aware stars of Park et al. (2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.scratch import materialize

EDGES_PER_PARTITION = 200_000

# The multipliers of the SplitMix64 finalizer.
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

_STAR_EDGES_SCHEMA = "node bigint, other bigint, label bigint, root bigint, is_home boolean, settled boolean"


def connected_components(
    edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Find the connected components of `edges` (non-null bigint `node`, `other` and `label`).

    Returns one row per connected `node`, with a `root` that identifies its component and the
    minimum `label` on the component's edges. Each iteration is materialized to shared storage.
    """
    stars = materialize(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, stars.count() // edges_per_part + 1)
    partition_cols = {
        f"{endpoint}_part": F.pmod(F.xxhash64(endpoint), F.lit(num_partitions))
        for endpoint in ("node", "other")
    }
    target_partition = F.explode(
        F.array_distinct(F.array(*partition_cols)).cast("array<int>")
    )
    while True:
        non_loop_edges = stars.filter("node != other").select("node", "other", "label")
        replicated_edges = non_loop_edges.withColumns(partition_cols).withColumn(
            "part", target_partition
        )
        grouped = replicated_edges.repartitionById(num_partitions, "part").groupBy(
            "part"
        )
        stars = materialize(grouped.applyInArrow(_contract_edges, _STAR_EDGES_SCHEMA))
        if stars.filter("NOT settled").isEmpty():
            return stars.filter("is_home").select("node", "root", "label")


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, given the edges `left`-`right`."""
    root = np.arange(num_nodes)
    while not np.array_equal(left_root := root[left], right_root := root[right]):
        np.minimum.at(
            root, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values. The mapping is bijective, so there are no collisions."""
    mixed = values.astype(np.uint64) * _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SECOND_FACTOR
    return mixed


def _contract_edges(edges: pa.Table) -> pa.Table:
    columns = {name: edges[name].to_numpy() for name in edges.column_names}
    endpoints = np.concatenate([columns["node"], columns["other"]])
    # Order nodes by hash: in ID order, a long chain would multiply its edges on every iteration.
    _, first_indices, node_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    partition_ids = np.concatenate([columns["node_part"], columns["other_part"]])[
        first_indices
    ]
    left, right = node_indices.reshape(2, -1)
    root = find_local_roots(left, right, len(nodes))

    min_labels = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, root[left], columns["label"])
    label = min_labels[root]

    _, leaders, group_indices = np.unique(
        root << 32 | partition_ids, return_index=True, return_inverse=True
    )
    parent = leaders[group_indices]
    parent[leaders] = root[leaders]
    converged = np.array_equal(parent[left], right) and np.array_equal(
        label[left], columns["label"]
    )
    return pa.table(
        {
            "node": nodes,
            "other": nodes[parent],
            "label": label,
            "root": nodes[root],
            "is_home": partition_ids == columns["part"][0],
            "settled": np.full(len(nodes), converged),
        }
    )
