"""Connected components for ids linked by shared sessions or addresses.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node is merged into the
neighbour with the lowest random priority, which removes a constant fraction of the nodes in
expectation. The number of iterations is therefore logarithmic in the length of the longest chain.
Each task also merges the components within its own partition, which saves further iterations.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import filter_not_null, lookup
from retailmart.workspace import materialize

# Limits task memory to a million buffered edges at Spark's default Arrow batch size.
_MAX_BUFFERED_BATCHES = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_linked_members(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group the members that share a ``link_col`` value, directly or transitively.

    Returns each distinct non-null member with ``group_id``, the smallest member of its group, and
    ``group_size``. Null links are ignored. Each member is connected only to the smallest member
    with the same link value, so a link with n members produces n - 1 edges.
    """
    member_links = materialize(
        filter_not_null(df, member_col)
        .select(F.col(member_col).alias("node"), link_col)
        .distinct()
    )
    hubs = (
        member_links.groupBy(link_col)
        .agg(F.min("node").alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    labels = find_connected_components(
        lookup(member_links, hubs, link_col).select("node", "other")
    )
    groups = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    node_groups = lookup(labels, groups, "label")
    return (
        member_links.select("node")
        .distinct()
        .join(node_groups, "node", "left")
        .select(
            F.col("node").alias(member_col),
            F.coalesce("least", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's component ``label`` from (``node``, ``other``) edges, ignoring self-loops."""
    label_mappings = []
    for seed in count():
        edges = edges.filter(F.col("node") != F.col("other"))
        edges = materialize(edges.distinct())
        if label_mappings and edges.isEmpty():
            break
        labels = materialize(_contract_graph(edges, seed))
        label_mappings.append(labels)
        edges = _relabel(_relabel(edges, labels, "node"), labels, "other")

    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        labels = materialize(_relabel(previous_labels, labels, "label"))
    return labels


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(df, labels.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction iteration, mapping each ``node`` to the ``label`` it is merged into."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    # A high-degree node's edges may be split across tasks, each of which proposes a label for it.
    neighbourhoods = symmetric_edges.hint("rebalance", "node").select(
        "node",
        "other",
        F.xxhash64(F.lit(seed), "node").alias("node_priority"),
        F.xxhash64(F.lit(seed), "other").alias("other_priority"),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    proposals = neighbourhoods.mapInArrow(
        _propose_labels, f"node {node_type}, label {node_type}, priority bigint"
    )
    min_proposal = F.min(F.struct("priority", "label"))
    return proposals.groupBy("node").agg(min_proposal["label"].alias("label"))


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node reachable through the buffered edges."""
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(buffered)
        nodes = pa.concat_arrays(
            edges["node"].chunks + edges["other"].chunks
        ).dictionary_encode()
        codes = nodes.indices.to_numpy()
        priority = np.empty(len(nodes.dictionary), np.int64)
        priority[codes] = np.concatenate(
            [edges["node_priority"], edges["other_priority"]]
        )

        by_priority = np.argsort(priority)
        src, dst = np.argsort(by_priority)[codes].reshape(2, -1)
        labels = by_priority[_find_component_roots(src, dst, len(priority))]
        yield pa.record_batch(
            [
                nodes.dictionary.take(by_priority),
                nodes.dictionary.take(labels),
                priority[labels],
            ],
            names=["node", "label", "priority"],
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root
