"""Connected components of an undirected graph with orderable node ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackpulse.operators.shipping import register_module_by_value
from rackpulse.sources.scratch import materialize

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns. Each iteration links a node to its smallest neighbour as its parent
    and shortcuts to its grandparent; all other edges are relinked to their endpoints' parents
    (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). Path lengths halve on every iteration, and adjacency lists are never collected.
    """
    edges = materialize(_orient_edges(edges.toDF("end", "other_end")), "edges")
    while True:
        # Materialize the join inputs so AQE can split partitions skewed by high-degree nodes.
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("root")), "parents"
        )
        edges = materialize(_relink_to_parents(edges, parents), "edges")
        if edges.where("moved").isEmpty():
            return parents


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pd.DataFrame:
    """Compute components in memory, with the same output format as :func:`connected_components`."""
    codes, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    src_idx, dst_idx = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[src_idx] != root[dst_idx]).any():
        root_pairs = np.sort([root[src_idx], root[dst_idx]], axis=0)
        np.minimum.at(root, root_pairs[1], root_pairs[0])
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[is_non_root], "root": nodes[root[is_non_root]]})


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("end", "other_end")
    oriented = edges.withColumns(
        {"node": F.greatest(*endpoints), "root": F.least(*endpoints)}
    )
    return oriented.drop(*endpoints).where("node != root")


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents.toDF("node", "parent"), "node").join(
        parents.toDF("root", "above_root"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("parent")
    return _orient_edges(
        joined.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("end"),
            F.coalesce("above_root", "root").alias("other_end"),
            (~is_parent_edge | F.col("above_root").isNotNull()).alias("moved"),
        )
    )
