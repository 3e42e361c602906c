"""Connected components of a graph with long node ids."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import mix64
from kerbflow.support.joins import compute_salt
from kerbflow.support.scratch import materialize_to_parquet

EDGES_PER_TASK = 2**20


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract a partition of edges into stars, pointing each node at the root of its local component.

    Roots are chosen in hash order, which makes long descending chains unlikely for any graph.
    """
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    _, first_indices, node_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = np.arange(len(first_indices))
    left, right = np.split(node_indices, 2)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(root))
    return pa.table({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component. Root nodes have no row of their own.

    ``links`` is a two-column edge list. Tasks contract their partition of the edges until no node has
    multiple parents, then pointer jumping flattens the trees. Edges are partitioned by child node,
    and each task emits at most one per child, so even a giant component never lands in one partition.
    """
    links = materialize_to_parquet(links.toDF("node", "parent"))
    while True:
        partition_id = F.pmod(
            F.xxhash64("node"), F.lit(max(ceil(links.count() / links_per_task), 1))
        )
        partitions = links.withColumn("share", partition_id).groupBy("share")
        links = materialize_to_parquet(
            partitions.applyInArrow(_contract_edges, "node long, parent long")
        )
        if links.groupBy("node").count().filter("count > 1").isEmpty():
            break
    while True:
        salted_df = links.withColumn("salt", compute_salt(links, "node"))
        grandparents_df = links.toDF("parent", "grandparent")
        jumps_df = materialize_to_parquet(
            salted_df.select("parent", "salt")
            .distinct()
            .join(grandparents_df, "parent")
        )
        if jumps_df.isEmpty():
            return links.toDF("node", "root")
        joined_df = salted_df.join(jumps_df, ["parent", "salt"], "left")
        links = materialize_to_parquet(
            joined_df.select(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            )
        )
