"""Connected components of an arbitrarily large graph, using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.operators.joins import SkewProfile, lookup
from tidegate.storage import materialize

EDGES_SCHEMA = "node long, partner long"


def components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` and ``partner`` in ``edges`` with the minimum id in its ``component``.

    In each iteration, a task takes up to ``edges_per_task`` edges and contracts each local
    component to its smallest node. Nodes that appear in multiple tasks connect those components,
    producing the edges for the next iteration. Edges are partitioned by one endpoint to co-locate
    neighbours. The final iteration runs once the remaining edges fit in a single task.
    """
    node, partner = F.col("node"), F.col("partner")
    label_history: list[DataFrame] = []
    while True:
        edges = materialize(edges.select(node, partner).distinct(), "edges")
        min_tasks = (
            1 if label_history else edges.sparkSession.sparkContext.defaultParallelism
        )
        num_tasks = max(math.ceil(edges.count() / edges_per_task), min_tasks)
        partitioned = _partition_edges(edges, num_tasks, seed=len(label_history))
        contracted = materialize(
            partitioned.mapInArrow(_contract_edges, EDGES_SCHEMA), "stars"
        )
        if num_tasks == 1:
            break
        labels = materialize(
            contracted.groupBy(node).agg(F.min(partner).alias("name")), "names"
        )
        label_history.append(labels)
        edges = lookup(contracted, labels, "node").select(
            F.col("name").alias("node"), partner
        )
        edges = edges.filter(node != partner)

    result = contracted.withColumnRenamed("partner", "component")
    for labels in reversed(label_history):
        relabelled = lookup(
            labels, result.withColumnRenamed("node", "name"), "name", "left"
        )
        result = relabelled.select(
            node, F.coalesce("component", "name").alias("component")
        )
    return result


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node via the edges ``left``-``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Partition edges by a randomly chosen endpoint, salting hot keys to mitigate skew."""
    if num_partitions == 1:
        return edges.coalesce(1)
    by_node = F.xxhash64(F.lit(seed), "node") < F.xxhash64(F.lit(seed), "partner")
    keyed = edges.withColumn(
        "end", F.when(by_node, F.col("node")).otherwise(F.col("partner"))
    )
    num_salts = SkewProfile(keyed, "end").salts("end")
    salt = (
        F.lit(0) if num_salts is None else F.pmod(F.hash("node", "partner"), num_salts)
    )
    return keyed.repartition(num_partitions, F.xxhash64(F.lit(seed), "end", salt)).drop(
        "end"
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(edges), return_inverse=True)
        roots = label_components(len(nodes), left, right)
        yield pa.record_batch({"node": nodes, "partner": nodes[roots]})
