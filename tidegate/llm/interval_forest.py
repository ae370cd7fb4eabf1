"""Merkle trees whose nodes are labelled with the interval of leaf ranks they cover.

The intervals are nested, so no parent or child pointers are needed. A leaf's ancestors are the
nodes whose intervals contain its rank. Its siblings under an ancestor cover that ancestor's
interval, excluding the child that contains the leaf. All nodes in a level except the last have the
same width, so bucketing ranks by that width turns the range join into an equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import storage
from tidegate.functions.literals import explode_literal_rows
from tidegate.functions.log_fields import integer_divide
from tidegate.operators.joins import lookup

_NODES_SCHEMA = (
    "tree long, size long, level int, bucket long, low long, high long, digest string, "
    "children array<struct<low:long,high:long,digest:string>>"
)


def sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated ``parts`` as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def compute_merkle_root(leaf: Column, path: Column) -> Column:
    """Compute the Merkle root from a ``leaf`` digest and the sibling digests on its ``path``."""
    return F.aggregate(
        path, leaf, lambda acc, step: sha256_concat(step["left"], acc, step["right"])
    )


@dataclass(frozen=True)
class MerkleForest:
    """The internal nodes of a collection of Merkle trees, stored by level in ``folder``.

    Each leaf has a ``tree`` id, the tree's ``size`` in leaves, a zero-based ``rank`` and a
    ``digest``. A node covers the ranks in ``[low, high)``. The tallest tree has ``depth`` levels.
    """

    spark: SparkSession
    folder: str
    fanout: int
    depth: int

    @classmethod
    def grow(
        cls, leaves: DataFrame, folder: str, fanout: int, max_tree_size: int
    ) -> MerkleForest:
        """Build the trees bottom-up, hashing groups of ``fanout`` nodes until each has one root."""
        rank, depth = F.col("rank"), 0
        nodes = leaves.withColumns({"low": rank, "high": rank + 1})
        while fanout**depth < max_tree_size:
            depth += 1
            bucket = integer_divide(F.col("low"), fanout**depth).alias("bucket")
            sibling_groups = nodes.filter("high - low < size").groupBy(
                "tree", "size", bucket
            )
            parents = sibling_groups.agg(
                F.lit(depth).alias("level"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias(
                    "children"
                ),
            ).withColumn("digest", sha256_concat(F.array_join("children.digest", "")))
            nodes = storage.store(parents, f"{folder}/{depth}")
        return cls(leaves.sparkSession, folder, fanout, depth)

    def nodes(self, min_level: int = 1, max_level: int | None = None) -> DataFrame:
        """Read the nodes from ``min_level`` to ``max_level`` inclusive; defaults to all levels."""
        paths = [f"{self.folder}/{level}" for level in range(1, self.depth + 1)]
        return self.spark.read.schema(_NODES_SCHEMA).parquet(
            *paths[min_level - 1 : max_level]
        )

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree`` with more than one leaf."""
        return self.nodes().filter("low = 0 AND high = size").select("tree", "digest")

    def with_paths(self, leaves: DataFrame) -> DataFrame:
        """Add each leaf's Merkle ``path``: its ``left`` and ``right`` sibling digests per level.

        ``leaves`` should be materialized. Leaves in the same bucket share all their ancestors, so
        ancestors are joined once per bucket. Per-leaf sibling digests are never shuffled.
        """
        bucketed_leaves = leaves.withColumn(
            "bucket", integer_divide(F.col("rank"), self.fanout)
        )
        parents = self.nodes(1, 1).select("tree", "bucket", "children")
        parent_paths = parents.join(
            self._paths_above(bucketed_leaves), ["tree", "bucket"], "left"
        )
        leaf_siblings = F.when(F.col("size") > 1, _sibling_digests(F.col("rank")))
        path = F.concat(
            F.array_compact(F.array(leaf_siblings)), F.ifnull("above", F.array())
        )
        joined = lookup(bucketed_leaves, parent_paths, ["tree", "bucket"], "left")
        return joined.select(*leaves.columns, path.alias("path"))

    def _paths_above(self, bucketed_leaves: DataFrame) -> DataFrame:
        """Return the sibling digests at all higher levels for each leaf bucket."""
        widths = [(level, self.fanout**level) for level in range(2, self.depth + 1)]
        first_rank = (F.col("bucket") * self.fanout).alias("rank")
        buckets = storage.materialize(
            bucketed_leaves.select("tree", "size", first_rank).distinct(), "runs"
        )
        probes = (
            buckets.select("*", explode_literal_rows(widths, "level int, width long"))
            .filter(F.col("width") < F.col("size") * self.fanout)
            .select("tree", "level", F.expr("rank div width").alias("bucket"), "rank")
        )
        # The join is skewed towards the few nodes near each root; lookup salts those hot keys.
        ancestors = lookup(probes, self.nodes(2), ["tree", "level", "bucket"])
        step = F.struct("level", _sibling_digests(F.col("rank")).alias("siblings"))
        return (
            ancestors.filter("low <= rank AND rank < high")
            .groupBy("tree", integer_divide(F.col("rank"), self.fanout).alias("bucket"))
            .agg(F.sort_array(F.collect_list(step))["siblings"].alias("above"))
        )


def _sibling_digests(rank: Column) -> Column:
    """Concatenate the digests of the ``children`` on each side of the one containing ``rank``."""
    left = F.filter("children", lambda child: child["high"] <= rank)
    right = F.filter("children", lambda child: child["low"] > rank)
    return F.struct(
        F.array_join(left["digest"], "").alias("left"),
        F.array_join(right["digest"], "").alias("right"),
    )
