"""A Merkle manifest of a dataset: one root hash over all rows, and an inclusion proof for each.

A row's *leaf* is the SHA-256 of its fields, each serialized as ``-`` if null, and otherwise as its
UTF-8 byte length, a colon and its text. The leaves of a group, such as a language, form a tree
ordered by id. The *subroots* of these trees, ordered bytewise by group, form the top-level tree.

Null ids and the null group sort first. Null and empty texts have different leaves, and texts are
never truncated before hashing. Rows that share an id are ordered by leaf hash, and each duplicate
row gets its own leaf. An empty table has no root. Columns that are not among the fields are
ignored. Only built-in functions are used, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import storage
from tidegate.llm.interval_forest import (
    MerkleForest,
    sha256_concat,
    compute_merkle_root,
)
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.ordering import with_row_numbers

_HEAD_NAME = "_MANIFEST"


@dataclass(frozen=True)
class ManifestLayout:
    """The key column, grouping column, hashed fields and tree fanout of a manifest."""

    key: str = "doc_id"
    group: str = "lang"
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("A node needs room for at least two children")

    def leaf(self) -> Column:
        """Return an expression for a row's leaf hash."""
        return sha256_concat(*(_written(F.col(name)) for name in self.fields))


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in ``folder``. Its marker file is written last, making the commit atomic."""

    folder: str
    layout: ManifestLayout
    root: str | None
    of_rows: MerkleForest
    of_groups: MerkleForest

    @classmethod
    def build(
        cls, df: DataFrame, folder: str, layout: ManifestLayout = ManifestLayout()
    ) -> Manifest:
        """Hash all rows of ``df`` in one scan and write the manifest to a new ``folder``."""
        spark, fanout = df.sparkSession, layout.fanout
        if storage.exists(spark, folder):
            raise FileExistsError(
                f"{folder} is there already, and a manifest is never replaced"
            )
        leaves_df, groups_df = _rank_leaves(df, layout)
        leaves_df = storage.store(leaves_df, f"{folder}/leaves")
        n_groups, max_group_size = groups_df.agg(F.count("*"), F.max("size")).first()
        row_forest = MerkleForest.grow(
            leaves_df, f"{folder}/row_nodes", fanout, max_group_size or 0
        )
        subroots_df = _with_global_row_number(
            groups_df.join(row_forest.roots(), "tree", "left"), "tree"
        ).select(
            "group",
            F.col("tree").alias("row_tree"),
            F.col("size").alias("rows"),
            F.lit(0).cast("long").alias("tree"),
            F.lit(n_groups).cast("long").alias("size"),
            (F.col("position") - 1).alias("rank"),
            F.ifnull("digest", "lone_leaf").alias("digest"),
        )
        subroots_df = storage.store(subroots_df, f"{folder}/subroots")
        group_forest = MerkleForest.grow(
            subroots_df, f"{folder}/group_nodes", fanout, n_groups
        )
        root = (
            (group_forest.roots() if n_groups > 1 else subroots_df)
            .agg(F.max("digest"))
            .first()[0]
        )
        metadata = {
            "layout": asdict(layout),
            "root": root,
            "depths": [row_forest.depth, group_forest.depth],
        }
        storage.write_marker(spark, f"{folder}/{_HEAD_NAME}", metadata)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load an existing manifest from ``folder``."""
        metadata = storage.read_marker(spark, f"{folder}/{_HEAD_NAME}")
        layout = ManifestLayout(
            **{**metadata["layout"], "fields": tuple(metadata["layout"]["fields"])}
        )
        forests = (
            MerkleForest(spark, f"{folder}/{name}", layout.fanout, depth)
            for name, depth in zip(("row_nodes", "group_nodes"), metadata["depths"])
        )
        return cls(folder, layout, metadata["root"], *forests)

    def subroots(self) -> DataFrame:
        """Return each group's ``rows`` count and ``subroot``, to find where dataset copies differ."""
        subroots_df = self._table("subroots").select("group", "rows", "digest")
        return subroots_df.toDF(self.layout.group, "rows", "subroot")

    def proofs(self) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof lists the concatenated ``left`` and ``right`` sibling digests, from the leaf up.
        Use :func:`~tidegate.llm.interval_forest.compute_merkle_root` to check one without the manifest.
        """
        return self._with_proofs(self._table("leaves"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row, returning the :meth:`proofs` columns, ``folded_root`` and ``verified``.

        If several entries share a row's key, the first with the same leaf hash is used, falling back
        to the first overall. A row whose key is not in the manifest gets nulls and fails verification.
        """
        leaves_df = self._table("leaves").withColumn("name", _written(F.col("key")))
        entry_columns = ["tree", "rank", "size", "digest"]
        entries_df = leaves_df.select(
            "name", "digest", F.struct(*entry_columns).alias("entry")
        )
        first_by_key = entries_df.groupBy("name").agg(F.min("entry").alias("first"))
        first_by_leaf = entries_df.groupBy("name", F.col("digest").alias("shown"))
        first_by_leaf = first_by_leaf.agg(F.min("entry").alias("equal"))

        key = F.col(self.layout.key)
        hashed_df = df.select(key, _written(key), self.layout.leaf()).toDF(
            "key", "name", "shown"
        )
        hashed_df = storage.materialize(hashed_df, "shown-leaves")
        skew = SkewProfile(hashed_df, "name", ["name", "shown"])
        matched_df = lookup(hashed_df, first_by_key, "name", "left", skew)
        matched_df = lookup(matched_df, first_by_leaf, ["name", "shown"], "left", skew)
        matched_df = matched_df.withColumn("entry", F.ifnull("equal", "first"))
        matched_df = storage.materialize(
            matched_df.select("key", "shown", "entry.*"), "matched"
        )

        computed_root = F.when(
            F.col("leaf").isNotNull(),
            compute_merkle_root(F.col("shown"), F.col("proof")),
        )
        is_verified = F.ifnull(F.col("folded_root") == F.col("root"), F.lit(False))
        proofs_df = self._with_proofs(matched_df, "shown").withColumn(
            "folded_root", computed_root
        )
        return proofs_df.withColumn("verified", is_verified).drop("shown")

    def missing_from(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of each entry whose row is missing or modified in ``df``."""
        entries_df = (
            self._table("leaves").select("key", "digest").toDF(self.layout.key, "leaf")
        )
        return entries_df.exceptAll(df.select(self.layout.key, self.layout.leaf()))

    def _with_proofs(self, leaves_df: DataFrame, *extra_columns: str) -> DataFrame:
        group_paths_df = self.of_groups.with_paths(self._table("subroots"))
        group_paths_df = group_paths_df.select("row_tree", "digest", "path").toDF(
            "tree", "subroot", "crown"
        )
        joined_df = lookup(
            leaves_df, storage.materialize(group_paths_df, "crowns"), "tree", "left"
        )
        return self.of_rows.with_paths(joined_df).select(
            F.col("key").alias(self.layout.key),
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.concat("path", "crown").alias("proof"),
            *extra_columns,
        )

    def _table(self, name: str) -> DataFrame:
        return self.of_rows.spark.read.parquet(f"{self.folder}/{name}")


def proof_digest(proof: Column) -> Column:
    """Hash a proof's siblings into a single digest, level by level and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return sha256_concat(F.array_join(siblings, ""))


def _written(value: Column) -> Column:
    text = value.cast("string")
    return F.ifnull(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _rank_leaves(df: DataFrame, layout: ManifestLayout) -> tuple[DataFrame, DataFrame]:
    """Return the ranked leaves and their groups. A group's first position is its ``tree`` id."""
    hashed_df = df.select(layout.group, layout.key, layout.leaf()).toDF(
        "group", "key", "digest"
    )
    # Order among duplicate rows is irrelevant. A tiebreaker lets the sort spread them over partitions.
    with_tiebreaker_df = hashed_df.withColumn("copy", F.monotonically_increasing_id())
    hashed_df = storage.materialize(with_tiebreaker_df, "leaves")
    numbered_df = _with_global_row_number(hashed_df, *hashed_df.columns).withColumn(
        "name", _written(F.col("group"))
    )
    groups_df = numbered_df.groupBy("name", "group").agg(
        F.min("position").alias("tree"),
        F.count("*").alias("size"),
        F.min("digest").alias("lone_leaf"),
    )
    groups_df = storage.materialize(groups_df, "groups")
    joined_df = lookup(numbered_df, groups_df.select("name", "tree", "size"), "name")
    rank = (F.col("position") - F.col("tree")).alias("rank")
    return joined_df.select("key", "tree", "size", rank, "digest"), groups_df


def _with_global_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a one-based ``position`` ordered by ``order_by``, avoiding a single-partition sort."""
    numbered_df = with_row_numbers(df.withColumn("all", F.lit(0)), ["all"], order_by)
    return numbered_df.drop("all", "group_size")
