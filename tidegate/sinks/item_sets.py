"""Write and read a run's seven item sets as TSV for manual auditing.

The sets are written concurrently, followed by a manifest of their files and row counts. Readers
load only the files in the manifest, so they never see a partial write or a mix of two runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import storage
from tidegate.operators.classify import ITEM_SETS, count_item_sets
from tidegate.session import run_concurrently
from tidegate.sinks.ledger import MissingDataError
from tidegate.sources.tsv import read_tsv, write_tsv

_COLUMN_TYPES = {
    "qid": "string",
    "log_ts": "long",
    "username": "string",
    "usage_count": "long",
}
_MANIFEST = "_MANIFEST.json"


class IncompleteItemSetsError(MissingDataError):
    """Raised when a folder does not contain the complete item sets of the requested run."""


def write_item_sets(
    classified: DataFrame, folder: str, row_counts: Mapping[str, int] | None = None
) -> str:
    """Overwrite ``<folder>/<set>`` for every set and return the write's unique id (its *edition*).

    An empty set is written as a header-only file. ``classified`` is scanned once per set, so it
    should be materialized. The per-set ``row_counts`` are computed if not provided.
    """
    spark = classified.sparkSession
    writes = [
        partial(write_tsv, item_set.of(classified), f"{folder}/{name}")
        for name, item_set in ITEM_SETS.items()
    ]
    counts, *_ = run_concurrently(
        spark, lambda: row_counts or count_item_sets(classified).first(), *writes
    )
    manifest_entries = {
        name: {
            "rows": counts[f"n_{name}"],
            "files": _get_file_sizes(spark, f"{folder}/{name}"),
        }
        for name in ITEM_SETS
    }
    edition = uuid.uuid4().hex
    storage.write_json(
        spark, f"{folder}/{_MANIFEST}", {"edition": edition, "sets": manifest_entries}
    )
    return edition


def read_item_sets(
    spark: SparkSession,
    folder: str,
    edition: str | None = None,
    *,
    count_rows: bool = False,
) -> DataFrame:
    """Read all sets into one DataFrame, labeled by ``set_name``. Columns a set lacks are null.

    Raises :class:`IncompleteItemSetsError` unless the file names and sizes match the manifest
    and the manifest matches ``edition``, if given. With ``count_rows``, also reads the sets
    eagerly and validates their row counts.
    """
    manifest = _read_manifest(spark, folder)
    if edition not in (None, manifest["edition"]):
        raise IncompleteItemSetsError(
            f"Another run has replaced the item sets in {folder}"
        )
    paths = {}
    for name, entry in manifest["sets"].items():
        if _get_file_sizes(spark, f"{folder}/{name}") != entry["files"]:
            raise IncompleteItemSetsError(
                f"The files of {folder}/{name} are not those of the manifest"
            )
        paths[name] = [f"{folder}/{name}/{file}" for file in sorted(entry["files"])]
    item_sets = _read_and_union_sets(spark, paths)
    if count_rows:
        actual_counts = dict(item_sets.groupBy("set_name").count().collect())
        for name, entry in manifest["sets"].items():
            if actual_counts.get(name, 0) != entry["rows"]:
                raise IncompleteItemSetsError(
                    f"{folder}/{name} should have {entry['rows']} rows"
                )
    return item_sets


def create_empty_item_sets(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the same schema as :func:`read_item_sets`."""
    return _read_and_union_sets(spark, {name: [] for name in ITEM_SETS})


def _read_and_union_sets(
    spark: SparkSession, paths: Mapping[str, list[str]]
) -> DataFrame:
    dfs = []
    for name, item_set in ITEM_SETS.items():
        schema = ", ".join(
            f"{column} {_COLUMN_TYPES[column]}" for column in item_set.shown
        )
        dfs.append(
            read_tsv(spark, paths[name], schema).select(
                F.lit(name).alias("set_name"), "*"
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    path = f"{folder}/{_MANIFEST}"
    if not storage.exists(spark, path):
        raise IncompleteItemSetsError(
            f"{folder} has no manifest, so no write of it has ended"
        )
    try:
        return storage.read_marker(spark, path)
    except ValueError as error:
        raise IncompleteItemSetsError(f"The manifest of {folder} is cut off") from error


def _get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    return {
        name: file.size for name, file in storage.list_data_files(spark, folder).items()
    }
