"""Skew-aware joins that keep partitions balanced in the presence of hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidegate.operators.sizing import (
    fits_broadcast,
    hint_recurring_join,
    shuffle_partitions,
)

Keys = str | Sequence[str]

# Number of values the top-k sketch tracks per key, and number of most frequent values it reports.
_TRACKED_VALUES, _REPORTED_VALUES = 2000, 500

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 16
_SALT = "_salt"


class SkewProfile:
    """Hot-value statistics for each of a table's join ``keys``.

    Computed lazily on first use, in a single pass with fixed-size sketches.
    """

    def __init__(self, rows: DataFrame, *keys: Keys) -> None:
        self._rows = rows
        self._keys = [_key_columns(key) for key in keys]

    def salts(self, key: Keys) -> Column | None:
        """Return the salt count for each row's ``key`` value, or ``None`` if no value is hot."""
        total_rows, *top_values = self._summaries
        num_buckets = _SALTS_PER_PARTITION * shuffle_partitions(self._rows)
        rows_per_salt = max(total_rows / num_buckets, _MIN_ROWS_PER_SALT)
        by_salt_count = defaultdict(list)
        for value_hash, count in top_values[self._keys.index(_key_columns(key))]:
            if count > rows_per_salt:
                by_salt_count[2 ** math.ceil(math.log2(count / rows_per_salt))].append(
                    value_hash
                )
        key_hash = F.xxhash64(*_key_columns(key))
        cases = [
            F.when(key_hash.isin(hashes), n) for n, hashes in by_salt_count.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None

    @cached_property
    def _summaries(self) -> Row:
        sizes = F.lit(_REPORTED_VALUES), F.lit(_TRACKED_VALUES)
        sketches = [
            F.call_function("approx_top_k", F.xxhash64(*key), *sizes)
            for key in self._keys
        ]
        return self._rows.agg(F.count("*"), *sketches).first()


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "inner",
    skew: SkewProfile | None = None,
    *,
    exploded: bool = False,
    recurring: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed or null, to a ``dimension`` with few rows per key.

    If either side is within Spark's broadcast threshold, the other side is not shuffled.
    Otherwise, hot keys are salted and their dimension rows replicated for each salt; other keys
    are joined as usual. If the facts are expensive to compute or are joined several times, pass
    the ``skew`` profile of a cheaper table that is at least as skewed.

    Spark's size estimate ignores rows added by generators, so ``exploded`` facts are never
    broadcast, regardless of their estimated size. A ``recurring`` join (one executed on every
    run) only broadcasts very small tables.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = _key_columns(on)
    if fits_broadcast(dimension, recurring=recurring):
        return facts.join(F.broadcast(dimension) if exploded else dimension, keys, how)
    if not exploded and fits_broadcast(facts, recurring=recurring):
        # Spark broadcasts the left side only for inner joins. For the other join types, use the
        # fact keys to prefilter the dimension during the scan.
        if how != "inner":
            dimension = dimension.join(
                facts.select(*keys).distinct(), keys, "left_semi"
            )
        return facts.join(dimension, keys, how)

    if exploded or recurring:
        dimension = dimension.hint("merge")
    num_salts = (skew or SkewProfile(facts, keys)).salts(keys)
    if num_salts is None:
        return facts.join(dimension, keys, how)
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    hashable_columns = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salted_facts = facts.withColumn(_SALT, F.pmod(F.hash(*hashable_columns), num_salts))
    salted_dimension = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [*keys, _SALT], how).drop(_SALT)


def flag_listed(
    items: DataFrame, listed_items: DataFrame | None, flag_column: str
) -> DataFrame:
    """Add a non-null ``flag_column`` indicating whether each ``qid`` is in ``listed_items``."""
    if listed_items is None:
        return items.withColumn(flag_column, F.lit(False))
    flags = listed_items.select("qid").distinct().withColumn(flag_column, F.lit(True))
    joined = items.join(hint_recurring_join(flags), "qid", "left")
    return joined.withColumn(flag_column, F.col(flag_column).isNotNull())


def _key_columns(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
