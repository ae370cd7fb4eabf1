"""Skew-resistant sorting, ranking and window operations.

A window processes each group in a single task, which fails for large groups such as "all add
candidates" or "all events of the sandbox item". This module instead range-partitions the rows into
evenly sized *slices*. A large group then spans many slices that are processed in parallel, and only
one partial aggregate per slice is carried forward to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegate.operators.sizing import estimate_range_partitions, shuffle_partitions
from tidegate.storage import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_INDEX = "_index"
_CARRIED = "_carried"


def top_row_per_key(
    frame: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``by`` values for each key. Nulls rank lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in frame.columns if name not in (*keys, *by)]
    top_row = F.max(F.struct(*by, *other_cols)).alias("best")
    return frame.groupBy(*keys).agg(top_row).select(*keys, "best.*")


def sort_materialized(frame: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows of a materialized table, choosing the partition count from its size."""
    if (num_partitions := estimate_range_partitions(frame)) is None:
        return frame.orderBy(*order_by)
    return frame.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def with_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    ``keys`` must be non-null and low-cardinality, such as direction or snapshot date. The broadcast
    offset table then has at most as many rows as there are slices plus groups.
    """
    sliced_df = _sort_into_slices(frame, [*keys, *order_by], num_slices)
    group_window = Window.partitionBy(*keys)
    cumulative_rows = F.sum("rows").over(group_window.orderBy(_SLICE))
    offsets_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(F.count("*").alias("rows"), F.max(_INDEX).alias("last_index"))
        .select(
            *keys,
            _SLICE,
            (cumulative_rows - F.col("last_index")).alias(_CARRIED),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (F.col(_INDEX) + F.col(_CARRIED)).alias("position")
    joined_df = sliced_df.join(F.broadcast(offsets_df), [*keys, _SLICE])
    return joined_df.select(*frame.columns, position, "group_size")


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group with their ``position``. Assumes few groups."""
    # Up to this threshold, Spark applies the window group limit in each task before the shuffle.
    threshold = frame.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        ranked_df = with_row_numbers(frame, keys, order_by).drop("group_size")
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked_df = frame.withColumn("position", F.row_number().over(window))
    position = F.col("position")
    return ranked_df.filter(position <= n).withColumn("position", position.cast("long"))


@dataclass(frozen=True)
class Timelines:
    """Ordered rows for many non-null keys, some of which may be heavily skewed.

    Only the first key in a slice can continue from an earlier slice. ``spanning`` holds the rows of
    just those keys, and the aggregates broadcast from it have at most one row per slice.
    Set ``chained`` for multi-step use: it materializes those aggregates so that each step does not
    replan the earlier ones.
    """

    key: str
    sliced: DataFrame
    spanning: DataFrame
    chained: bool

    @classmethod
    def of(
        cls, frame: DataFrame, key: str, order_by: Order, *, chained: bool = False
    ) -> Timelines:
        """Build timelines by sorting the rows of each ``key`` by ``order_by``."""
        sliced_df = _sort_into_slices(frame, [key, *order_by])
        leading_keys_df = sliced_df.filter(F.col(_INDEX) == 0).select(key)
        spanning_df = sliced_df.join(F.broadcast(leading_keys_df), key, "left_semi")
        return cls(key, _repartition_by_slice(sliced_df), spanning_df, chained)

    def with_previous(self, *columns: str) -> Timelines:
        """Add ``previous``, a struct of the prior row's ``columns``; null for a key's first row."""
        row = F.struct(*columns)
        previous = F.ifnull(F.lag(row).over(self._within_slice()), _CARRIED)
        return self._with("previous", previous, F.max_by(row, _INDEX), F.last)

    def with_running_count(self, name: str, condition: Column) -> Timelines:
        """Add column ``name``, the inclusive running count per key of ``condition`` matches."""
        window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_count = F.count_if(condition).over(window) + F.ifnull(
            _CARRIED, F.lit(0)
        )
        return self._with(name, running_count, F.count_if(condition), F.sum)

    def rows(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal ones."""
        return self.sliced.drop(_SLICE, _INDEX)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, _SLICE).orderBy(_INDEX)

    def _with(
        self,
        name: str,
        value: Column,
        partial_agg: Column,
        combine: Callable[[str], Column],
    ) -> Timelines:
        """Add ``value`` as column ``name``.

        ``value`` can read ``_CARRIED``, the combined aggregates of the key's preceding slices.
        """
        window = Window.partitionBy(self.key).orderBy(_SLICE)
        carryover = combine("summary").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            self.spanning.groupBy(self.key, _SLICE)
            .agg(partial_agg.alias("summary"))
            .select(self.key, _SLICE, carryover.alias(_CARRIED))
            .filter(F.col(_CARRIED).isNotNull())
        )
        if self.chained:
            carryover_df = materialize(carryover_df, "carries")

        def add_column(df: DataFrame) -> DataFrame:
            joined_df = df.join(F.broadcast(carryover_df), [self.key, _SLICE], "left")
            return joined_df.withColumn(name, value).drop(_CARRIED)

        spanning_df = add_column(_repartition_by_slice(self.spanning))
        return Timelines(self.key, add_column(self.sliced), spanning_df, self.chained)


def _sort_into_slices(
    frame: DataFrame, order_by: Order, num_slices: int | None = None
) -> DataFrame:
    """Sort ``frame`` and add each row's slice ID and 0-based index within the slice.

    Spark resamples the range boundaries on every execution. The result is materialized so that all
    readers and retried tasks see the same slices.
    """
    # The lower 33 bits of the generated ID hold the row index within the partition.
    index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partition_args = [num_slices] if num_slices else []
    sorted_df = frame.repartitionByRange(
        *partition_args, *order_by
    ).sortWithinPartitions(*order_by)
    sliced_df = sorted_df.withColumns({_SLICE: F.spark_partition_id(), _INDEX: index})
    return materialize(sliced_df, "sorted")


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Assign each slice its own partition, avoiding the collisions of hash partitioning."""
    return df.repartitionById(shuffle_partitions(df), _SLICE)
