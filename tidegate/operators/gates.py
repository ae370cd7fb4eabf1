"""Run size safeguards: block oversized batches and cap the number of attempts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.literals import literal_table
from tidegate.operators.classify import usage_desc_order
from tidegate.operators.ordering import top_n_per_group, with_row_numbers
from tidegate.operators.sizing import estimate_range_partitions
from tidegate.policy import DIRECTIONS, DEFAULT_POLICY, Policy

HELD = "held"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchSizeGate:
    """An all-or-nothing size check on the batch for one direction.

    An unusually large batch is more likely caused by a bad usage snapshot than by a real change.
    """

    direction: str
    candidates: int
    size_limit: int | None

    @property
    def is_open(self) -> bool:
        """Whether the batch may be processed."""
        return self.size_limit is None or self.candidates <= self.size_limit

    @property
    def released(self) -> int:
        """The number of candidates released for processing."""
        return self.candidates if self.is_open else 0


def check_gates(
    set_sizes: Mapping[str, int], policy: Policy = DEFAULT_POLICY
) -> list[BatchSizeGate]:
    """Return the gate for each direction, logging a warning for each oversized batch."""
    gates = [
        BatchSizeGate(d, set_sizes[f"n_to_{d}"], policy.size_limit(d))
        for d in DIRECTIONS
    ]
    for gate in gates:
        if not gate.is_open:
            _log.warning(
                "Holding the whole %s batch: its %d candidates exceed the limit of %d",
                gate.direction,
                gate.candidates,
                gate.size_limit,
            )
    return gates


def gates_to_dataframe(
    spark: SparkSession, gates: Sequence[BatchSizeGate]
) -> DataFrame:
    """Return a DataFrame with one row per gate."""
    return literal_table(
        spark,
        [
            (g.direction, g.candidates, g.size_limit, g.is_open, g.released)
            for g in gates
        ],
        "direction string, candidates long, size_limit long, is_open boolean, released long",
    )


def cap_candidates(candidates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank candidates within each direction as ``position`` and apply the hard limit, if any.

    The limit counts attempts rather than successes, so it is applied before the checks.
    """
    if policy.hard_limit is None:
        num_partitions = estimate_range_partitions(candidates)
        return with_row_numbers(
            candidates, ["direction"], usage_desc_order(), num_partitions
        ).drop("group_size")
    return top_n_per_group(
        candidates, ["direction"], usage_desc_order(), max(policy.hard_limit, 1)
    )
