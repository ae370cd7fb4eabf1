"""Build change commands from decisions and apply them to the site's state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.checks import SUCCESSFUL
from tidegate.operators.events import ITEM_NAMESPACE, PROTECT, PROTECTION_LOG, UNPROTECT
from tidegate.policy import ADD, DEFAULT_POLICY, Policy

# Protection level that allows all users to perform an action.
_OPEN_LEVEL = "all"


def build_change_commands(
    decisions: DataFrame, run_ts: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one command per successful decision, or none in a dry run.

    The page may change between this run and the write, so each command includes an
    ``expected_state`` for the client to verify before writing.
    """
    should_apply = (F.col("outcome") == SUCCESSFUL) & F.lit(not policy.dry_run)
    return decisions.filter(should_apply).select(
        "qid",
        F.lit(run_ts).cast("long").alias("run_ts"),
        "direction",
        "page_id",
        F.lit(policy.target.kind).alias("kind"),
        _by_direction(policy.target.level, _OPEN_LEVEL).alias("level"),
        _by_direction(policy.target.expiry, None).alias("expiry"),
        _by_direction("unprotected", "semiprotected").alias("expected_state"),
        _by_direction(policy.add_reason, policy.lift_reason).alias("reason"),
    )


def commands_to_changes(commands: DataFrame) -> DataFrame:
    """Convert commands to restriction table upserts and deletes (flagged as ``removed``)."""
    is_add = F.col("direction") == ADD
    return commands.select(
        F.col("page_id").alias("pr_page"),
        F.col("kind").alias("pr_type"),
        F.when(is_add, F.col("level")).alias("pr_level"),
        F.when(is_add, F.col("expiry")).alias("pr_expiry"),
        (~is_add).alias("removed"),
    )


def apply_commands(restrictions: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the restriction table with ``commands`` merged in. The merge is idempotent."""
    changes = commands_to_changes(commands)
    merge_keys = ["pr_page", "pr_type"]
    unchanged = restrictions.join(changes.select(*merge_keys), merge_keys, "left_anti")
    return unchanged.unionByName(changes.filter(~F.col("removed")).drop("removed"))


def commands_to_events(
    commands: DataFrame, first_id: int, log_ts: int, actor_id: int
) -> DataFrame:
    """Convert ``commands`` to raw log rows, so later runs treat the added protections as managed.

    IDs are unique and at least ``first_id``, but not consecutive. ``commands`` must be
    materialized so that a retried task reads the same rows and assigns the same IDs.
    """
    return commands.select(
        (F.monotonically_increasing_id() + first_id).alias("log_id"),
        F.lit(PROTECTION_LOG).alias("log_type"),
        _by_direction(PROTECT, UNPROTECT).alias("log_action"),
        F.lit(f"{log_ts:014d}".encode()).alias("log_timestamp"),
        F.lit(actor_id).cast("long").alias("log_actor"),
        F.lit(ITEM_NAMESPACE).alias("log_namespace"),
        F.col("qid").cast("binary").alias("log_title"),
        F.col("page_id").alias("log_page"),
        F.col("reason").alias("log_comment"),
    )


def _by_direction(add_value: str, lift_value: str | None) -> Column:
    return F.when(F.col("direction") == ADD, add_value).otherwise(lift_value)
