"""Find manual protections that were set for high usage but are missing from the legacy list."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import integer_divide, stamp_to_month
from tidegate.models.classifier import with_probability
from tidegate.models.features import log_usage
from tidegate.operators.events import EVENT_ORDER, PROTECT, protection_events
from tidegate.operators.ordering import top_row_per_key
from tidegate.operators.protection import is_trusted
from tidegate.operators.usage import item_usage
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.storage import materialize

# Feature hashing keeps the model size independent of the number of distinct words and accounts.
_HASHED_FEATURES = 2**12


def suggest_entries(
    protected_df: DataFrame,
    audit_log_df: DataFrame,
    snapshots_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    num_folds: int = 3,
) -> DataFrame:
    """Return whether each manually protected item is ``listed``, and the predicted probability.

    Features come from the comment, account and time of the event that set the protection, and the
    item's peak usage. Items are hashed by id into ``num_folds`` folds, and each fold is scored by a
    model trained on the others, so that an unlisted item's own label cannot leak into its score.
    """
    # A manually protected item is managed if and only if it is on the legacy list.
    manual_df = protected_df.filter(~is_trusted(policy)).select(
        "qid", F.col("managed").alias("label")
    )
    events_df = protection_events(audit_log_df, [PROTECT], keep=["log_comment"])
    origins_df = top_row_per_key(
        events_df.drop("page_id", "log_action"), ["qid"], EVENT_ORDER
    )
    joined_df = manual_df.join(origins_df, "qid", "left").join(
        item_usage(snapshots_df), "qid", "left"
    )
    items_df = _with_features(materialize(joined_df, "clues"))

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.pmod(F.xxhash64("qid"), num_folds) == fold
        return with_probability(
            items_df.filter(is_holdout), items_df.filter(~is_holdout), penalty=0.1
        )

    scored_dfs = run_concurrently(
        items_df.sparkSession, *(partial(score_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.unionByName, scored_dfs).select(
        "qid", F.col("label").alias("listed"), "probability"
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features`` by hashing the comment's words, the account, the time and the usage bucket."""
    categoricals = {
        "account": F.col("actor_id"),
        "month": stamp_to_month(F.col("log_ts")),
        "year": integer_divide(F.col("log_ts"), 10**10),
        "usage": F.floor(log_usage(F.col("usage_count")) * 2),
    }
    tokens = F.array(
        *(F.format_string(f"{name}=%s", value) for name, value in categoricals.items())
    )
    tokenizer = RegexTokenizer(
        inputCol="log_comment", outputCol="words", pattern=r"\P{L}+"
    )
    tokenized_df = tokenizer.transform(df.fillna("", "log_comment"))
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hasher.setBinary(True).transform(
        tokenized_df.withColumn("clues", F.concat("words", tokens))
    )
