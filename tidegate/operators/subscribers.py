"""Determine which sites use each item from its latest valid subscriber response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.operators.sizing import repartition_if_small
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.sources.payloads import extract_subscriber_count, extract_subscriber_sites

RESPONSE_ORDER = ("fetched_at", "response_id")


def count_subscribers(
    responses: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the capped ``subscribers`` count per requested item; 0 without a valid response."""
    counts_df = repartition_if_small(responses).withColumn(
        "entries", extract_subscriber_count(responses)
    )
    latest_df = get_latest_responses(counts_df, "entries")
    capped_count = F.least(F.ifnull("entries", F.lit(0)), F.lit(policy.subscriber_cap))
    return latest_df.select(
        "qid", "response_id", capped_count.cast("long").alias("subscribers")
    )


def current_sites(responses: DataFrame) -> DataFrame:
    """Return an array of distinct ``sites`` per requested item; null without a valid response."""
    sites = F.array_distinct(F.array_compact(extract_subscriber_sites(responses)))
    return get_latest_responses(
        repartition_if_small(responses).withColumn("sites", sites), "sites"
    )


def get_latest_responses(responses: DataFrame, answer: str) -> DataFrame:
    """Return the latest response per item in which the column named by ``answer`` is not null.

    The null check is inside the aggregate because a filter would parse every payload twice.
    """
    valid_response = F.when(
        F.col(answer).isNotNull(), F.struct(*RESPONSE_ORDER, answer)
    )
    return (
        responses.groupBy("qid")
        .agg(F.max(valid_response).alias("newest"))
        .select("qid", "newest.*")
    )
