"""Build a run's decision log, outcome counts and summary record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.literals import literal_table
from tidegate.functions.log_fields import to_utc, integer_divide
from tidegate.operators.checks import OUTCOMES, SAVE_FAILED, SUCCESSFUL
from tidegate.operators.classify import ITEM_SETS, usage_desc_order
from tidegate.operators.gates import HELD
from tidegate.operators.ordering import with_row_numbers, sort_materialized
from tidegate.operators.sizing import estimate_range_partitions
from tidegate.operators.reversals import SUPERSEDED
from tidegate.policy import ADD, LIFT

# Timestamp format, item link template and link separator for report pages.
_TIME_FORMAT = "%Y-%m-%d, %H:%M:%S"
_ITEM_LINK = "{{Q|%s}}"
_LINK_SEPARATOR = ", "

PAGE_SIZE = 1000


def decision_log(decisions: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return one log line per decision, in order, with a severity and a message.

    ``line_no`` numbers the attempts, lifts first. It is null for held candidates, which were not
    attempted. Each message includes the ``reason`` the item was a candidate, by default its usage.
    """
    direction = F.col("direction")
    outcome = F.col("outcome")
    lift_count = (
        decisions.filter(direction == LIFT).select(F.count("position")).scalar()
    )
    severity = F.when(outcome == SUCCESSFUL, "INFO").when(
        outcome == SAVE_FAILED, "ERROR"
    )
    label = (
        F.when(outcome == HELD, "the batch is over its size limit")
        .when(outcome == SUPERSEDED, "someone has touched the protection since")
        .otherwise(F.col("label"))
    )
    usage_text = F.concat(
        F.lit("used by "), F.col("usage_count").cast("string"), F.lit(" pages")
    )
    restrictions = F.col("found_restrictions")
    details = F.concat_ws(
        "; ",
        (
            F.ifnull(usage_text, F.lit("not in the usage list"))
            if reason is None
            else reason
        ),
        F.concat(F.lit("last touched by "), "username"),
        F.concat(
            F.lit("restrictions found: "),
            F.when(restrictions == "", "none").otherwise(restrictions),
        ),
    )
    labels_df = F.broadcast(_declared_outcomes(decisions))
    log_df = decisions.join(labels_df, ["direction", "outcome"], "left").select(
        (F.col("position") + F.when(direction == ADD, lift_count).otherwise(0)).alias(
            "line_no"
        ),
        "direction",
        "qid",
        "outcome",
        severity.otherwise("WARNING").alias("severity"),
        F.format_string("%s %s: %s (%s)", direction, "qid", label, details).alias(
            "message"
        ),
    )
    return sort_materialized(log_df, [F.asc_nulls_last("line_no"), "qid"])


def count_outcomes(decisions: DataFrame) -> DataFrame:
    """Count ``cases`` per declared outcome. Nonzero outcomes are ``shown`` in the report."""
    counts_df = decisions.groupBy("direction", "outcome").agg(
        F.count("*").alias("cases")
    )
    cases = F.ifnull("cases", F.lit(0))
    return (
        _declared_outcomes(decisions)
        .join(counts_df, ["direction", "outcome"], "left")
        .withColumns({"cases": cases, "shown": cases > 0})
        .select("direction", "outcome", "ordinal", "cases", "shown", "label")
    )


def outcome_totals(decisions: DataFrame) -> DataFrame:
    """Return one row with ``added`` and ``lifted`` counts and each direction's outcomes as text."""
    entry = F.struct(
        "ordinal", F.format_string("%s=%d", "outcome", "cases").alias("text")
    )

    def count_successes(direction: str) -> Column:
        is_success = (F.col("direction") == direction) & (
            F.col("outcome") == SUCCESSFUL
        )
        return F.max(F.when(is_success, F.col("cases")))

    def format_outcomes(direction: str) -> Column:
        entries = F.collect_list(
            F.when((F.col("direction") == direction) & F.col("shown"), entry)
        )
        return F.array_join(F.sort_array(entries)["text"], ",")

    return count_outcomes(decisions).agg(
        count_successes(ADD).alias("added"),
        count_successes(LIFT).alias("lifted"),
        format_outcomes(ADD).alias("add_stats"),
        format_outcomes(LIFT).alias("lift_stats"),
    )


def cooldown_pages(
    classified: DataFrame, page_size: int = PAGE_SIZE, item_count: int | None = None
) -> DataFrame:
    """Paginate the cooldown list as links, highest usage first.

    Returns ``page_no``, ``items`` and ``cooldown_list`` for each page. Row numbering is skipped if
    ``item_count`` is given and fits on one page.
    """
    cooldown_df = classified.filter(ITEM_SETS["in_cooldown"].contains())
    items_df = cooldown_df.select("action", "qid", "usage_count")
    page_no = F.lit(1).cast("long")
    if item_count is None or item_count > page_size:
        items_df = with_row_numbers(
            items_df,
            ["action"],
            usage_desc_order(),
            estimate_range_partitions(items_df),
        )
        page_no = integer_divide(F.col("position") - 1, page_size) + 1
    grouped_by_page = items_df.withColumn("page_no", page_no).groupBy("page_no")
    return grouped_by_page.agg(F.count("*").alias("items"), _concat_links())


def with_cooldown_list(metrics: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``cooldown_list``, the concatenation of all ``pages``, to a run's ``metrics`` row.

    The concatenation runs in a single task, and only if that column is read.
    """
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "cooldown_list")))
    text = F.array_join(sorted_pages["cooldown_list"], _LINK_SEPARATOR).alias(
        "cooldown_list"
    )
    columns = [f"figures.{name}" for name in metrics.columns]
    columns.insert(metrics.columns.index("n_in_cooldown") + 1, "cooldown_list")
    metrics_struct = metrics.select(F.struct("*")).scalar()
    return pages.agg(text).withColumn("figures", metrics_struct).select(*columns)


def get_latest_total(totals: DataFrame) -> DataFrame:
    """Return the site's latest non-null item count as a single-value DataFrame."""
    latest_total = F.max_by("total_items", F.struct("fetched_at", "fetch_id"))
    return totals.filter(F.col("total_items").isNotNull()).select(latest_total)


def format_run_time(run_time: datetime) -> Column:
    """Format a run timestamp for reports, in UTC."""
    return F.lit(to_utc(run_time).strftime(_TIME_FORMAT))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null unless ``total`` is positive."""
    return F.when(total > 0, part * 100.0 / total)


def format_percent(part: Column, total: Column) -> Column:
    """Format a percentage to four places, using decimal arithmetic and half-even rounding."""
    percent = F.when(
        total > 0, part.cast("decimal(14,0)") * 100 / total.cast("decimal(19,0)")
    )
    return F.bround(percent, 4).cast("string")


def _concat_links() -> Column:
    sorted_items = F.sort_array(F.collect_list(F.struct(-F.col("usage_count"), "qid")))
    links = F.transform(
        sorted_items["qid"], lambda qid: F.format_string(_ITEM_LINK, qid)
    )
    return F.array_join(links, _LINK_SEPARATOR).alias("cooldown_list")


def _declared_outcomes(decisions: DataFrame) -> DataFrame:
    """Return ``OUTCOMES`` as a 17-row lookup table."""
    rows = [
        (direction, outcome, ordinal, label)
        for direction, outcomes in OUTCOMES.items()
        for ordinal, (outcome, label) in enumerate(outcomes.items(), start=1)
    ]
    schema = "direction string, outcome string, ordinal int, label string"
    return literal_table(decisions.sparkSession, rows, schema)
