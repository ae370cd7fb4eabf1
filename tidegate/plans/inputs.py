"""Load the inputs of a run from tables, files or a database."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import schemas
from tidegate.operators import legacy
from tidegate.operators.usage import (
    incomplete_rows,
    get_latest_snapshot,
    find_duplicate_items,
)
from tidegate.policy import Policy
from tidegate.sinks.state import StateStore
from tidegate.sources import payloads, usage_files
from tidegate.sources.database import Database
from tidegate.sources.legacy_list import bad_legacy_lines, read_legacy_list
from tidegate.sources.tables import Tables
from tidegate.storage import materialize


@dataclass(frozen=True)
class InputFiles:
    """Paths of the file-based inputs.

    Attributes:
        usage: Gzip TSV files, with one ``snapshot_date=<date>`` partition per snapshot.
        legacy: The legacy list as headerless TSV.
        blacklist: Saved blacklist documents as JSON Lines.
        subscribers: Saved subscriber responses as JSON Lines.
        site_stats: Saved statistics responses as JSON Lines.
        bare_blacklist: Whether each blacklist file is a raw JSON array, as served by the site.
    """

    usage: str
    legacy: str
    blacklist: str
    subscribers: str | None = None
    site_stats: str | None = None
    bare_blacklist: bool = False


@dataclass(frozen=True)
class RunInputs:
    """The inputs of a run, conforming to :mod:`tidegate.schemas`. ``usage`` is a single snapshot.

    ``carried_from`` is the state store version that ``restrictions`` came from, if any.
    """

    audit_log: DataFrame
    restrictions: DataFrame
    actors: DataFrame
    item_pages: DataFrame
    usage: DataFrame
    legacy: DataFrame
    blacklist_docs: DataFrame
    subscriber_responses: DataFrame | None = None
    site_stats: DataFrame | None = None
    failures: DataFrame | None = None
    bad_usage_lines: DataFrame | None = None
    bad_legacy_lines: DataFrame | None = None
    usage_source: str = ""
    blacklist_source: str = ""
    carried_from: int | None = None

    @classmethod
    def from_tables(
        cls,
        tables: Tables,
        database: Database | None = None,
        usage: DataFrame | None = None,
    ) -> RunInputs:
        """Load inputs from ``tables``, using the latest usage snapshot unless ``usage`` is given.

        If ``database`` is given, the audit log, restrictions and actors are read from it instead.
        """
        return cls(
            **_site_tables(tables, database),
            usage=(
                get_latest_snapshot(tables.usage_snapshots) if usage is None else usage
            ),
            legacy=tables.legacy_protections,
            blacklist_docs=tables.blacklist_docs,
            subscriber_responses=tables.optional("subscriber_responses"),
            site_stats=tables.optional("site_stats_responses"),
            usage_source=tables.path("usage_snapshots"),
            blacklist_source=tables.path("blacklist_docs"),
        )

    @classmethod
    def from_files(
        cls, tables: Tables, files: InputFiles, database: Database | None = None
    ) -> RunInputs:
        """Load the latest usage delivery and the other ``files``; the rest as in from_tables."""
        spark = tables.spark

        def read_responses(path: str | None, schema: StructType) -> DataFrame | None:
            return (
                None
                if path is None
                else payloads.read_saved_responses(spark, path, schema)
            )

        if files.bare_blacklist:
            blacklist_docs = payloads.read_blacklist_files(spark, files.blacklist)
        else:
            blacklist_docs = read_responses(files.blacklist, schemas.BLACKLIST_DOCS)
        usage_lines_df = usage_files.read_latest_delivery(spark, files.usage)
        return cls(
            **_site_tables(tables, database),
            usage=usage_files.good_lines(usage_lines_df),
            legacy=read_legacy_list(spark, files.legacy),
            blacklist_docs=blacklist_docs,
            subscriber_responses=read_responses(
                files.subscribers, schemas.SUBSCRIBER_RESPONSES
            ),
            site_stats=read_responses(files.site_stats, schemas.SITE_STATS_RESPONSES),
            bad_usage_lines=usage_files.select_bad_lines(usage_lines_df),
            bad_legacy_lines=bad_legacy_lines(spark, files.legacy),
            usage_source=files.usage,
            blacklist_source=files.blacklist,
        )

    def refreshed(
        self, log_batch: DataFrame, restrictions: DataFrame, usage: DataFrame
    ) -> RunInputs:
        """Return these inputs updated with new site data, skipping already ingested log rows."""
        # Only the tail of the existing log can overlap the batch, so the scan skips the rest.
        log_tail_df = self.audit_log.filter(
            F.col("log_id") >= log_batch.select(F.min("log_id")).first()[0]
        )
        new_rows_df = materialize(
            log_batch.join(log_tail_df.select("log_id"), "log_id", "left_anti"),
            "new-log",
        )
        site_tables = {
            "audit_log": self.audit_log.unionByName(new_rows_df),
            "restrictions": restrictions,
        }
        return replace(self, **site_tables, usage=usage, carried_from=None)

    def carried_over(self, state: StateStore) -> RunInputs:
        """Return these inputs with the changes recorded in ``state`` applied.

        Use this when the site's tables have not been refreshed since those changes were made.
        """
        versions = state.versions()
        if not versions:
            is_initialized = state.table.latest() is not None
            restrictions = (
                state.restrictions(0) if is_initialized else self.restrictions
            )
            return replace(self, restrictions=restrictions, carried_from=0)
        author = state.author(versions[-1])
        bot_actor_df = state.ledger.spark.range(0, 1, numPartitions=1).select(
            F.lit(author.actor_id).cast("long").alias("actor_id"),
            F.lit(author.account.encode()).alias("actor_name"),
        )
        return replace(
            self,
            carried_from=len(versions),
            restrictions=state.restrictions(versions[-1]),
            audit_log=self.audit_log.unionByName(state.log_events(len(versions))),
            actors=self.actors.filter(F.col("actor_id") != author.actor_id).unionByName(
                bot_actor_df
            ),
        )

    def list_sizes(self) -> dict[str, Column]:
        """Count distinct legacy items and total blacklist entries (including duplicates)."""
        entries_df = payloads.blacklist_entries(self.blacklist_docs)
        return {
            "legacy_items": self.legacy.select(F.count_distinct("qid")).scalar(),
            "blacklist_entries": entries_df.select(F.count("*")).scalar(),
        }

    def defects(self, policy: Policy) -> dict[str, DataFrame]:
        """Return the rows that fail data quality checks under ``policy``, keyed by issue."""
        issues = {
            "usage_incomplete": incomplete_rows(self.usage),
            "usage_repeated": find_duplicate_items(self.usage),
            "legacy_incomplete": legacy.incomplete_entries(self.legacy),
            "blacklist_unreadable": payloads.find_invalid_blacklists(
                self.blacklist_docs
            ),
        }
        if self.bad_usage_lines is not None:
            issues["usage_bad_lines"] = self.bad_usage_lines
        if self.bad_legacy_lines is not None:
            issues["legacy_bad_lines"] = self.bad_legacy_lines
        if self.site_stats is not None:
            issues["statistics_unreadable"] = payloads.find_invalid_statistics(
                self.site_stats
            )
        if self.subscriber_responses is not None and policy.min_subscribers is not None:
            issues["response_unusable"] = payloads.find_invalid_responses(
                self.subscriber_responses
            )
        return issues


def _site_tables(
    tables: Tables, database: Database | None
) -> dict[str, DataFrame | None]:
    if database is None:
        audit_log = tables.audit_log
        restrictions = tables.page_restrictions
        actors = tables.actors
    else:
        audit_log, restrictions, actors = database.run_tables()
    return {
        "audit_log": audit_log,
        "restrictions": restrictions,
        "actors": actors,
        "item_pages": tables.item_pages,
        "failures": tables.optional("apply_failures"),
    }
