"""Expressions for a page's restriction state: a map from kind to ``struct<level, expiry>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegate.policy import Restriction


def no_restrictions() -> Column:
    """Return the empty state, in which anyone may edit and move the page."""
    return F.create_map().cast("map<string,struct<level:string,expiry:string>>")


def is_unrestricted(state: Column) -> Column:
    """Check whether the page has no restrictions."""
    return F.size(state) == 0


def has_restriction(state: Column, restriction: Restriction) -> Column:
    """Check whether the page has ``restriction``."""
    return F.try_element_at(state, F.lit(restriction.kind)).eqNullSafe(
        _level_expiry_struct(restriction)
    )


def has_only_restriction(state: Column, restriction: Restriction) -> Column:
    """Check whether ``restriction`` is the page's only restriction."""
    return (F.size(state) == 1) & has_restriction(state, restriction)


def remove_restriction(state: Column, kind: str) -> Column:
    """Return the state without the restriction of the given ``kind``."""
    return F.map_filter(state, lambda key, _: key != kind)


def upsert_restriction(state: Column, restriction: Restriction) -> Column:
    """Return the state with ``restriction`` set, replacing any existing one of the same kind."""
    entry = F.create_map(F.lit(restriction.kind), _level_expiry_struct(restriction))
    return F.map_concat(remove_restriction(state, restriction.kind), entry)


def format_restrictions(state: Column) -> Column:
    """Format the state as semicolon-separated ``kind/level/expiry`` entries, sorted by kind."""

    def format_entry(entry: Column) -> Column:
        value = entry["value"]
        return F.concat_ws(
            "/", entry["key"], value["level"], F.ifnull(value["expiry"], F.lit(""))
        )

    return F.array_join(
        F.transform(F.sort_array(F.map_entries(state)), format_entry), ";"
    )


def _level_expiry_struct(restriction: Restriction) -> Column:
    level = F.lit(restriction.level)
    expiry = F.lit(restriction.expiry)
    return F.struct(level.alias("level"), expiry.alias("expiry"))
