"""Derive the current state of each charge point from its listings and subsequent changes.

Listings and changes are both normalized to point *states*. The most recently modified state takes
precedence. Ties go to the highest ``change_id``, which is null for listings, so changes outrank
them. Deletes are stored as tombstones, so an older, late-arriving upsert cannot restore a point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators.latest import get_max_row_per_key
from chargelake.register.listings import has_id
from chargelake.register.schemas import (
    CITY,
    COORDINATES,
    LAST_MODIFIED,
    POINT_ID,
    POWER,
    SERVICE_DATE,
)
from chargelake.sources.keyed_table import KeyedTable

POINT_VALUE_COLUMNS = (CITY, POWER, COORDINATES, SERVICE_DATE)
PRECEDENCE_COLUMNS = (LAST_MODIFIED, "change_id")


def is_delete() -> Column:
    """Return whether a change is a delete. Any other change kind is an upsert."""
    return F.col("change_kind") == "delete"


def listings_to_states(
    national: DataFrame, value_columns: Sequence[str] = POINT_VALUE_COLUMNS
) -> DataFrame:
    """Convert national listings to point states."""
    upsert_columns = {
        "change_id": F.lit(None).cast("bigint"),
        "change_kind": F.lit("upsert"),
    }
    return changes_to_states(national.withColumns(upsert_columns), value_columns)


def changes_to_states(
    changes: DataFrame, value_columns: Sequence[str] = POINT_VALUE_COLUMNS
) -> DataFrame:
    """Convert changes to point states, dropping rows without a valid point id."""
    columns = [
        POINT_ID,
        *value_columns,
        *PRECEDENCE_COLUMNS,
        is_delete().alias("is_deleted"),
    ]
    return changes.filter(has_id(POINT_ID)).select(*columns)


def filter_active_points(latest_states: DataFrame) -> DataFrame:
    """Return the points whose latest state is not a delete."""
    return latest_states.filter(~F.col("is_deleted")).drop("is_deleted")


def get_point_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each point's latest state, the merge target for incoming states."""
    return KeyedTable(spark, path, POINT_ID, PRECEDENCE_COLUMNS)


def get_latest_listings(national: DataFrame) -> DataFrame:
    """Return each point's most recently modified listing and its total ``listing_count``."""
    listings = national.filter(has_id(POINT_ID)).select(
        POINT_ID, *POINT_VALUE_COLUMNS, LAST_MODIFIED
    )
    return get_max_row_per_key(
        listings, [POINT_ID], [LAST_MODIFIED], listing_count=F.count("*")
    )


def diff_editions(national: DataFrame, changes: DataFrame) -> DataFrame:
    """Return points that were added, removed, or changed city or power, using a single shuffle."""
    value_columns = (CITY, POWER)
    states = listings_to_states(national, value_columns).unionByName(
        changes_to_states(changes, value_columns)
    )
    state = F.struct(*PRECEDENCE_COLUMNS, *value_columns, "is_deleted")
    state_pairs = states.groupBy(POINT_ID).agg(
        F.max(F.when(F.col("change_id").isNull(), state)).alias("old"),
        F.when(~F.max(state)["is_deleted"], F.max(state)).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = old[CITY].eqNullSafe(new[CITY]) & old[POWER].eqNullSafe(new[POWER])
    diff_type = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return state_pairs.select(
        POINT_ID,
        diff_type.alias("difference"),
        old[CITY].alias("old_city"),
        new[CITY].alias("new_city"),
        old[POWER].alias("old_power"),
        new[POWER].alias("new_power"),
    ).filter(F.col("difference").isNotNull())
