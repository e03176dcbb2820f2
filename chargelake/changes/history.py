"""Charge point version history (SCD Type 2) and metrics on late and out-of-order changes.

Both process each point's changes in order. A faulty point can cause heavy data skew by sending a
large share of all changes, so both use ``Series`` to split long histories into chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.changes.current import changes_to_states
from chargelake.functions.dates import seconds_between
from chargelake.operators.latest import get_max_row_per_key
from chargelake.operators.series import (
    ROWS_PER_PIECE,
    Series,
    earlier_max,
    earlier_sum,
    later_min,
)
from chargelake.register.listings import has_id
from chargelake.register.schemas import (
    CITY,
    LAST_MODIFIED,
    OPERATOR,
    POINT_ID,
    POWER,
    PUBLISHER,
)

TRACKED_COLUMNS = (OPERATOR, CITY, POWER)
LATE_AFTER_SECONDS = 24 * 60 * 60


def point_versions(
    changes: DataFrame, rows_per_piece: int = ROWS_PER_PIECE
) -> DataFrame:
    """Return one row per period in which a point was active with the same operator, city and power.

    A version ends at the next delete or upsert that changes a tracked column; ``valid_to`` is null
    for the current version. Changes with the same timestamp are deduplicated to the highest id.
    """
    series = Series([POINT_ID], [LAST_MODIFIED], rows_per_piece)
    chunked_states = series.split(changes_to_states(changes, TRACKED_COLUMNS))
    deduplicated = get_max_row_per_key(
        chunked_states, [*series.piece_keys, LAST_MODIFIED], ["change_id"]
    )

    is_active = ~F.col("is_deleted")
    state = F.when(is_active, F.struct(*TRACKED_COLUMNS))
    with_previous = series.with_running(
        deduplicated,
        previous=earlier_max(F.struct(LAST_MODIFIED, state.alias("state"))),
    )
    transitions = series.with_running(
        with_previous.filter(~state.eqNullSafe(F.col("previous.state"))),
        earlier_versions=earlier_sum(is_active.cast("int")),
        valid_to=later_min(F.col(LAST_MODIFIED)),
    )
    return transitions.filter(is_active).select(
        POINT_ID,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        F.col(LAST_MODIFIED).alias("valid_from"),
        "valid_to",
    )


def arrival_quality(
    changes: DataFrame, rows_per_piece: int = ROWS_PER_PIECE
) -> DataFrame:
    """Return each publisher's total, distinct, late and out-of-order change counts and max delay.

    A change is out of order (``overtaken_count``) if a newer change to the same point, from any
    publisher, was received before it.
    """
    # Sort changes with the same arrival time oldest first, so ties do not count as out of order.
    series = Series(
        [POINT_ID], ["received_at", LAST_MODIFIED, "change_id"], rows_per_piece
    )
    deliveries = series.split(changes.select(POINT_ID, PUBLISHER, *series.order))
    deduplicated = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("deliveries")
    )
    with_running_max = series.with_running(
        deduplicated, newest_known=earlier_max(F.col(LAST_MODIFIED))
    )

    delay_seconds = F.floor(
        seconds_between(F.col(LAST_MODIFIED), F.col("received_at"))
    ).cast("bigint")
    is_out_of_order = has_id(POINT_ID) & (F.col("newest_known") > F.col(LAST_MODIFIED))
    return with_running_max.groupBy(PUBLISHER).agg(
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("change_count"),
        F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_count"),
        F.max(delay_seconds).alias("max_delay_seconds"),
        F.count_if(is_out_of_order).alias("overtaken_count"),
    )
