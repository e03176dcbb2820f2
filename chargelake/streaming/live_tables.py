"""Streams that incrementally maintain a table. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.changes.current import (
    PRECEDENCE_COLUMNS,
    changes_to_states,
    is_delete,
    filter_active_points,
)
from chargelake.changes.history import LATE_AFTER_SECONDS
from chargelake.functions.dates import hour_start, is_placeholder_date, seconds_between
from chargelake.functions.text import blank_to_null
from chargelake.operators.ranking import count_by
from chargelake.register.merge import build_merged_listings
from chargelake.register.schemas import CITY, LAST_MODIFIED, POINT_ID, SERVICE_DATE
from chargelake.reports.cities import ranked_cities
from chargelake.streaming.target import RunningStream, StreamTarget


def keep_city_ranking(
    national: DataFrame, paris: DataFrame, target: StreamTarget
) -> RunningStream:
    """Republish the city ranking after each micro-batch. State holds one count per city."""
    return target.publish(
        count_by(build_merged_listings(national, paris, CITY), CITY), ranked_cities
    )


def keep_current_points(changes: DataFrame, target: StreamTarget) -> RunningStream:
    """Upsert each charge point's latest state, tolerating out-of-order and duplicate changes."""
    stream = target.upsert(changes_to_states(changes), POINT_ID, PRECEDENCE_COLUMNS)
    return RunningStream(stream.query, lambda: filter_active_points(stream.read()))


def keep_hourly_date_audit(changes: DataFrame, target: StreamTarget) -> RunningStream:
    """Count late changes, and on-time changes with placeholder or missing dates, per event hour.

    Each micro-batch writes only the hours it updated.
    """
    event_time = F.col(LAST_MODIFIED)
    raw_service_date = F.col(SERVICE_DATE)
    audit_status = (
        F.when(
            seconds_between(event_time, F.col("received_at")) > LATE_AFTER_SECONDS,
            "late",
        )
        .when(is_delete(), "fine")
        .when(blank_to_null(raw_service_date).isNull(), "missing")
        .when(is_placeholder_date(raw_service_date), "bad")
        .otherwise("fine")
    )
    hourly_counts = (
        changes.withColumns(
            {"hour_start": hour_start(event_time), "verdict": audit_status}
        )
        .select("change_id", "hour_start", "verdict")
        .dropDuplicates(["change_id"])
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("verdict") != "late").alias("on_time_count"),
            F.count_if(F.col("verdict") == "late").alias("late_count"),
            F.count_if(F.col("verdict") == "bad").alias("bad_dates"),
            F.count_if(F.col("verdict") == "missing").alias("missing_dates"),
        )
    )
    # Counts increase monotonically, so an hour's latest row is the one with the highest counts.
    return target.upsert(hourly_counts, "hour_start", ["on_time_count", "late_count"])
