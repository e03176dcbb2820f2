"""Tests for skew joins where one key has a third of the rows and auto-broadcast is disabled."""

import pytest
from pyspark.sql import functions as F

from chargelake.operators.frames import with_group_totals
from chargelake.operators.ranking import with_ranks
from chargelake.quality.consistency import listing_conflicts
from chargelake.register.merge import merge_registers_by_point
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    OPERATOR,
    POINT_ID,
    STATION_ID,
)
from chargelake.session import session_settings
from tests.compare import get_physical_plan

# Spark's defaults, with cluster-scale size thresholds reduced to suit the small test data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "80k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

JOBS = {
    "totals": lambda df: with_group_totals(df, POINT_ID, listings=F.count("*")),
    "ranks": lambda df: with_ranks(df.withColumn("n", F.crc32(POINT_ID)), place="n"),
    "conflicts": listing_conflicts,
    "merge": lambda df: merge_registers_by_point(df, df.filter("id % 10 = 1")),
}


@pytest.fixture
def listings(spark):
    string_cols = dict.fromkeys(
        [STATION_ID, OPERATOR, COMMUNE_CODE, CITY], F.sha1(F.bin("id"))
    )
    point_id = F.expr("IF(id % 3 = 0, 'hot', STRING(id DIV 4))")
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark.range(0, 30_000, 1, 8).withColumns(
            {POINT_ID: point_id, **string_cols}
        )


@pytest.mark.parametrize("job", JOBS)
def test_hot_key_triggers_skew_join(listings, job):
    result_df = JOBS[job](listings)
    result_df.toArrow()
    assert "skew=true" in get_physical_plan(result_df)
