"""Tests for write tasks that fail midway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from chargelake.sources.partitioned import (
    FROM_SMALL_FILE,
    overwrite_folder,
    read_folder,
)
from tests.compare import assert_same_rows

ROW_COUNT = 900
EXPECTED_ID_ROWS = [(row_id,) for row_id in range(ROW_COUNT)]


@pytest.fixture
def flaky_rows(spark):
    """Return a DataFrame whose tasks each fail on their first attempt after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, ROW_COUNT, 1, 3)
    df = df.selectExpr("id", "'2020-01-0' || (1 + id % 3) AS date_mise_en_service")
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_discards_files_and_row_counts_from_failed_task_attempts(
    spark, flaky_rows, tmp_path
):
    partition_columns = ["date_mise_en_service"]
    unshuffled_df = flaky_rows.withColumn(FROM_SMALL_FILE, F.lit(False))
    assert (
        overwrite_folder(unshuffled_df, str(tmp_path), partition_columns) == ROW_COUNT
    )
    assert_same_rows(read_folder(spark, str(tmp_path)).select("id"), EXPECTED_ID_ROWS)
