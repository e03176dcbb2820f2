"""Read/write round-trip tests for databases, partitioned datasets and keyed tables."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError, MissingInputError, VerificationError
from chargelake.operators.frames import create_literal_df
from chargelake.operators.partitioning import with_partition_columns
from chargelake.session import session_settings
from chargelake.sources import partitioned, scratch, storage
from chargelake.sources.keyed_table import KeyedTable
from chargelake.sources.quarantine import write_with_quarantine
from chargelake.sources.versions import VersionedDataset
from tests.compare import assert_same_rows, collect_tuples


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def make_date_partitioned_df(spark, *days: date | None):
    return with_partition_columns(
        create_literal_df(spark, [(day,) for day in days], "d date"), F.col("d")
    )


@pytest.mark.parametrize("days", [[], [None], [date(1, 1, 1), date(2025, 6, 17), None]])
def test_overwrite_replaces_all_existing_rows(spark, tmp_path, days):
    path = str(tmp_path / "landed")
    df = make_date_partitioned_df(spark, *days)
    partitioned.overwrite_folder(
        make_date_partitioned_df(spark, date(1999, 1, 1)), path
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert partitioned.overwrite_folder(df, path) == len(days)
    result_df = partitioned.read_folder(spark, path)
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df, collect_tuples(df))


def test_writes_reject_folder_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    df = make_date_partitioned_df(spark, None)
    unrelated_file.write_text("keep me")
    with pytest.raises(ConfigurationError, match="notes.txt"):
        partitioned.overwrite_folder(df, str(tmp_path))
    with pytest.raises(ConfigurationError, match="exists already"):
        write_with_quarantine(df, F.lit(True), str(tmp_path))
    assert unrelated_file.read_text() == "keep me"


def test_overwrite_splits_skewed_partition_and_coalesces_small_partition(
    spark, tmp_path
):
    date_col = F.date_add(
        F.lit(date(2025, 1, 1)), F.expr("INT(IF(id % 50 = 0, 1 + id % 3, 0))")
    )
    df = with_partition_columns(
        spark.range(0, 200_000, 1, 8).withColumn("note", F.sha1(F.bin("id"))), date_col
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        partitioned.overwrite_folder(df, str(tmp_path))
    file_counts = [
        len(list(tmp_path.glob(f"*/*/day={day}/*.snappy.parquet"))) for day in (1, 2, 3)
    ]
    assert file_counts[0] >= 4 and min(file_counts) == 1


def test_read_date_range_lists_only_overlapping_months(spark, tmp_path):
    days = [
        date(2024, 10, 31),
        date(2024, 11, 14),
        date(2024, 11, 15),
        date(2025, 1, 2),
        None,
    ]
    partitioned.overwrite_folder(make_date_partitioned_df(spark, *days), str(tmp_path))
    result_df = partitioned.read_date_range(
        spark, str(tmp_path), date(2024, 11, 15), date(2025, 1, 2)
    )
    assert_same_rows(result_df.select("d"), [(day,) for day in days[2:4]])
    assert len(result_df.inputFiles()) == 3
    assert partitioned.read_date_range(
        spark, str(tmp_path), date.min, date(2000, 1, 1)
    ).isEmpty()


def test_verification_fails_on_row_count_mismatch(spark):
    with pytest.raises(VerificationError, match="1 rows instead of 2"):
        partitioned.verify_row_counts(
            make_date_partitioned_df(spark, None), 2, "somewhere"
        )


@pytest.mark.parametrize(
    ("settings", "kinds"),
    [
        ({"delta_share": 100.0}, "full delta delta delta"),
        ({"delta_share": 0.0}, "full delta full delta full delta full"),
        ({"delta_share": 100.0, "max_deltas": 2}, "full delta delta full delta"),
    ],
)
def test_keyed_table_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, settings, kinds
):
    table = KeyedTable(spark, str(tmp_path), "key", ["at"], **settings)
    first_batch = [("a", 1), ("b", 5), ("z", 0)]
    second_batch = [("a", 2), ("b", 4), ("c", 1)]
    for batch in (first_batch, second_batch, [], [("a", 2), ("a", 1)]):
        table.merge(create_literal_df(spark, batch, "key string, at int"))
    assert_same_rows(table.read(), [("a", 2), ("b", 5), ("c", 1), ("z", 0)])
    assert [folder.name for folder in sorted(tmp_path.glob("*/*"))] == kinds.split()
    assert len(table.superseded_folders()) == len(kinds.rpartition("full")[0].split())


def write_without_commit(df, folder: Path) -> None:
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(folder))


def test_keyed_table_ignores_uncommitted_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", ["at"])
    uncommitted_df = create_literal_df(spark, [("lost", 9)], "key string, at int")
    write_without_commit(uncommitted_df, tmp_path / "0000000001" / "full")
    with pytest.raises(MissingInputError):
        table.read()
    table.merge(create_literal_df(spark, [("a", 1)], "key string, at int"))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_versioned_dataset_isolates_readers_and_skips_uncommitted_versions(
    spark, tmp_path
):
    dataset = VersionedDataset(spark, str(tmp_path))
    dataset.add(spark.range(1))
    first_version_df = dataset.latest()
    write_without_commit(spark.range(2), Path(dataset.next_folder()))
    assert dataset.latest().count() == 1
    dataset.add(spark.range(3))
    assert (first_version_df.count(), dataset.latest().count()) == (1, 3)


def test_keyed_table_lists_old_versions_only_when_pointer_is_lost(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "key", ["at"], delta_share=100.0, max_deltas=2
    )
    batches = [
        create_literal_df(spark, [("a", i)], "key string, at int") for i in range(4)
    ]
    for batch_df in batches[:2]:
        table.merge(batch_df)
    with monkeypatch.context() as patch:
        patch.delattr(storage, "matching")
        for batch_df in batches[2:]:
            table.merge(batch_df)
        assert collect_tuples(table.read()) == [("a", 3)]
    storage.write_marker(spark, str(tmp_path / "_recent"), renew=True)
    assert collect_tuples(table.read()) == [("a", 3)]


def test_temporary_table_cleanup_deletes_only_its_own_folder(spark):
    retained_df = scratch.stored(spark.range(2), "numbers")
    with scratch.stored_for_now(spark.range(3), "numbers") as temp_df:
        assert temp_df.count() == 3
    assert storage.matching(spark, storage.parent_path(temp_df.inputFiles()[0])) == []
    assert retained_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
