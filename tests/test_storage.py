"""Tests for partial table writes, retries, crash recovery and the scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tallyhouse.operators.merge import delete_insert
from tallyhouse.storage import files
from tallyhouse.storage.incremental import upsert
from tallyhouse.storage.logs import KeyedLog
from tallyhouse.storage.scratch import materialize, scratch_copy, create_scratch_dir
from tallyhouse.storage.tables import PartitionSpec, Table, TableUnavailableError
from tests.compare import assert_rows, list_data_files, create_df
from tests.crashes import SimulatedCrash, crash_after, crashing_at

SCHEMA = "id bigint, part int, amount bigint"
EXISTING_ROWS = [(1, 1, 10), (2, 2, 20), (3, 3, 30)]


@pytest.fixture
def table(spark, tmp_path):
    amounts_table = Table(spark, str(tmp_path / "amounts"), PartitionSpec("part"))
    amounts_table.overwrite(create_df(spark, SCHEMA, EXISTING_ROWS))
    return amounts_table


def add_amounts(stored, batch, key):
    return (
        stored.unionByName(batch)
        .groupBy(key, "part")
        .agg(F.sum("amount").alias("amount"))
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(TableUnavailableError, match="has not been built"):
        Table(spark, str(tmp_path / "absent")).read()


def test_table_is_readable_as_plain_parquet(spark, table):
    assert_rows(
        spark.read.parquet(table.path).select("id", "part", "amount"), EXISTING_ROWS
    )


def test_overwrite_with_empty_dataframe_preserves_schema(spark, table):
    table.overwrite(create_df(spark, SCHEMA, []))

    assert table.read().isEmpty()
    assert table.read().columns == ["id", "part", "amount"]


def test_upsert_skips_unaffected_partitions_and_removes_staging_files(
    spark, table, tmp_path
):
    files_before = list_data_files(f"{table.path}/part=1")

    upsert(
        table, create_df(spark, SCHEMA, [(2, 2, None), (4, 4, 40)]), "id", delete_insert
    )

    assert_rows(table.read(), [(1, 1, 10), (2, 2, None), (3, 3, 30), (4, 4, 40)])
    assert list_data_files(f"{table.path}/part=1") == files_before
    assert list(tmp_path.iterdir()) == [Path(table.path)]


def test_upsert_removes_moved_row_from_old_partition(spark, table):
    upsert(table, create_df(spark, SCHEMA, [(1, 3, 11)]), "id", delete_insert)

    assert_rows(table.read(), [(1, 3, 11), (2, 2, 20), (3, 3, 30)])


def test_upsert_of_empty_batch_writes_no_files(spark, table):
    files_before = list_data_files(table.path)

    upsert(table, create_df(spark, SCHEMA, []), "id", delete_insert)

    assert list_data_files(table.path) == files_before


def test_upsert_merges_schemas_without_rewriting_unaffected_partitions(spark, table):
    files_before = list_data_files(f"{table.path}/part=1")
    batch_df = create_df(spark, "id bigint, part int, currency string", [(3, 3, "eur")])

    upsert(table, batch_df, "id", delete_insert)

    assert_rows(table.read(), [(1, 1, 10, None), (2, 2, 20, None), (3, 3, None, "eur")])
    assert list_data_files(f"{table.path}/part=1") == files_before


def test_failed_overwrite_preserves_existing_rows(table):
    failing_df = table.read().filter(assert_true(col("id") < 3).isNull())

    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)

    assert_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("step", [1, 2], ids=["while staging", "while publishing"])
def test_batch_retried_after_crash_is_applied_exactly_once(spark, table, step):
    batch_df = create_df(spark, SCHEMA, [(1, 1, 5), (4, 4, 40)])
    with crashing_at(step), pytest.raises(SimulatedCrash):
        upsert(table, batch_df, "id", add_amounts, batch_id=7)

    reopened_table = Table(spark, table.path, table.layout)
    upsert(reopened_table, batch_df, "id", add_amounts, batch_id=7)
    upsert(reopened_table, batch_df, "id", add_amounts, batch_id=8)

    assert_rows(reopened_table.read(), [(1, 1, 20), (2, 2, 20), (3, 3, 30), (4, 4, 80)])


def test_partially_published_table_is_unreadable_until_recovered(spark, table):
    with crashing_at(2), pytest.raises(SimulatedCrash):
        table.replace_partitions(create_df(spark, SCHEMA, [(1, 1, 11), (2, 2, 22)]))
    for data_file in list_data_files(f"{table.path}/part=2"):
        data_file.unlink()

    with pytest.raises(TableUnavailableError, match="unfinished"):
        table.read()
    with crashing_at(1), pytest.raises(SimulatedCrash):
        table.recover()
    table.recover()

    assert_rows(table.read(), [(1, 1, 11), (2, 2, 22), (3, 3, 30)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_copy_is_deleted_on_context_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)

    with scratch_copy(spark, spark.range(3)) as scratch_df:
        assert scratch_df.count() == 3

    assert list_data_files(checkpoint_dir) == files_before


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark)


def test_recovery_publishes_staged_files_without_rewriting_them(spark, table, tmp_path):
    with crashing_at(2), pytest.raises(SimulatedCrash):
        table.replace_partitions(create_df(spark, SCHEMA, [(1, 1, 11), (4, None, 40)]))
    staged_inodes = {
        file.stat().st_ino for file in tmp_path.glob("*.staged-*/*/*.parquet")
    }

    with crash_after(files, "move_contents"), pytest.raises(SimulatedCrash):
        table.recover()
    table.recover()

    assert len(staged_inodes) == 2 and staged_inodes < {
        file.stat().st_ino for file in list_data_files(table.path)
    }
    assert_rows(table.read(), [(1, 1, 11), (2, 2, 20), (3, 3, 30), (4, None, 40)])


def test_keyed_log_compaction_retains_all_keys_and_bounds_partition_count(
    spark, tmp_path
):
    log = KeyedLog(spark, str(tmp_path), ("id",), compact_every=2)

    for batch_id in (0, 1, 2, 3, 4, 4, 5):
        log.write(
            batch_id, create_df(spark, SCHEMA, [(batch_id, 0, 0), (99, 0, batch_id)])
        )

    assert_rows(log.read(), [*((n, 0, 0) for n in range(6)), (99, 0, 5)])
    assert len(list(tmp_path.iterdir())) == 4
