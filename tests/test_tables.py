"""Tests for table storage: failed writes, idempotent reruns, concurrent writers and maintenance."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    collect_multiset,
    make_change,
    make_df,
    make_line,
    collect_list,
)
from tillroll import schemas
from tillroll.jobs import maintenance
from tillroll.operators import changes
from tillroll.sources import files
from tillroll.sources.keyed_tables import UpsertTable
from tillroll.sources.tables import SourceOffset, Table, WriteConflict


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a new Table instance, simulating a separate run."""
    return lambda name="numbers": Table(
        spark, str(tmp_path / name), "id bigint", key=["id"]
    )


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "id bigint", [(value,) for value in values])


def test_table_is_empty_before_first_write(open_table):
    assert not open_table().exists()
    assert open_table().read().columns == ["id"]
    assert open_table().read().isEmpty()


def test_append_with_source_offset_is_idempotent(open_table, numbers):
    open_table().append(numbers(1), SourceOffset("feed", 0))
    open_table().append(numbers(1), SourceOffset("feed", 0))
    open_table().append(numbers(2), SourceOffset("other feed", 0))
    assert collect_multiset(open_table().read()) == collect_multiset([1, 2])


def test_failed_write_leaves_no_partial_output(spark, open_table, numbers, tmp_path):
    table = open_table()
    table.append(numbers(1))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            spark.range(100, numPartitions=1).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert collect_list(table.read()) == [1]
    assert [path.name for path in (tmp_path / "numbers").iterdir()] == [
        "table_version=1"
    ]


def test_column_type_change_requires_overwrite(open_table, numbers):
    table = open_table()
    string_id_df = numbers(2).selectExpr("string(id) AS id")
    table.append(numbers(1))
    with pytest.raises(TypeError, match="id is stored as bigint"):
        table.append(string_id_df)
    table.overwrite(string_id_df)
    assert collect_list(table.read()) == ["2"]


def test_writer_retries_after_commit_conflict(
    open_table, numbers, monkeypatch, quick_retries
):
    original_rename = files.rename

    def rename_after_concurrent_write(*args):
        monkeypatch.setattr(files, "rename", original_rename)
        open_table().append(numbers(1))
        return original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_after_concurrent_write)
    open_table().append(numbers(2))
    assert collect_multiset(
        open_table().stored(), "id", "table_version"
    ) == collect_multiset([(1, 1), (2, 2)])


def test_writer_raises_conflict_after_five_retries(open_table, numbers, quick_retries):
    source = open_table("source")
    source.append(numbers(1))

    def inject_write_conflict(df):
        open_table().append(numbers(0))
        return df

    with pytest.raises(WriteConflict):
        open_table().follow(source, inject_write_conflict)
    assert collect_multiset(open_table().read()) == {0: 6}


def test_follow_processes_each_row_once_across_compactions(open_table, numbers):
    source = open_table("source")
    consumer = open_table("follower")
    late_consumer = open_table("latecomer")
    source.append(numbers(1))
    consumer.follow(source, lambda df: df)
    source.append(numbers(2))
    maintenance.compact(source)
    source.append(numbers(3))
    for table in (consumer, consumer, late_consumer):
        table.follow(source, lambda df: df)
        assert collect_multiset(table.read()) == collect_multiset([1, 2, 3])

    source.overwrite(numbers(4))
    with pytest.raises(ValueError, match="overwritten"):
        consumer.follow(source, lambda df: df)


def test_upserts_deletes_and_rollup_match_reference_dict_across_minor_compactions(
    spark, home
):
    schema = "id bigint, value bigint, step bigint, part string"
    table = UpsertTable(
        spark, f"{home.path}/latest", schema, ["id"], step="step", partition_by=["part"]
    )
    rollup = home.rollup("sums", "id bigint, value bigint", ["id"], counts=["value"])
    rng, expected = random.Random(1), {}
    for step in range(7):
        updates = {key: rng.randrange(1, 100) for key in rng.sample(range(10), 4)}
        expected |= updates
        table.upsert(
            make_df(
                spark,
                schema,
                [(key, value, step, f"p{key % 3}") for key, value in updates.items()],
            )
        )
        if step in (1, 2, 4):
            deleted_key = rng.choice(sorted(expected))
            del expected[deleted_key]
            table.append(
                table.read()
                .filter(f"id = {deleted_key}")
                .withColumn("change_type", lit("delete"))
            )
        rollup.follow(
            table,
            lambda feed_df: changes.signed(feed_df).selectExpr(
                "id", "sign * value AS value"
            ),
        )
        if step in (1, 3, 5):
            assert (
                maintenance.maintain([table, rollup], retain_hours=0)
                == maintenance.MaintenanceResult()
            )
    assert table.latest().base == 1 and len(table.latest().changes) <= 3
    assert table.count() == len(expected)
    assert (
        collect_multiset(table.read(), "id", "value")
        == collect_multiset(rollup.read().filter("value != 0"))
        == collect_multiset(expected.items())
    )


def test_compaction_writes_sorted_non_overlapping_files(spark, open_table):
    table = open_table()
    table.append(spark.range(1000).repartition(4))
    assert maintenance.overlapping_files(table).count() == 4
    maintenance.compact(table, rows_per_file=400)
    assert maintenance.overlapping_files(table).isEmpty()
    assert maintenance.count_data_files(table) == 3
    assert collect_multiset(table.read()) == collect_multiset(range(1000))


def test_compaction_failure_is_reported_and_does_not_block_other_tables(
    open_table, numbers, monkeypatch
):
    failing_table = open_table("stuck")
    healthy_table = open_table("sound")
    for table in (failing_table, failing_table, healthy_table, healthy_table):
        table.append(numbers(1))
    original_rename = files.rename

    def fail_rename_for_one_table(spark, source, target):
        if source.startswith(failing_table.path):
            raise OSError("disk full")
        return original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", fail_rename_for_one_table)
    assert list(maintenance.maintain([failing_table, healthy_table]).failures) == [
        "stuck"
    ]
    assert (
        collect_list(failing_table.read())
        == collect_list(healthy_table.read())
        == [1, 1]
    )
    assert maintenance.count_data_files(healthy_table) == 1


def test_expire_deletes_only_versions_written_by_current_run(open_table, numbers):
    open_table().append(numbers(1))
    table = open_table()
    table.append(numbers(2))
    maintenance.compact(table)
    assert table.expire(retain_hours=1) == []
    assert len(list(Path(table.path).iterdir())) == 3

    assert table.expire(retain_hours=0) == [f"{table.path}/table_version=1"]
    assert sorted(path.name for path in Path(table.path).iterdir()) == [
        "table_version=1",
        "table_version=3",
    ]
    assert collect_multiset(open_table().read()) == collect_multiset([1, 2])


def test_orphaned_staging_directory_is_reported_and_never_read(open_table, numbers):
    table = open_table()
    staging_dir = f"{table.path}/_draft-1-killed"
    numbers(1).write.parquet(staging_dir)
    assert table.expire(retain_hours=0) == []
    table.append(numbers(2))
    assert collect_list(table.read()) == [2]
    assert table.expire(retain_hours=0) == [staging_dir]


def test_history_past_retention_is_expired_once(spark, tmp_path):
    age_by_version = {
        1: timedelta(hours=24, microseconds=1),
        2: timedelta(hours=24),
        3: timedelta(),
    }
    change_rows = [
        make_change(version, "insert", make_line(), NOON - age)
        for version, age in age_by_version.items()
    ]
    history = Table(spark, str(tmp_path / "history"), partition_by=["commit_version"])
    history.overwrite(make_df(spark, schemas.LINE_CHANGE, change_rows))

    versions_df, dirs_to_remove = maintenance.expire_history(history, 24)
    assert (
        collect_list(versions_df.filter("expired"), "commit_version"),
        dirs_to_remove,
    ) == ([1], [])
    assert not list(tmp_path.rglob("commit_version=1"))
    versions_df, _ = maintenance.expire_history(history, 24)
    assert versions_df.filter("expired").isEmpty()
    assert collect_multiset(history.read(), "commit_version") == collect_multiset(
        [2, 3]
    )


@pytest.mark.parametrize(
    "previous, batch, every, is_due",
    [
        (49, 50, 50, True),
        (48, 51, 50, True),
        (50, 99, 50, False),
        (-1, 0, 50, False),
        (49, 50, 0, False),
    ],
)
def test_maintenance_is_due_when_interval_boundary_is_reached(
    previous, batch, every, is_due
):
    assert maintenance.is_due(previous, batch, every) is is_due


def test_history_expired_by_another_run_is_hidden_from_all_readers(spark, tmp_path):
    def open_history():
        return Table(spark, str(tmp_path / "history"), partition_by=["commit_version"])

    change_rows = [
        make_change(1, "insert", make_line(), NOON - timedelta(days=8)),
        make_change(2, "insert", make_line()),
    ]
    open_history().overwrite(make_df(spark, schemas.LINE_CHANGE, change_rows))
    _, dirs_to_remove = maintenance.expire_history(open_history())
    assert (
        dirs_to_remove
        == [str(path) for path in tmp_path.rglob("commit_version=1")]
        != []
    )
    assert collect_list(open_history().read(), "commit_version") == [2]
    versions_df, dirs_to_remove = maintenance.expire_history(open_history())
    assert (collect_list(versions_df, "expired"), dirs_to_remove) == ([False], [])


def test_sharded_layout_limits_versions_per_directory(
    spark, numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.tables.FOLDERS_PER_SHELF", 2)
    for value in range(4):
        Table(spark, str(tmp_path), "id bigint", shelved=True).append(numbers(value))
    assert sorted(
        len(list(shard_dir.iterdir())) for shard_dir in tmp_path.iterdir()
    ) == [1, 1, 2]
    assert collect_multiset(
        Table(spark, str(tmp_path), shelved=True).read()
    ) == collect_multiset(range(4))
