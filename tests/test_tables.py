"""Tests for table write semantics and data visibility after task or job failures."""

from __future__ import annotations

import os
import time
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.support import data_files, rows, values
from tillstar.folders import Folder, OwnedFolder
from tillstar.session import (
    run_concurrently,
    default_setting,
    materialize,
    scratch_scope,
)
from tillstar.tables import WriteDistribution, Table, TableSpec

NOTES_SPEC = TableSpec(
    "notes",
    "id int, text string, shelf int",
    partition_by=("shelf",),
    spread=WriteDistribution.AS_GIVEN,
    required=("id",),
    optional=("text",),
)
INITIAL_ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 12)]


@pytest.fixture
def notes(spark):
    return lambda *records: spark.createDataFrame(list(records), NOTES_SPEC.columns)


@pytest.fixture
def table(spark, tmp_path, notes) -> Table:
    seeded_table = Table(spark, str(tmp_path / "odd name, 100%"), NOTES_SPEC)
    seeded_table.append(notes(*INITIAL_ROWS))
    return seeded_table


def test_missing_or_truncated_table_keeps_schema(spark, tmp_path, table):
    table.truncate()
    for empty_table in (table, Table(spark, str(tmp_path / "absent"), NOTES_SPEC)):
        assert empty_table.read().dtypes == [
            ("id", "int"),
            ("text", "string"),
            ("shelf", "int"),
        ]
        assert rows(empty_table.read()) == []


def test_rejects_write_to_folder_with_unrelated_files(spark, tmp_path, notes):
    unrelated_file = tmp_path / "notes" / "shelf=1" / "part-mine.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), NOTES_SPEC).replace(notes(*INITIAL_ROWS))
    assert unrelated_file.read_text() == "keep me"


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path / "copy [2]"), NOTES_SPEC)


def test_partition_overwrite_clears_targets_without_rows_and_preserves_others(
    table, notes
):
    untouched_files = data_files(Path(table.folder.path) / "shelf=12")
    table.replace(notes((5, "e", 1)).drop("text"), only=[1, 2, 3])
    assert rows(table.read()) == [(4, "d", 12), (5, None, 1)]
    assert untouched_files <= data_files(table.folder.path)
    assert values(table.read([1, 3]), "id") == [5]
    assert rows(table.read([])) == []


def test_merges_are_null_safe_and_idempotent(table, notes):
    for _ in range(2):
        table.insert_missing(notes((5, "a", 1), (6, None, 1)), ["text"])
        table.upsert(notes((7, "b", 1), (8, None, 1)), ["text"], only=[1])
        table.replace_where(notes((9, "c", 2)), col("text") == "c")
    assert values(table.read(), "id") == [1, 4, 7, 8, 9]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(table, notes, write):
    with pytest.raises(Exception, match="notes.id must not be null"):
        write(table, notes((5, "e", 1), (6, "f", 2), (None, "g", 2)))
    table.append(notes((7, "h", 1)))
    assert rows(table.read()) == [*INITIAL_ROWS, (7, "h", 1)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_retried_task_writes_rows_exactly_once(spark, tmp_path, write):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    table = Table(spark, str(tmp_path), NOTES_SPEC)
    source_df = spark.range(30_000, numPartitions=2).withColumn("shelf", lit(1))
    write(table, source_df.mapInArrow(fail_first_attempt, source_df.schema))
    assert rows(table.read(), "count(*)", "count(DISTINCT id)") == [(30_000, 30_000)]


def test_concurrent_inserts_do_not_duplicate_keys(spark, table, notes):
    batches = [
        notes((5, "same", 1), (10 + writer_id, "own", 1)) for writer_id in range(4)
    ]
    run_concurrently(
        spark, *(partial(table.insert_missing, batch, ["id"]) for batch in batches)
    )
    assert values(table.read(), "id") == [1, 2, 3, 4, 5, 10, 11, 12, 13]


def test_snapshot_survives_truncate(table):
    snapshot = table.snapshot()
    table.truncate()
    assert rows(snapshot) == INITIAL_ROWS


def test_lock_is_held_past_lease_while_holder_is_alive(spark, tmp_path):
    events = []

    def hold_lock() -> None:
        with Folder(spark, str(tmp_path)).lock(lease_seconds=1.5):
            events.append("in")
            time.sleep(2)
            events.append("out")

    run_concurrently(spark, hold_lock, hold_lock)
    assert events == ["in", "out", "in", "out"]


def test_stale_lock_from_dead_writer_expires(spark, tmp_path):
    lock_file = tmp_path / "_claims" / "dead"
    lock_file.parent.mkdir()
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 3600))
    with Folder(spark, str(tmp_path)).lock():
        assert lock_file.exists()


def test_owned_folder_does_not_delete_outside_its_root(spark, tmp_path):
    (tmp_path / "other").touch()
    owned_folder = OwnedFolder(Folder(spark, str(tmp_path)), "run")
    with pytest.raises(ValueError):
        owned_folder.remove("../other")
    owned_folder.remove("never made")
    owned_folder.remove_all()
    assert os.listdir(tmp_path) == ["other"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_checkpoints(spark):
    outer_df = materialize(spark.range(3), "kept")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df, "freed"))
        assert scoped_df.count() == 3
    assert set(os.listdir(checkpoint_dir)) == entries_before
    assert outer_df.count() == 3


def test_concurrent_jobs_do_not_share_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(name: str) -> str:
        spark.sparkContext.setLocalProperty("job", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("job")

    assert run_concurrently(
        spark, partial(set_and_get_property, "a"), partial(set_and_get_property, "b")
    ) == ["a", "b"]


def test_default_setting_is_reverted_and_respects_session_config(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, "3"), default_setting(
        spark, configured_key, "3"
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("3", "8")
    assert spark.conf.get(unset_key, None) is None
