"""Tests that a job's tables are replaced atomically, regardless of which rename is interrupted."""

from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from sitedelta import cli
from sitedelta.sources import files
from sitedelta.sources.staging import (
    resolve_committed_path,
    replacing,
    replacing_in,
    rollback_incomplete_commits,
)
from sitedelta.sources.tables import read_table, write_table
from tests.checks import assert_rows

EARLIER, LATER = ["old", None, "old"], ["new"] * 3
# One rename to publish the commit marker, two each for a and c, one for b, and one to finalize.
RENAMES_TO_COMMIT = 7


@contextmanager
def stopped_after(renames, for_good=True):
    """Fail a rename after ``renames`` calls; ``for_good`` also fails the rest, as in a crash."""
    call_counter = count()

    def rename_or_interrupt(*args, original_rename=files.rename):
        if (call_index := next(call_counter)) == renames or (
            for_good and call_index > renames
        ):
            raise InterruptedError
        original_rename(*args)

    with mock.patch.object(files, "rename", rename_or_interrupt), suppress(
        InterruptedError
    ):
        yield


def publish(spark, folder, text, names="abc"):
    with replacing_in(spark, str(folder)) as staging_dir:
        for name in names:
            Path(staging_dir, name).write_text(text)


def texts(paths):
    return [path.read_text() if path.exists() else None for path in map(Path, paths)]


def read_committed(spark, folder):
    return texts(resolve_committed_path(spark, f"{folder}/{name}") for name in "abc")


def read_in_place(folder):
    return texts(folder / name for name in "abc")


@pytest.fixture
def folder(spark, tmp_path):
    publish(spark, tmp_path, "old", "ac")
    return tmp_path


@pytest.mark.parametrize("renames", range(RENAMES_TO_COMMIT + 3))
def test_killed_job_exposes_no_partial_commit_and_rerun_succeeds(
    spark, folder, renames
):
    expected = EARLIER if renames < RENAMES_TO_COMMIT else LATER
    with stopped_after(renames):
        publish(spark, folder, "new")
    assert read_committed(spark, folder) == expected
    with stopped_after(4):
        publish(spark, folder, "killed too")
    assert read_committed(spark, folder) == expected
    publish(spark, folder, "last")
    assert read_committed(spark, folder) == read_in_place(folder) == ["last"] * 3


@pytest.mark.parametrize("renames", range(RENAMES_TO_COMMIT))
def test_failed_rename_triggers_immediate_rollback(spark, folder, renames):
    with stopped_after(renames, for_good=False):
        publish(spark, folder, "new")
    assert (
        read_in_place(folder) == EARLIER
        and rollback_incomplete_commits(spark, str(folder)) == []
    )


def test_rollback_resumes_after_interruption_at_any_step(spark, folder):
    with stopped_after(RENAMES_TO_COMMIT - 1):
        publish(spark, folder, "new")
    for _ in range(RENAMES_TO_COMMIT):
        with stopped_after(1):
            rollback_incomplete_commits(spark, str(folder))
        assert read_committed(spark, folder) == EARLIER
    assert read_in_place(folder) == EARLIER


def test_writer_rolls_back_only_commits_that_include_its_target(spark, folder):
    with stopped_after(3):
        publish(spark, folder, "new")
    publish(spark, folder, "other", "xy")
    assert read_in_place(folder) == ["new", None, "old"]
    with replacing(spark, f"{folder}/b") as target:
        Path(target).write_text("alone")
    assert (
        read_committed(spark, folder)
        == read_in_place(folder)
        == ["old", "alone", "old"]
    )


def test_readers_see_previous_tables_and_recover_command_restores_them(spark, tmp_path):
    def write_tables(row_count):
        with replacing_in(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                write_table(spark.range(row_count), f"{staging_dir}/{name}")

    write_tables(1)
    with stopped_after(3):
        write_tables(2)
    assert spark.read.parquet(f"{tmp_path}/a").count() == 2
    assert [read_table(spark, f"{tmp_path}/{name}").count() for name in "ab"] == [1, 1]
    for _ in range(2):
        cli.main(["recover", "--output", str(tmp_path)])
        assert_rows(spark.read.parquet(f"{tmp_path}/a"), [(0,)])


@pytest.mark.parametrize(("labels", "renames"), [("a", 1), ("ab", 2), ("ab", 3)])
def test_read_table_rejects_incomplete_partition_overwrite(
    spark, tmp_path, labels, renames
):
    def write_partitions(row_count, labels):
        with replacing_in(spark, str(tmp_path)) as staging_dir:
            for label in labels:
                write_table(spark.range(row_count), f"{staging_dir}/version={label}")

    write_partitions(1, "ab")
    with stopped_after(renames):
        write_partitions(2, labels)
    with pytest.raises(ValueError, match="half replaced"):
        read_table(spark, str(tmp_path))
    assert rollback_incomplete_commits(spark, str(tmp_path)) == [
        f"version={label}" for label in labels
    ]
    assert_rows(read_table(spark, str(tmp_path)), [(0, "a"), (0, "b")])
