"""Tests that commits are atomic: after a crash at any point, readers see either all old or all new outputs."""

from contextvars import Context

import pytest

from tillwise.errors import CommitConflictError
from tillwise.session import run_concurrently
from tillwise.sources import storage
from tillwise.sources.manifests import Snapshot
from tillwise.sources.reports import Report, publish, read_section, write_tables
from tillwise.sources.storage import (
    committing,
    is_complete,
    read_table,
    retire,
    write_table,
)


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing ``except Exception`` handlers."""


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return f"{tmp_path}/cleaned", f"{tmp_path}/combined"


def run(spark, folders, number: int) -> None:
    """Write a table to the first folder, then read it back and publish a report to the second, in one commit."""
    cleaned_dir, combined_dir = folders
    with committing(spark, *folders):
        write_table(spark.sql(f"SELECT {number} AS run"), f"{cleaned_dir}/facts")
        sections = dict.fromkeys(
            ("copy", "other"), lambda: read_table(spark, f"{cleaned_dir}/facts")
        )
        publish(spark, Report(sections), f"{combined_dir}/report")


def seen(spark, folders) -> set[int]:
    cleaned_dir, combined_dir = folders
    with committing(spark, *folders):
        dfs = read_table(spark, f"{cleaned_dir}/facts"), read_table(
            spark, f"{combined_dir}/report/copy"
        )
        return {df.first().run for df in dfs}


@pytest.mark.parametrize(
    ("written", "is_torn", "expected"),
    [(0, False, 1), (1, False, 1), (1, True, 1), (2, True, 2)],
)
def test_commit_is_atomic_on_crash(
    spark, folders, monkeypatch, written, is_torn, expected
):
    run(spark, folders, 1)
    manifest_paths = []
    original_write = Snapshot.write_manifest

    def write_manifest_or_crash(snapshot, **kwargs):
        manifest_paths.append(snapshot.next_manifest)
        if len(manifest_paths) <= written:
            return original_write(snapshot, **kwargs)
        if is_torn:
            with open(manifest_paths[-1].removeprefix("file:"), "w") as file:
                file.write('{"made up": "as if cut sh')
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Snapshot, "write_manifest", write_manifest_or_crash)
        run(spark, folders, 2)
    assert seen(spark, folders) == {expected}
    write_table(spark.range(1), f"{folders[0]}/unrelated")
    assert seen(spark, folders) == {expected}


def test_uncommitted_run_is_isolated_and_rolled_back_on_failure(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage, "_move", lambda *_: pytest.fail("a folder was renamed")
    )
    run(spark, folders, 1)
    with pytest.raises(RuntimeError, match="stopped for the test"), committing(
        spark, *folders
    ):
        run(spark, folders, 2)
        assert run_concurrently(spark, *[lambda: seen(spark, folders)] * 2) == [
            {2},
            {2},
        ]
        assert Context().run(seen, spark, folders) == {1}
        raise RuntimeError("stopped for the test")
    assert seen(spark, folders) == {1} and len(list(tmp_path.glob("*/_runs/*"))) == 2
    assert (
        read_section(spark, f"{folders[1]}/report", "other", "run int").first().run == 1
    )


def test_second_concurrent_commit_raises_conflict(spark, folders):
    with pytest.raises(CommitConflictError), committing(spark, *folders):
        run(spark, folders, 1)
        Context().run(run, spark, folders, 2)
    assert seen(spark, folders) == {2}


def test_plain_outputs_migrate_to_manifest_and_can_be_overwritten_and_retired(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    write_table(spark.range(1), path)
    with committing(spark, str(tmp_path)):
        for _ in range(2):
            write_table(read_table(spark, path).selectExpr("id + 1 AS id"), path)
    assert read_table(spark, path).first().id == 2 and not (tmp_path / "table").exists()
    write_tables(spark, dict.fromkeys("abc", lambda: spark.range(1)), str(tmp_path))
    retire(spark, path)
    assert not is_complete(spark, path) and all(
        is_complete(spark, f"{tmp_path}/{name}") for name in "abc"
    )


def crash_after_renames(monkeypatch, num_renames: int, action) -> None:
    remaining_renames = iter(range(num_renames))
    original_move = storage._move

    def move_or_crash(*args):
        if next(remaining_renames, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "_move", move_or_crash)
        action()


@pytest.mark.parametrize(("renames", "expected"), [(0, 1), (1, 2)])
def test_plain_table_recovers_from_crash_during_overwrite(
    spark, tmp_path, monkeypatch, renames, expected
):
    path = f"{tmp_path}/table"

    def increment():
        write_table(read_table(spark, path).selectExpr("run + 1 AS run"), path)

    write_table(spark.sql("SELECT 1 AS run"), path)
    crash_after_renames(monkeypatch, renames, increment)
    crash_after_renames(monkeypatch, 0, increment)
    assert read_table(spark, path).first().run == expected
    increment()
    assert spark.read.parquet(path).first().run == expected + 1
    retire(spark, path)
    assert not is_complete(spark, path)


def test_plain_report_is_consistent_after_crash_between_renames_and_can_be_retired(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/report"

    def publish_report(number: int):
        publish(
            spark, Report({"only": lambda: spark.sql(f"SELECT {number} AS run")}), path
        )

    publish_report(1)
    crash_after_renames(monkeypatch, 1, lambda: publish_report(2))
    assert (
        read_table(spark, f"{path}/only").first()
        == read_section(spark, path, "only", "run int").first()
        == (2,)
    )
    retire(spark, path)
    assert not is_complete(spark, f"{path}/only")
