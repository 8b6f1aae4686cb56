"""Test that staged tables are removed from the shared directory once they are no longer needed."""

import pytest

from tests.support import list_staged_tables, build_workbook
from tillwise.session import run_concurrently, releasing_staged, stage, stage_result
from tillwise.streaming.inbox import InboxIngestionLog

FILES_SCHEMA = "file_path string, content binary"


def test_failed_block_releases_only_its_own_tables_across_threads(spark):
    existing_df = stage(spark.range(2))
    tables_before = list_staged_tables(spark)
    with pytest.raises(RuntimeError, match="stopped for the test"), releasing_staged(
        spark
    ):
        run_concurrently(spark, *[lambda: stage(existing_df)] * 2)
        assert len(list_staged_tables(spark) - tables_before) == 2
        raise RuntimeError("stopped for the test")
    assert list_staged_tables(spark) == tables_before and existing_df.count() == 2


def test_stage_result_keeps_result_and_releases_intermediate_tables(spark):
    tables_before = list_staged_tables(spark)
    result_df = stage_result(
        spark,
        lambda: stage_result(spark, lambda: stage(spark.range(3))).filter("id > 0"),
    )
    assert (
        len(list_staged_tables(spark) - tables_before) == 1 and result_df.count() == 2
    )


def test_micro_batches_do_not_leak_staged_tables(spark, tmp_path):
    for site in "ab":
        rows = [
            (
                f"{site}/combined_Mall_Trans.xlsx",
                build_workbook(Sheet=[["ReceiptNo"], ["1"]]),
            )
        ]
        spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/uploads")
    tables_before = list_staged_tables(spark)
    uploads_df = (
        spark.readStream.schema(FILES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/uploads")
    )
    assert (
        InboxIngestionLog(spark, f"{tmp_path}/inbox").catch_up(uploads_df).count() == 2
    )
    assert list_staged_tables(spark) == tables_before
