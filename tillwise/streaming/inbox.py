"""Ingest workbooks as they arrive and record each file's load status in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources.inbox import InboxRules, list_empty_files
from tillwise.sources.storage import PartLog
from tillwise.sources.workbooks import SHEET_LAYOUTS, WorkbookLoader
from tillwise.streaming.base import StreamingTable


class InboxIngestionLog(StreamingTable):
    """Ingest a stream of files (file_path, content). Bad files are recorded without failing the stream.

    If `source_folder` is set to the folder being streamed, its zero-byte files are recorded too. Finding them
    requires an extra file listing, so this runs only on the first batch of a run and whenever the logs are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source_folder: str | None = None,
        rules: InboxRules = InboxRules(),
    ):
        super().__init__(spark, folder)
        self._watched = source_folder
        self._rules = rules
        self._has_listed = False
        self._ledger = PartLog(
            spark,
            f"{folder}/ledger",
            "file_path string, role string, status string, n_rows bigint, reason string",
        )

    def _raw_table(self, role: str) -> PartLog:
        columns_ddl = ", ".join(
            f"{column} string" for column in SHEET_LAYOUTS[role].headers
        )
        return PartLog(
            self.spark,
            f"{self.folder}/raw_{role}",
            f"file_path string, sheet_row bigint, {columns_ddl}",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in (self._ledger, *map(self._raw_table, SHEET_LAYOUTS)):
            table.compact(batch_id)
        if self._watched and not (
            self._has_listed and batch_id % PartLog.MERGED_AT_ONCE
        ):
            batch_df, self._has_listed = (
                batch_df.unionByName(list_empty_files(self.spark, self._watched)),
                True,
            )
        new_files_df = batch_df.join(
            self._ledger.read_except(batch_id), "file_path", "left_anti"
        )
        loader = WorkbookLoader(new_files_df, SHEET_LAYOUTS, self._rules)
        run_concurrently(
            self.spark,
            *(
                partial(self._raw_table(role).append, batch_id, loader.raw_rows(role))
                for role in SHEET_LAYOUTS
            ),
        )
        self._ledger.append(batch_id, loader.ledger())

    def read(self) -> DataFrame:
        return self._ledger.read()

    def rows(self, role: str) -> DataFrame:
        """Return the rows loaded for a role as strings, with their `file_path` and `sheet_row`."""
        return self._raw_table(role).read()
