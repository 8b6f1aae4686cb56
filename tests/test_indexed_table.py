"""Tests that lookups in an externally written table skip non-matching files and pick up changes to the table."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support import assert_rows_equal, link_tables, read_rows, stated, write_rows
from tillwise.operators import skew
from tillwise.queries import live
from tillwise.sources.indexed_table import IndexedTable
from tillwise.sources.schemas import (
    BRAND_REDEMPTIONS,
    MALL_REDEMPTIONS,
    MEMBER_TRANSACTIONS,
)
from tillwise.sources.storage import PartLog

WRITERS = {"parquet": pq.write_table, "csv": pyarrow.csv.write_csv}


def corrupt_preserving_metadata(path: Path) -> None:
    """Corrupt a file but preserve its size and timestamps, so that a job fails only if it opens the file."""
    original_stat = path.stat()
    path.write_bytes((b"junk,junk\n" * original_stat.st_size)[: original_stat.st_size])
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class IndexedReceipts:
    """Test helper that writes receipt numbers to files and looks them up through an index."""

    def __init__(self, spark, root: Path, kind: str = "parquet"):
        self.spark = spark
        self.kind = kind
        self.folder = root / "it's 100% odd"
        self.index = root / "index"
        self.folder.mkdir()

    def write(self, name: str, receipts) -> Path:
        WRITERS[self.kind](
            pa.table({"receipt": pa.array(receipts, pa.int64())}), self.folder / name
        )
        return self.folder / name

    def find(self, *receipts: int) -> list[int]:
        reader = self.spark.read.schema("receipt bigint").options(
            header=True, mode="FAILFAST"
        )
        table = IndexedTable(
            reader.load(str(self.folder), self.kind), col("receipt"), str(self.index)
        )
        keys_df = self.spark.range(1).select(
            explode(lit(list(receipts)).cast("array<bigint>"))
        )
        return sorted(receipt for (receipt,) in table.matching(keys_df).collect())


@pytest.mark.parametrize("kind", WRITERS)
def test_only_new_and_matching_files_are_opened(spark, tmp_path, kind):
    receipts = IndexedReceipts(spark, tmp_path, kind)
    files = [
        receipts.write(f"day-{day}", range(100 * day, 100 * day + 100))
        for day in range(4)
    ]
    assert receipts.find(7, 7, 150, 999) == [7, 150]

    corrupt_preserving_metadata(files[1])
    receipts.write("day-2", [7, 250, 250])
    receipts.write("day-4", [999])
    assert receipts.find(7, 201, 250, 999) == [7, 7, 250, 250, 999]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        receipts.find(150)


def test_failure_before_catalog_write_loses_no_files(spark, tmp_path, monkeypatch):
    def raise_error(*_):
        raise RuntimeError("stopped for the test")

    receipts = IndexedReceipts(spark, tmp_path)
    receipts.write("day-0", [1, None, 2])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(PartLog, "append", raise_error)
        receipts.find(1)
    assert receipts.find(1) == [1] and receipts.find() == []


def test_lookup_supports_dataframe_without_input_files(spark, tmp_path):
    table = IndexedTable(spark.range(10), col("id"), str(tmp_path))
    assert_rows_equal(table.matching(spark.range(8, 12)), [(8,), (9,)])


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 500)
    large_df, small_df = (
        spark.range(0, 50_000, step).selectExpr("string(id) AS receipt")
        for step in (1, 25)
    )
    retained_keys = {
        int(receipt)
        for (receipt,) in skew.prefilter_by_join_keys(
            large_df, small_df, "receipt", 2000
        ).collect()
    }
    assert (
        retained_keys >= set(range(0, 50_000, 25))
        and len(retained_keys) < 2000 + 0.02 * 48_000
    )


@pytest.mark.parametrize("most_broadcast", [20, skew.MAX_BROADCAST_KEYS])
def test_monthly_spend_skips_unrelated_transactions(
    spark, odd_dir, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_broadcast)
    raw_dir = Path(link_tables(odd_dir, tmp_path / "raw", BRAND_REDEMPTIONS))
    redemptions = read_rows(odd_dir, MALL_REDEMPTIONS)
    write_rows(
        raw_dir,
        MEMBER_TRANSACTIONS,
        read_rows(odd_dir, MEMBER_TRANSACTIONS),
        part="related",
    )
    related_path, unrelated_path = (
        raw_dir / f"member_transactions.parquet/{part}.parquet"
        for part in ("related", "unrelated")
    )
    keyless_table = pq.read_table(related_path).drop_columns("receipt_no")
    pq.write_table(
        keyless_table.append_column(
            "receipt_no", [["never redeemed"] * len(keyless_table)]
        ),
        unrelated_path,
    )

    write_rows(raw_dir, MALL_REDEMPTIONS, redemptions[::2], part="first")
    live.stream_monthly_spend(spark, raw_dir, tmp_path / "out")
    corrupt_preserving_metadata(unrelated_path)
    write_rows(raw_dir, MALL_REDEMPTIONS, redemptions[1::2], part="second")
    assert_rows_equal(
        live.stream_monthly_spend(spark, raw_dir, tmp_path / "out"),
        stated(odd_dir, "stream_monthly_spend"),
    )
