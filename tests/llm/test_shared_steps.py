"""Tests for row numbering, workspace cleanup and empty-input handling in every query."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import assert_same_rows
from tests.support import settings
from tillwise.llm import numbering, queries
from tillwise.llm.workspace import Workspace

QUERIES = [
    f
    for _, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, sample_dir, tmp_path, query):
    for table in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("within", [[], ["odd"]])
def test_running_totals_carry_across_range_partitions(spark, within):
    df = spark.range(300).selectExpr("id", "id % 2 AS odd", "id % 7 AS weight")
    with settings(spark, NO_COALESCE_CONF):
        actual = (
            numbering.with_preceding_sum(df, "weight", ["id"], within)
            .select("id", "total_before")
            .collect()
        )
    step = 1 + len(within)
    assert_same_rows(
        actual,
        [
            (n, sum(prev_id % 7 for prev_id in range(n % step, n, step)))
            for n in range(300)
        ],
    )


def test_large_repeat_count_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "REPEATS_PER_TASK", 10)
    with settings(spark, NO_COALESCE_CONF):
        repeated_df = numbering.repeat_rows(
            spark.createDataFrame([(0,), (1,), (95,)], "times long"), "times"
        )
        rows = repeated_df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows(
        (row[:2] for row in rows),
        [(times, copy) for times in (1, 95) for copy in range(times)],
    )
    assert len({row[2] for row in rows}) > 3


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(RuntimeError), Workspace(spark) as workspace:
        assert workspace.store_bucketed(spark.range(5), "id").count() == 5 and list(
            checkpoint_dir.glob("*/workspace-*")
        )
        raise RuntimeError("stopped for the test")
    assert not list(checkpoint_dir.glob("*/workspace-*"))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("workspace_")
    ]
