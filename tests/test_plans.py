"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    link_tables,
    read_rows,
    settings,
    write_files,
    write_rows,
)
from tillwise.operators import facts, resolution, spend, tenants
from tillwise.operators.selection import FactFilter
from tillwise.operators.skew import salted_join, skew_join
from tillwise.plans.deliveries import DeliveryLog, union_delivery_rows
from tillwise.plans.export_facts import with_transactions
from tillwise.plans.fact_load import read_raw_redemptions
from tillwise.queries import facts_in, shop_names, shop_series
from tillwise.session import checkpoint, get_scratch_folder, stage
from tillwise.sources import schemas
from tillwise.sources.raw import SPLITTABLE_CSV_CONF, RawTables

# Simulate large inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def a_third_hot(spark, column, *others):
    """Return a skewed DataFrame in which a third of the rows, contiguous in one file, share a value of ``column``."""
    return stage(
        spark.range(30000, numPartitions=3).selectExpr(
            f"string(if(id < 10000, 0, id)) AS {column}", *others
        )
    )


def one_each(spark, column, *others):
    return stage(spark.range(3000).selectExpr(f"string(id) AS {column}", *others))


def hot_receipt(spark, hot_side, join):
    df_builders = (
        (a_third_hot, one_each)
        if hot_side == "redemptions"
        else (one_each, a_third_hot)
    )
    string_exprs = (
        f"'x' AS {name}"
        for name in ("voucher_code", "voucher_value", "outlet_code", "outlet_name")
    )
    date_expr = (
        "string(date_add('2020-01-01', int(pmod(hash(id), 9999)))) AS redeem_date"
    )
    redemptions_df = facts.union_sources(
        df_builders[0](spark, "receipt_no", "id AS sr_no", date_expr, *string_exprs),
        None,
    )
    transactions_df = df_builders[1](
        spark, "receipt_no", "2 + sin(id) AS amount", "'Purchase' AS transaction_type"
    )
    return join(redemptions_df, transactions_df)


def hot_outlet(spark):
    mapping_exprs = (f"'x' AS {name}" for name in resolution.MAPPING_COLUMNS[1:])
    return resolution.attach_shops(
        a_third_hot(spark, "outlet_name", "sin(id)"),
        one_each(spark, "campaign_name", *mapping_exprs),
    )


def hot_shop(spark):
    leases_df = one_each(spark, "shop_name", "id AS row_no", "'Food' AS trade_type")
    return tenants.join_trade_type(
        a_third_hot(spark, "shop_name", "sin(id)"), leases_df
    )


@pytest.mark.parametrize(
    "skewed_join",
    [
        *(
            partial(hot_receipt, hot_side=side, join=join)
            for side in ("redemptions", "transactions")
            for join in (facts.campaign_facts, with_transactions)
        ),
        hot_outlet,
        hot_shop,
    ],
)
def test_hot_key_is_split_across_partitions_without_changing_result(spark, skewed_join):
    expected = skewed_join(spark).collect()
    with settings(spark, LARGE_INPUT_CONF):
        rows = skewed_join(spark).selectExpr("*", "spark_partition_id()").collect()
    assert max(Counter(row[-1] for row in rows).values()) < 4000
    assert_rows_equal([row[:-1] for row in rows], expected)


def test_skew_join_splits_duplicate_rows_below_one_percent_of_right_side(spark):
    right_df = stage(
        spark.range(1_000_000, numPartitions=2).selectExpr(
            "string(if(id < 9000, 0, -id)) AS key"
        )
    )
    with settings(spark, LARGE_INPUT_CONF):
        partition_ids = (
            skew_join(one_each(spark, "key"), right_df, "key", "left")
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert (
        len(partition_ids) == 9000 + 2999
        and max(Counter(partition_ids).values()) < 3000
    )


def test_salted_join_preserves_predicate_pushdown_and_table_pruning(
    spark, sample_dir, tmp_path
):
    raw_dir = link_tables(
        sample_dir, tmp_path, schemas.BRAND_REDEMPTIONS, schemas.MEMBER_TRANSACTIONS
    )
    rows = read_rows(sample_dir, schemas.MALL_REDEMPTIONS)
    write_rows(
        tmp_path,
        schemas.MALL_REDEMPTIONS,
        rows + [row | {"receipt_no": "-"} for row in rows],
    )
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = get_final_plan(
            FactFilter(sources=["mall"], outlets=["Quorvale Market"]).apply(
                facts_in(spark, raw_dir)
            )
        )
    assert (
        "_left_salt" in plan
        and "EqualTo(outlet_name,Quorvale Market)" in plan
        and "brand_redemptions" not in plan
    )


def count_shuffled_rows(df) -> int:
    def count_in_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_small_delivery_does_not_shuffle_history(spark, sample_dir, tmp_path):
    raw_tables = RawTables(spark, sample_dir)
    log = DeliveryLog(spark, str(tmp_path))
    delivery_df = union_delivery_rows(
        read_raw_redemptions(raw_tables),
        raw_tables.required(schemas.MEMBER_TRANSACTIONS),
    )
    is_late = "pmod(hash(receipt_no, side), 1000) = 0"
    log.receive(0, delivery_df.where(f"NOT {is_late}"))
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            0
            < count_shuffled_rows(log.receive(1, delivery_df.where(is_late)))
            < delivery_df.count() / 100
        )


def test_splittable_csv_is_read_as_multiple_partitions(spark, tmp_path):
    lines = "".join(f"{number},Shop,Mar-2024,1\n" for number in range(20_000))
    write_files(
        tmp_path,
        {"gto_sales.csv": f"{','.join(schemas.GTO_SALES.columns)}\n{lines}".encode()},
    )
    with settings(
        spark,
        {SPLITTABLE_CSV_CONF: "true", "spark.sql.files.maxPartitionBytes": "100k"},
    ):
        sales_df = RawTables(spark, tmp_path).required(schemas.GTO_SALES)
        assert (
            sales_df.rdd.getNumPartitions() > 3
            and sales_df.dropna().distinct().count() == 20_000
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(200, numPartitions=5).selectExpr(
        "id AS l", "nullif(string(id % 7), '6') AS key"
    )
    right_df = spark.range(40, numPartitions=3).selectExpr(
        "id AS r", "nullif(string(id % 5), '4') AS key"
    )
    salted_df = salted_join(
        left_df,
        right_df,
        "key",
        how,
        {"0": 3, "1": 9, "5": 2, None: 4},
        {"0": 2, "2": 8},
    )
    assert_rows_equal(salted_df, left_df.join(right_df, "key", how).collect())


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        filtered_df = FactFilter(sources=["mall"], outlets=["Quorvale Market"]).apply(
            facts_in(spark, sample_dir)
        )
        plan = get_final_plan(
            spend.amount_by_source(spend.aggregate_monthly_spend(filtered_df))
        )
    assert (
        "EqualTo(outlet_name,Quorvale Market)" in plan
        and "brand_redemptions" not in plan
    )
    assert "ReadSchema: struct<receipt_no:string,amount:double>" in plan
    assert plan.count("regexp_replace(redeem_date") == 1


@pytest.mark.parametrize(
    "query", [shop_series.shop_linear_trend, shop_series.shop_seasonal_forecast]
)
def test_closed_form_series_use_one_scan_two_shuffles_and_no_python_udfs(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_name_matching_uses_only_equi_joins(spark, sample_dir):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_final_plan(shop_names.match_outlet_names(spark, sample_dir)),
    )


def test_checkpoint_and_stage_write_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    materialised_dfs = checkpoint(spark.range(3)), stage(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == len(
        materialised_dfs
    ) and str(checkpoint_dir) in get_scratch_folder(spark)
