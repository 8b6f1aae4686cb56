"""Tests for job outputs and for the handling of missing inputs and interrupted runs."""

import json
import random
import re
from datetime import date
from pathlib import Path

import pytest
from tests.support import (
    assert_rows_equal,
    link_tables,
    stated,
    write_files,
    write_rows,
)
from tillwise.errors import MissingColumnsError, StageFailedError
from tillwise.operators.cleaning import CleaningRules, OutlierRule
from tillwise.operators.selection import FactFilter
from tillwise.plans import campaign_reports, fact_load
from tillwise.plans.shop_mapping import MappingStore
from tillwise.queries import (
    exports,
    facts_in,
    member_sales,
    shop_names,
    subsets,
    tenants,
)
from tillwise.sources import schemas, storage
from tillwise.sources.formats import read_csv, read_json, write_csv, write_json
from tillwise.sources.manifests import current
from tillwise.sources.raw import RawTables
from tillwise.sources.reports import read_section
from tillwise.sources.storage import read_table, write_table

POS_TABLES = (
    schemas.MALL_REDEMPTIONS,
    schemas.BRAND_REDEMPTIONS,
    schemas.MEMBER_TRANSACTIONS,
)


def read_strict_json(folder) -> list[dict]:
    lines = (
        line
        for path in Path(folder).glob("part-*")
        for line in path.read_text(encoding="utf-8").split("\n")
        if line
    )
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def assert_counts_match_statements(counts, data_dir, names):
    assert {name: counts[name] for name in names} == {
        name: len(stated(data_dir, name)) for name in names
    }


@pytest.mark.parametrize("header", ["amount,receipt_no", '"amount","receipt_no"'])
def test_read_csv_handles_byte_order_mark_and_invalid_amounts(spark, tmp_path, header):
    write_files(
        tmp_path, {"in.csv": f"\ufeff{header}\r\n1.5,007\r\nn/a,008\r\n".encode()}
    )
    schema = schemas.TableSchema(
        "payments", {"receipt_no": "string", "amount": "double"}
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/in.csv", schema), [("007", 1.5), ("008", None)]
    )


def test_csv_and_json_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rng = random.Random(1)
    schema = schemas.TableSchema("odd", {"a": "string", "b": "string", "x": "double"})
    tokens = [*'"",\\\n\r \ta\0\ufeff#茶\x85\u2028', "\r\n", "null"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    rows = [
        (random_text(), random_text(), rng.uniform(-1, 1) * 10 ** rng.randint(-20, 25))
        for _ in range(5000)
    ]
    write_csv(spark.createDataFrame(rows, schema.ddl), f"{tmp_path}/csv")
    write_json(read_csv(spark, f"{tmp_path}/csv", schema), f"{tmp_path}/json")
    assert sorted(
        map(tuple, read_json(spark, f"{tmp_path}/json", schema.ddl).collect())
    ) == sorted(rows)


def test_write_json_nulls_non_finite_values_at_any_depth(spark, tmp_path):
    df = spark.sql(
        "SELECT double('nan') a, named_struct('b', double('inf'), 'c', array(1.23456d, double('nan'))) d"
    )
    write_json(df, str(tmp_path), decimals=4)
    assert read_strict_json(tmp_path) == [
        {"a": None, "d": {"b": None, "c": [1.2346, None]}}
    ]


def fail_during_publish(monkeypatch, run_job) -> str:
    """Fail a job partway through writing its first report and return the name of the failed stage."""

    def raise_error(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="stopped for the test"
    ) as exc_info:
        patch.setattr("tillwise.sources.reports._json_lines", raise_error)
        run_job()
    return exc_info.value.stage


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="failed for the test"):
        write_table(
            spark.sql("SELECT string(raise_error('failed for the test')) AS id"),
            f"{tmp_path}/table",
        )
    assert (
        read_table(spark, f"{tmp_path}/table").count() == 3
        and len(list(tmp_path.iterdir())) == 1
    )


def test_failed_rename_rolls_back_to_previous_table(spark, tmp_path, monkeypatch):
    def fail_on_draft_move(file_system, source, target, original_move=storage._move):
        if ".draft-" in source.getName():
            raise OSError("refused for the test")
        original_move(file_system, source, target)

    write_table(spark.range(3), f"{tmp_path}/table")
    monkeypatch.setattr(storage, "_move", fail_on_draft_move)
    with pytest.raises(OSError, match="refused for the test"):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert read_table(spark, f"{tmp_path}/table").count() == 3


def test_reports_flag_missing_columns_in_stored_facts(spark, tmp_path):
    write_table(
        spark.sql("SELECT 'A' AS voucher_code"), f"{tmp_path}/{fact_load.FACT_TABLE}"
    )
    write_table(spark.range(1), f"{tmp_path}/regression/coefficients")
    facts_df = fact_load.read_stored_facts(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError):
        campaign_reports.publish_spend_report(facts_df, str(tmp_path))
    campaign_reports.publish_regression_report(facts_df, str(tmp_path))
    assert [path.name for path in (tmp_path / "regression").iterdir()] == [
        "result.json"
    ]
    (line,) = read_strict_json(tmp_path / "regression/result.json")
    assert line["section"] == "error" and "amount" in line["record"]["message"]


def test_empty_subset_is_reported_as_error(spark, odd_dir, tmp_path):
    assert subsets.filtered_campaign_tests(
        spark, odd_dir, tmp_path, FactFilter(outlets=["quorvale market"])
    ).isEmpty()
    assert (
        "no fact passes"
        in read_section(spark, f"{tmp_path}/selected_tests", "error", "message string")
        .first()
        .message
    )


def test_member_sales_split_writes_nothing_without_sales_reports(
    spark, odd_dir, tmp_path
):
    assert member_sales.member_sales_split(
        spark, link_tables(odd_dir, tmp_path / "raw", *POS_TABLES), tmp_path / "out"
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_empty_fact_table_round_trip_preserves_schema(spark, tmp_path):
    fact_load.write_facts(
        spark.createDataFrame([], schemas.CAMPAIGN_FACT.ddl), str(tmp_path)
    )
    assert (
        dict(fact_load.read_stored_facts(spark, str(tmp_path)).dtypes)
        == schemas.CAMPAIGN_FACT.columns
    )


def test_rent_statements_match_export_cells(spark, sample_dir):
    rows_by_key = {
        row[:2]: row
        for row in exports.export_rent_statements(spark, sample_dir).collect()
    }
    profile = stated(sample_dir, "export_column_profile")
    column_names = {
        (c.file_path, c.sheet_column): c.column_name
        for c in profile
        if c.dataset == "gto_monthly_rent"
    }
    cells = [
        cell
        for cell in stated(sample_dir, "export_values")
        if (cell.file_path, cell.sheet_column) in column_names
    ]
    assert rows_by_key.keys() == {cell[:2] for cell in cells}
    parsers = {
        "shop_name": str.strip,
        "gto_rent": float,
        "gto_reporting_month": date.fromisoformat,
    }
    for path, sheet_row, column, text in cells:
        if parse := parsers.get(column_names[path, column]):
            assert rows_by_key[path, sheet_row][column_names[path, column]] == parse(
                text
            )


def test_confirmations_persist_across_partial_write_and_missing_outlet(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    store = MappingStore(spark, f"{tmp_path}/store")

    def resolve(outlet, edits):
        write_rows(raw_dir, schemas.MALL_REDEMPTIONS, [{"outlet_name": outlet}])
        write_rows(raw_dir, schemas.MAPPING_EDITS, edits)
        return (
            store.mapping.replace(store.resolve(RawTables(spark, raw_dir)))
            .filter("campaign_name != ''")
            .first()
        )

    write_rows(raw_dir, schemas.TENANT_LEASES, [(1, "Alpha Cafe")])
    assert (
        resolve("elsewhere", [(1, "The First", "Alpha Cafe", True)]).method
        == "unmatched"
    )
    corrupt_bytes = b"made up, as if a write had been stopped"
    write_files(
        tmp_path / "store",
        {
            f"{table}/part=2/half.parquet": corrupt_bytes
            for table in ("mapping", "confirmations")
        },
    )
    assert store.mapping.read().count() == 2
    assert resolve("The First", [])[:4] == (
        "the first",
        "alpha cafe",
        "alpha cafe",
        "confirmed",
    )
    assert resolve("The First", [(2, "The First", "", True)]).method == "unmatched"


def test_turnover_handles_missing_status_column(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "tenant_leases.csv": b"row_no,shop_name,trade_type\n1,A,Food\n2, a,Food\n3,B,Food\n"
        },
    )
    assert_rows_equal(tenants.tenant_turnover(spark, str(tmp_path)), [("Food", 2)])
