"""End-to-end CLI tests, from a synthetic raw file to merged warehouse results."""

from uuid import uuid4

import pytest

from duebook import cli
from duebook.queries import named_queries
from duebook.sources.csv_files import read_clean_csv
from duebook.sources.tables import STAGED
from duebook.sources.warehouse import DIM_DATE, PAYMENT_MART, Warehouse
from tests.helpers import rows
from tests.test_csv_files import HEADER, line, split_size_settings, write_file


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_clean_build_check_analyse_and_merge(spark, run, tmp_path):
    root = tmp_path / "ware house"
    output = tmp_path / "output"
    prefix = f"--prefix=test_{uuid4().hex}_"
    raw = write_file(
        tmp_path / "raw.csv", HEADER, line(1), line(1), line(2, premium="-1"), line(3)
    )

    assert run("clean", raw, output) == 0
    assert run("build", output / "clean_csv", root, output, "--by-month", prefix) == 0
    assert run("check", root, output, prefix) == 0
    assert run("analyse", root, output, prefix) == 0
    assert run("dashboard", root, output, prefix) == 0
    assert rows(spark.read.parquet(f"{output}/portfolio_summary")) == [
        (2, 21.0, 10.5, 10.5, 10.5)
    ]
    assert (
        spark.read.parquet(f"{output}/negative_premiums").columns
        == PAYMENT_MART.schema.names
    )
    assert spark.read.parquet(f"{output}/dashboard_extract").count() == 8

    february = write_file(
        tmp_path / "february.csv", HEADER, line(4, day="2023-02-01", premium="0")
    )
    assert run("merge", february, root, prefix) == 0
    assert run("refresh-months", february, root, prefix) == 0
    warehouse = Warehouse(spark, str(root))
    assert rows(warehouse.read(PAYMENT_MART), "transaction_id") == [(1,), (3,), (4,)]
    assert rows(warehouse.read(DIM_DATE), "month") == [(1,), (2,)]
    assert run("check", root, output, prefix) == cli.CHECK_FAILED

    correction = write_file(tmp_path / "correction.csv", HEADER, line(1, premium="2"))
    assert run("merge", correction, root, prefix) == 0
    assert run("mart", root, prefix) == 0
    assert rows(warehouse.read(PAYMENT_MART, [202301]), "premium_amount") == [
        (2,),
        (10.5,),
    ]


def test_custom_date_format_runs_end_to_end_and_is_queryable_in_sql(
    spark, run, tmp_path
):
    root = tmp_path / "warehouse"
    output = tmp_path / "output"
    prefix = f"test_{uuid4().hex}_"
    lines = [line(1, day="31/01/2023"), line(1), line(2, day="31/02/2023"), line(3)]
    raw = write_file(tmp_path / "raw.csv", HEADER, *lines)
    options = ["--date-layout=dd/MM/yyyy", "--quarantine", f"--prefix={prefix}"]
    assert run("run", raw, root, output, *options) == 0
    quarantined = spark.read.parquet(f"{output}/quarantine")
    assert rows(quarantined, "transaction_id", "transaction_date", "reason") == [
        ("1", "2023-01-15", "duplicate_id"),
        ("2", "31/02/2023", "incomplete"),
    ]

    statement = f"SELECT day FROM other_{prefix}dw.dim_date"
    assert (
        run("sql", root, statement, f"--prefix=other_{prefix}", "--save", output) == 0
    )
    assert rows(spark.read.parquet(f"{output}/result")) == [(15,), (31,)]


@pytest.mark.parametrize("split_bytes", [None, 9000])
def test_clean_keeps_valid_records_around_malformed_lines(
    spark, run, tmp_path, caplog, split_bytes
):
    records = [line(txn_id) for txn_id in range(1000)]
    records[1], records[500] = '1,"cut off inside a quo', line(500, '"C\n500"')
    raw = write_file(
        tmp_path / "raw.csv", HEADER, *records, line(1000, premium="1,234.50")
    )
    with split_size_settings(spark, split_bytes):
        assert run("clean", raw, tmp_path / "output") == 0

    clean = read_clean_csv(spark, f"{tmp_path}/output/clean_csv")
    actual = dict(rows(clean, "transaction_id", "customer_id"))
    assert actual == {txn_id: "C1" for txn_id in range(1000) if txn_id != 1} | {
        500: "C\n500"
    }
    rejected = spark.read.parquet(f"{tmp_path}/output/rejected_lines")
    assert rows(rejected, "line_no", "reason") == [
        (3, "malformed_line"),
        (1003, "too_many_fields"),
    ]
    assert "2 lines could not be read" in caplog.text


def test_incomplete_warehouse_is_reported_without_traceback(run, tmp_path, caplog):
    assert run("analyse", tmp_path, tmp_path / "output") == cli.TABLE_UNFINISHED
    assert "staging.transactions is unfinished" in caplog.text


def test_list_prints_every_named_query_with_description(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_named_query_result_is_printed_and_saved(
    spark, run, data_root, tmp_path, capsys
):
    (tmp_path / "notes.txt").touch()
    assert (
        run("query", "dashboard_kpis", f"{data_root}/sf0.001", "--save", tmp_path) == 0
    )
    assert "total_revenue" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/dashboard_kpis").count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_stream_processes_available_data_and_terminates(
    spark, run, data_root, tmp_path
):
    transactions = STAGED.read(spark, f"{data_root}/sf0.001")
    landing, table, output = (
        f"{tmp_path}/{name}" for name in ("landing", "table", "copy")
    )
    transactions.write.parquet(landing)
    assert run("stream", "policy-state", landing, table, "--save", output) == 0
    policies = transactions.select("policy_id").distinct()
    assert rows(spark.read.parquet(f"{output}/policy-state"), "policy_id") == rows(
        policies
    )
