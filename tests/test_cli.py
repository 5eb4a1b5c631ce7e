"""End-to-end CLI tests, from the initial run to reporting."""

import json

import pytest
from pyspark.errors import PySparkException

from cotrend.cli import STREAMS, build_parser, execute
from cotrend.plans import shared_sql
from tests.support import assert_matches_sql


@pytest.fixture
def cotrend(spark, capsys, awkward_dir, tmp_path):
    """Return a CLI runner that expands {inputs}, {warehouse} and {output} into the corresponding options."""
    paths = {
        "inputs": awkward_dir,
        "warehouse": tmp_path / "warehouse",
        "output": tmp_path / "output",
    }
    options = {name: f"--{name} {path}" for name, path in paths.items()}

    def run(command: str, *extra_args: str) -> str:
        execute(
            spark,
            build_parser().parse_args(
                [*command.format(**options).split(), *extra_args]
            ),
        )
        return capsys.readouterr().out

    return run


def test_run_then_report_query_publish_and_reset(cotrend, tmp_path):
    rows_written = json.loads(cotrend("run {inputs} {warehouse} --start 2021-01-01"))[
        "weekly_correlation"
    ]["written"]
    assert "correlation_coeff" in cotrend("report current {warehouse}")
    assert "2021-03-01" in cotrend("periods 2021-03-01 {warehouse}")
    count_command = (
        "sql {warehouse} --parameter mark 2021-01-01",
        "SELECT count(*) FROM weekly_correlation WHERE week > :mark",
    )
    assert f" {rows_written}|" in cotrend(*count_command)
    assert (
        json.loads(cotrend("compact weekly_correlation {warehouse}"))["written"]
        == rows_written
    )
    assert json.loads(cotrend("publish {warehouse}")) == {"written": rows_written}
    assert "since" in cotrend("reconcile {warehouse}")
    assert json.loads(cotrend("send daily_cases {warehouse}"))["written"]
    assert "control_total" in cotrend(
        "export reviews {warehouse} --target", str(tmp_path / "export")
    )
    assert "nowcast_error" in cotrend("backtest {inputs} {warehouse}")
    assert json.loads(cotrend("reset weekly_correlation {warehouse}")) == [
        "weekly_correlation"
    ]
    assert " 0|" in cotrend(*count_command)


def test_data_correction_and_model_commands(cotrend):
    assert "verdict" in cotrend("validate {inputs} {warehouse}")
    assert json.loads(cotrend("backfill {inputs} {warehouse}"))["written"]
    assert "action" in cotrend("revise {inputs} {warehouse}")
    assert "copies_added" in cotrend("merge {inputs} {warehouse}")
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date"):
        cotrend("quarantine --strict {warehouse}")
    assert json.loads(cotrend("quarantine {warehouse}"))["reviews"]["written"]
    assert json.loads(cotrend("train {inputs} {warehouse}"))["verdicts"]
    assert json.loads(cotrend("classify {inputs} {warehouse}"))["written"]


@pytest.mark.parametrize("name", STREAMS)
def test_streams(cotrend, name):
    assert json.loads(cotrend("stream {inputs} {warehouse}", name))[0]["written"]


@pytest.mark.parametrize(
    ("namespace", "more"), [("by_command", []), ("by_streams", ["--new-files"])]
)
def test_run_with_whole_crawls_and_date_inference_registers_catalog_tables(
    spark, cotrend, namespace, more
):
    command = "run {inputs} {warehouse} --whole-crawls --infer-dates --namespace"
    outcomes = json.loads(cotrend(command, namespace, *more))
    assert outcomes["reviews"]["set_aside"]["held_crawl"] and "first_page" in cotrend(
        "refetch {warehouse}"
    )
    assert (
        spark.table(f"{namespace}.weekly").count()
        == outcomes["weekly_correlation"]["written"]
        > 0
    )
    assert f"{namespace}.reviews" in json.loads(cotrend("name {warehouse}", namespace))


@pytest.mark.parametrize(
    "line", ["report current", "publish", "compact reviews", "quarantine"]
)
def test_missing_warehouse_raises_instead_of_returning_empty_table(cotrend, line):
    with pytest.raises(FileNotFoundError, match="no table"):
        cotrend(line + " {warehouse}")


@pytest.mark.parametrize("line", ["run", "merge", "stream cases"])
def test_missing_input_directory_creates_no_tables(cotrend, tmp_path, line):
    with pytest.raises((FileNotFoundError, PySparkException), match="mistyped"):
        cotrend(line + " {warehouse} --inputs", str(tmp_path / "mistyped"))
    assert not (tmp_path / "warehouse").exists()


def test_query_writes_all_rows(spark, cotrend, awkward_dir, tmp_path):
    cotrend("query daily_new_cases {inputs} {output}")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "output")),
        awkward_dir,
        shared_sql.DAILY_NEW_CASES,
    )
