"""Tests for the command-line interface."""

import pytest

from tallyvane import cli
from tallyvane.registry import get_all_queries
from tests.compare import run_sql_definition, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_query_and_writes_result(spark, messy, tmp_path):
    output_path = str(tmp_path / "panel")
    cli.main(
        ["roic_panel", messy, "--company-ids", "1", "2", "3", "--output", output_path]
    )
    panel = run_sql_definition("roic_panel", messy).to_pylist()
    expected = sorted(
        tuple(row.values()) for row in panel if row["company_id"] in (1, 2, 3)
    )
    assert rows(spark.read.parquet(output_path)) == expected != []


def test_result_is_printed(messy, capsys):
    cli.main(
        ["sql_query", messy, "--text", "select ? + 1 as answer", "--parameters", "[41]"]
    )
    assert "42" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options", [["--company-id", "AAA"], ["--start-date", "2017-01-01"]]
)
def test_invalid_arguments_exit_with_usage_error(messy, options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["price_load", messy, *options])
    assert exc_info.value.code == 2
