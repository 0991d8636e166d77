from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import worked_example
from tests.support.compare import values
from tieout import cli
from tieout.catalog import JOBS
from tieout.sources.store import Store


def parse_command(command: str):
    return cli.build_parser().parse_args([*command.split(), "--source", "tables"])


def test_options_are_parsed_as_job_parameter_types():
    assert parse_command("open_breaks --as-of 2026-01-31").as_of == date(2026, 1, 31)
    assert parse_command("tolerance_candidates --max-share 0.02").max_share == Decimal(
        "0.02"
    )
    assert parse_command("reconciliation_run --target out --only-run 7").only_run == 7
    assert (
        parse_command("ledger_upsert --target out --strict").strict
        and not parse_command("ledger_upsert --target out").strict
    )
    args = parse_command("extract_filter_open_breaks --codes A B --statuses")
    assert (args.codes, args.priorities, args.statuses) == (
        ["A", "B"],
        ("High", "Medium"),
        [],
    )


def test_dataframe_parameters_are_not_exposed_as_options():
    assert "tallies" not in parse_command("monthly_summary")


def test_target_and_as_of_date_are_required(capsys):
    with pytest.raises(SystemExit):
        parse_command("period_close")
    assert "required: --target, --as-of" in capsys.readouterr().err


def test_main_runs_job_and_prints_and_writes_output(spark, tables_of, target, capsys):
    source = tables_of(**worked_example.tables())
    with patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "aged_by_severity",
                "--source",
                source,
                "--as-of",
                "2025-02-05",
                "--output",
                target,
            ]
        )
    assert "AGED_11_TO_30_DAYS" in capsys.readouterr().out
    assert values(
        Store(spark, target).read("aged_by_severity"), "reconciliation_result_id"
    ) == [10]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
