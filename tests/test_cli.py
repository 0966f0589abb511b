"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from footfall.catalog import discover_jobs
from footfall.cli import build_parser, main
from footfall.sources.tables import FEED_ACTIONS
from tests.comparing import rows
from tests.made_up import message, view, write_rows, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        [view(1, "2024-03-01", source="tv")],
        [message(2, "2024-03-02")],
    )


def test_every_job_has_a_subcommand_listed_in_help():
    parser = build_parser()
    for name, job in discover_jobs().items():
        parameters = inspect.signature(job).parameters
        date_args = (
            ["--report-date", "2024-03-05"] if "report_date" in parameters else []
        )
        output_args = (
            ["--output-dir", "elsewhere"] if "output_dir" in parameters else []
        )
        assert (
            parser.parse_args(
                [name, "--data-dir", "somewhere", *date_args, *output_args]
            ).run
            is job
        )
        assert name in parser.format_help()


def test_report_date_and_output_dir_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["daily_report", "--data-dir", "somewhere"])
    assert "required: --report-date, --output-dir" in capsys.readouterr().err


def test_options_are_passed_to_job(spark, data_dir, tmp_path):
    options = [
        "--report-date",
        "2024-03-05",
        "--channels",
        "tv",
        "radio",
        "--lookback-days",
        "5",
    ]
    main(
        [
            "cohort_retention",
            "--data-dir",
            data_dir,
            *options,
            "--save-to",
            str(tmp_path / "saved"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("tv", date(2024, 3, 1), 0, 1, 1, 1.0)
    ]


def test_report_command_publishes_and_prints_report(spark, data_dir, tmp_path, capsys):
    log_args = [
        "--feed",
        f"{data_dir}/feed_actions.parquet",
        "--messages",
        f"{data_dir}/message_actions.parquet",
    ]
    main(
        [
            "report",
            *log_args,
            "--output-dir",
            str(tmp_path / "reports"),
            "--report-date",
            "2024-03-05",
            "--resume",
        ]
    )
    assert (
        tmp_path
        / "reports"
        / "retention_matrix"
        / "report_date=2024-03-05"
        / "source=ads"
    ).is_dir()
    assert "only_messages" in capsys.readouterr().out


def test_live_command_ingests_inbox_files(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "feed_actions" / "first.parquet",
        FEED_ACTIONS,
        [view(1, "2024-03-01")],
    )
    dir_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--output-dir",
        str(tmp_path / "live"),
    ]
    main(
        ["live", "--table", "audience", *dir_args, "--save-to", str(tmp_path / "saved")]
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [(0, 1, 0, 1)]
