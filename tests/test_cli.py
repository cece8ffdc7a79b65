from datetime import date

import pytest

from lendloom import cli
from lendloom.plans.offers.rules import TakeupWindow
from tests.tables import values


def parse_cli_args(*args):
    return cli.build_parser().parse_args(map(str, args))


def test_report_is_stored_under_job_name(spark, awkward_dir, output, store, capsys):
    cli.run(
        spark,
        parse_cli_args(
            "facility_credit_status",
            awkward_dir,
            "--output",
            output,
            "--as-of",
            "2025-03-15",
        ),
    )
    assert max(values(store.read("facility_credit_status"), "business_date")) == date(
        2025, 3, 15
    )
    assert "dpd_bucket_max" in capsys.readouterr().out


def test_job_with_own_output_tables_writes_only_those_tables(
    spark, awkward_dir, output, store
):
    cli.run(
        spark,
        parse_cli_args(
            "call_log_cleaning", awkward_dir, "--output", output, "--show", 0
        ),
    )
    assert store.folder.names_in(".") == ["call_log_defects", "cleaned_calls"]


def test_options_are_derived_from_job_parameters():
    period = parse_cli_args(
        "loan_call_timing", "raw", "--period", "2025-01-01", "2025-02-01"
    ).period
    assert period == [date(2025, 1, 1), date(2025, 2, 1)]
    assert (
        parse_cli_args("takeup_dashboard_refresh", "raw", "--no-resume").resume is False
    )
    assert (
        parse_cli_args("eligible_offer_panel", "raw", "--window", "plus_one").window
        is TakeupWindow.PLUS_ONE
    )
    assert parse_cli_args(
        "propensity_training_set", "raw", "--months", "2025-05-01"
    ).months == [date(2025, 5, 1)]
    with pytest.raises(SystemExit):
        parse_cli_args("npl_ratio", "raw", "--as-of", "2025-01-01")
