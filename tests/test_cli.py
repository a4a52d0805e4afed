"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from fleetlens import cli
from tests.support.tables import parse_time, values


def test_options_are_derived_from_report_parameters():
    def parse(command):
        return cli.build_parser().parse_args([*command.split(), "--source", "exports"])

    assert parse("job_runs --as-of 2025-01-02T03:04").as_of == parse_time(
        "2025-01-02 03:04"
    )
    assert parse("cpu_horizon_stats --horizons 5 15").horizons == [5, 15]
    assert parse("stream_ring_buffer --every 30").every == timedelta(seconds=30)
    assert parse("statistics_update_script --no-only-stale").only_stale is False
    assert parse("login_recovery_export").login is None
    assert "blocking_chains" in cli.build_parser().format_help()
    with pytest.raises(SystemExit):
        parse("job_runs --days many")


def test_result_is_printed_or_saved(spark, sample_data, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = ["largest_waits", "--source", str(sample_data), "--top", "1"]
    cli.main(command)
    assert "pct_wait_time" in capsys.readouterr().out
    cli.main([*command, "--save", str(tmp_path / "result"), "--format", "csv"])
    assert set(
        values(spark.read.csv(str(tmp_path / "result"), header=True), "wait_rank")
    ) == {"1"}


def test_rankings_are_displayed_in_rank_order(spark):
    df = spark.createDataFrame(
        [(2, "a", 1), (1, "a", 2), (1, "b", 1)], ["server_id", "k", "k_rank"]
    )
    assert cli.sort_for_display(df).collect() == [(1, "b", 1), (1, "a", 2), (2, "a", 1)]
    assert cli.sort_for_display(df, ["k_rank:desc"]).first() == (1, "a", 2)
