"""Tests for the CLI and for behavior common to all jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from bookwright import Warehouse
from bookwright.cli import get_all_jobs, main
from tests.messy_books import write_messy_books
from tests.support import header, make_source, values


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("bookwright.cli.start_session", lambda name, config: spark)

    def run_job(job, config):
        (tmp_path / "job.toml").write_text(config)
        main(
            [
                "run",
                job,
                "--output",
                str(tmp_path / "out"),
                "--config",
                str(tmp_path / "job.toml"),
            ]
        )
        return Warehouse(spark, tmp_path / "out")

    return run_job


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_run_applies_config_and_publishes_result(run, data_dir):
    warehouse = run(
        "aging_report",
        f"[source]\nlocation = '{data_dir}/sf0.001'\n[settings]\nas_of = 2000-01-01",
    )
    report_df = warehouse.read("aging_report")
    assert report_df.count() > 0
    assert report_df.filter("not_due <> open_amount").isEmpty()


def test_dates_default_to_current_time(spark):
    today = datetime.now(UTC).date()
    invoice = header(
        "invoice",
        balance=1,
        due_date=str(today - timedelta(10)),
        synced_at=str(today - timedelta(4)),
    )
    source = make_source(spark, txn_headers=[invoice])
    jobs = get_all_jobs()
    warehouse = Warehouse(spark)
    assert values(jobs["ap_ar_report"](spark, source), "days_overdue") in (
        [(10,)],
        [(11,)],
    )
    assert values(jobs["source_freshness"](spark, source), "status") == [("error",)]
    jobs["refresh_ledger"](spark, source, warehouse.root)
    assert warehouse.snapshot("general_ledger").version == 1


@pytest.mark.parametrize("mistake", ["colour = 1", "[settings]\ncolour = 1"])
def test_rejects_unknown_config_key(run, capsys, mistake):
    with pytest.raises(SystemExit):
        run("aging_report", f"{mistake}\n[source]\nlocation = 'anywhere'")
    assert "colour" in capsys.readouterr().err


def test_every_job_runs_on_empty_books(spark, tmp_path):
    source_dir = write_messy_books(tmp_path, seed=0, share=0)
    jobs = get_all_jobs()
    with ThreadPoolExecutor(4) as executor:
        row_counts = dict(
            zip(
                jobs,
                executor.map(
                    lambda job: len(job(spark, source_dir).collect()), jobs.values()
                ),
                strict=True,
            )
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "check_not_null": 18,
        "validate_books": 12,
    }
