"""The command line lists the jobs and writes one job's rows as Parquet."""

from __future__ import annotations

from vaxlake.cli import job_names, main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_leaderboard" in listed and listed == job_names()


def test_runs_one_job(spark, sf001, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["job", "monthly_leaderboard", sf001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "month", "country", "total_vaccinations", "rank_vaccination"]
    assert written.count() > 0
