"""The command-line runner runs a job and writes or shows its result."""

from __future__ import annotations

import pytest

from cartstar.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "build_warehouse" in names and "revenue_by_country" in names
    assert not any(name.startswith("_") for name in names)


def test_runs_a_job_and_writes_its_result(spark, small_dir, tmp_path, capsys):
    out = tmp_path / "bands"
    assert main(["price_band_mix", small_dir, "--output", str(out), "--show", "3"]) == 0
    assert "band" in capsys.readouterr().out
    assert spark.read.parquet(str(out)).count() > 0


def test_rejects_an_unknown_job(small_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir])
