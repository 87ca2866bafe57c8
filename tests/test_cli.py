"""The command line runs reports, the masking job and the batch load."""

from __future__ import annotations

from finlake.__main__ import main
from finlake.sources.tables import read_path


def test_report_written_and_masking_and_load(spark, data_dir, tmp_path, capsys):
    root = f"{data_dir}/sf0.001"
    assert main(["report", "daily_deposits_filled", "--root", root, "--out", str(tmp_path / "r")]) == 0
    assert read_path(spark, str(tmp_path / "r")).count() == 366
    assert main(["report", "delinquency_buckets", "--root", root, "--show", "5", "--as-of", "2024-06-30"]) == 0
    assert main(["report", "daily_deposits", "--root", root, "--start", "2024-01-01", "--end", "2024-01-31",
                 "--out", str(tmp_path / "d")]) == 0
    assert read_path(spark, str(tmp_path / "d")).where("month(transaction_date) != 1").count() == 0
    assert "bucket" in capsys.readouterr().out
    assert main(["mask", "--root", root, "--out", str(tmp_path / "m")]) == 0
    assert (tmp_path / "m" / "players_masked").is_dir()
    assert main(["load", "--root", root, "--out", str(tmp_path / "w")]) == 0
    assert read_path(spark, str(tmp_path / "w" / "table_audit")).count() == 3
