"""The command line lists jobs and runs one into a folder."""

from lakekit import cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sales_by_region" in out and "cdc_snapshot" in out


def test_run_writes_result(spark, data_dir, scratch):
    assert cli.main(["run", "top_category", "--root", f"{data_dir}/sf0.001", "--out", f"{scratch}/top"]) == 0
    rows = spark.read.parquet(f"{scratch}/top").collect()
    assert len(rows) == 1 and rows[0].category is not None


def test_failed_gate_prints_its_report_and_returns_nonzero(spark, data_dir, scratch, capsys):
    assert cli.main(["run", "lake_daily_run", "--root", f"{data_dir}/sf0.001", "--out", f"{scratch}/report"]) == 1
    assert "email_not_null" in capsys.readouterr().out
