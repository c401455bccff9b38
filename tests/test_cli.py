from holdwise.__main__ import main, query_names


def test_cli_lists_and_runs_a_query(spark, sf_small, tmp_path, capsys):
    assert "rebalance" in query_names() and "rebalance_from" not in query_names()
    assert main(["--list"]) == 0
    assert "report_total" in capsys.readouterr().out.split()
    out = str(tmp_path / "totals")
    assert main(["report_total", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("book_id").distinct().count() > 0
