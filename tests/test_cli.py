"""Tests for listing and running queries from the command line."""

import pytest
from pyspark.errors import AnalysisException

from starworks import cli
from starworks.queries import all_queries


def test_lists_all_queries_with_summaries(capsys):
    cli.main(["queries"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == all_queries().keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_query_writes_full_result_and_fails_if_output_exists(
    spark, monkeypatch, tmp_path, odd_dir
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    argv = [
        "query",
        "product_expectation_metrics",
        odd_dir,
        "--rows",
        "1",
        "--output",
        output_path,
    ]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert spark.read.parquet(output_path).count() == 3
