"""Tests for the corpus query CLI."""

import pytest

from starworks.llm import __main__ as command_line


def test_cli_lists_queries_and_writes_all_rows(
    spark, monkeypatch, capsys, tmp_path, sample_dir
):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "80%" in capsys.readouterr().out

    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["license_notices", sample_dir, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        output_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
