"""Test the CLI for the corpus operators."""

import pytest

from tallyhouse.llm.__main__ import main


def test_runs_query_and_writes_output(spark, sample_folder, sample_corpus, tmp_path):
    main(["benchmark_decontamination", sample_folder, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(sample_corpus)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "minhash_near_dedup" in capsys.readouterr().out
