import pytest
from pyspark.errors import AnalysisException

from centavo.llm import cli, queries
from tests.compare import assert_same_rows


def test_writes_full_result_and_does_not_overwrite(spark, data_dir, tmp_path):
    argv = ["repetition_rules", data_dir, "--output", f"{tmp_path}/rules"]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert_same_rows(
        spark.read.parquet(argv[-1]).collect(),
        queries.repetition_rules(spark, data_dir).collect(),
    )


def test_prints_first_rows_without_output_path(spark, data_dir, capsys):
    cli.main(["repetition_rules", data_dir])
    assert "n_repeat_words" in capsys.readouterr().out


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__.splitlines()[0] in help_text
        for name, query in cli.QUERIES.items()
    )
