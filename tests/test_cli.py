"""End-to-end CLI tests, from feed ingestion to report publishing."""

import pytest

from pitchlake import cli
from pitchlake.sources.feed import feed_path


def test_ingest_then_query(spark, small_dir, tmp_path, capsys):
    out_dir = str(tmp_path)
    date_args = ["--start", "2023-08-01", "--end", "2023-08-20"]
    cli.main(
        ["ingest", "--source", feed_path(small_dir), "--target", out_dir, *date_args]
    )
    cli.main(["query", "result_breakdown", "--stored", out_dir, "--show", "1"])
    assert "field_out" in capsys.readouterr().out
    cli.main(["query", "result_breakdown", "--stored", out_dir, "--target", out_dir])
    counts = spark.read.parquet(f"{out_dir}/result_breakdown.parquet").collect()
    assert (
        sum(row.plate_appearances for row in counts)
        == spark.read.parquet(f"{out_dir}/at_bats.parquet").count()
    )


def test_list_prints_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.QUERIES
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "usage: pitchlake" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "ingest --source a --target b --start 2023-08-01",
        "publish --stored a --target b --reports x",
        "query x",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            "ingest --source {data}/pitch_feed.parquet --start 2023-08-02 --end 2023-08-01",
            "before it starts",
        ),
        ("load --source {data}/at_bats.parquet", "lacks game_pk"),
        ("sample --stored {data} --fraction -1", "fraction must be"),
        ("publish --stored {data}/nowhere", "does not exist"),
    ],
)
def test_validation_errors_are_reported_before_writing_output(
    spark, small_dir, tmp_path, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main([*arguments.format(data=small_dir).split(), "--target", str(tmp_path)])
    assert not list(tmp_path.iterdir())
