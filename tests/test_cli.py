"""Tests for the command-line interface."""

import pytest

from tests.support import to_multiset, write_rows
from tidegate import cli
from tidegate.sources.tables import FEED, table_path
from tidegate.streaming.job import StreamOptions


def parse_job_arguments(command):
    args = cli.build_parser().parse_args(command.split())
    return cli.build_job_kwargs(args.job, args)


def test_parses_options_into_typed_parameters():
    command = (
        "consume-log --log a --output b --start 0=5,2=9 --mode follow --stop-after 3"
    )
    assert parse_job_arguments(command) == {
        "log": "a",
        "output": "b",
        "topic": None,
        "start": {0: 5, 2: 9},
        "options": StreamOptions(mode="follow", stop_after=3),
    }


def test_parses_lists_flags_and_negative_numbers():
    assert parse_job_arguments("clean-feeds --inputs a b --output c")["inputs"] == [
        "a",
        "b",
    ]
    join_kwargs = parse_job_arguments(
        "join-in-interval --left a --right b --output c --lower-ms -5 --include-upper"
    )
    assert (
        join_kwargs["lower_ms"],
        join_kwargs["include_lower"],
        join_kwargs["include_upper"],
    ) == (-5, False, True)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "options:" in capsys.readouterr().out


def test_runs_job_from_command_line(spark, tmp_path):
    feed_path = write_rows(
        tmp_path / "feed.parquet", FEED, [(seq, "a", 1, 0) for seq in range(6)]
    )
    cli.main(
        f"fire-count-trigger --feed {feed_path} --output {tmp_path}/o --every 3 --no-purge".split()
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/o")) == to_multiset(
        [("a", 1, 2, 3), ("a", 2, 5, 6)]
    )


def test_runs_standard_query_by_name(spark, awkward_dir, tmp_path, capsys):
    argv = f"--show 1 run-query --data-dir {awkward_dir} --output {tmp_path}/o --name".split()
    cli.main([*argv, "row_counter_job"])
    assert "|num-lines   |404" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main([*argv, "no_such_query"])
    assert "choose from" in capsys.readouterr().err


def test_rejects_table_with_missing_columns(spark, awkward_dir, tmp_path, capsys):
    numbers_path = table_path(awkward_dir, "number_feed")
    with pytest.raises(SystemExit):
        cli.main(
            f"fire-count-trigger --feed {numbers_path} --output {tmp_path}/o".split()
        )
    assert "lacks the columns feed_key, amount, arrival_ms" in capsys.readouterr().err


def test_catch_up_mode_handles_empty_input_directory(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    command = f"sum-number-stream --numbers {tmp_path}/in --output {tmp_path}/o --mode catch_up"
    cli.main(command.split())
    assert "no input has arrived yet" in caplog.text
