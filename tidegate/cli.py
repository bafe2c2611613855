"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import re
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidegate import queries
from tidegate.jobs import (
    activity,
    disorder,
    distribution,
    feed_streams,
    feeds,
    ingest,
    late_data,
    logs,
    triggers,
    words,
)
from tidegate.session import get_cli_session
from tidegate.sinks.append import NothingWritten
from tidegate.sinks.tables import write_table
from tidegate.sources.kafka import EARLIEST, LATEST, Offsets
from tidegate.streaming.job import StreamOptions


def get_standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`tidegate.queries`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, member in inspect.getmembers(importlib.import_module(module.name)):
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and name[0] != "_"
            ):
                if list(inspect.signature(member).parameters) == ["spark", "data_dir"]:
                    queries_by_name[name] = member
    return queries_by_name


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a standard query against a data directory and write the result."""
    queries_by_name = get_standard_queries()
    if name not in queries_by_name:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries_by_name))}"
        )
    return write_table(queries_by_name[name](spark, data_dir), output)


JOBS = (
    late_data.count_with_late_data,
    late_data.count_by_slowest_partition,
    late_data.divert_too_late,
    late_data.upsert_window_counts,
    late_data.append_closed_windows,
    late_data.backfill_panes,
    late_data.repair_window_counts,
    disorder.reorder_events,
    disorder.join_late_streams,
    logs.publish_events,
    logs.relay_events,
    logs.consume_log,
    logs.decode_log,
    logs.quarantine_log,
    logs.count_log_windows,
    logs.count_log_ranges,
    logs.count_by_wall_clock,
    logs.serve_replay_requests,
    logs.merge_new_offsets,
    feeds.fire_count_trigger,
    feeds.join_in_windows,
    feeds.join_in_interval,
    feeds.cogroup_in_windows,
    feeds.enrich_feed,
    feeds.sum_united_feeds,
    feeds.sum_connected_feeds,
    feed_streams.join_streams_in_windows,
    feed_streams.join_streams_in_interval,
    feed_streams.cogroup_streams,
    feed_streams.join_by_wall_clock,
    feed_streams.keep_united_totals,
    feed_streams.read_stored_sums,
    feed_streams.alert_unanswered,
    triggers.fire_continuously,
    triggers.upsert_continuous_firings,
    triggers.emit_trigger_sums,
    triggers.emit_running_totals,
    triggers.sum_number_stream,
    triggers.replay_table,
    activity.fan_out_actions,
    activity.enrich_actions,
    activity.keep_shelf_revenue,
    activity.roll_up_activity,
    activity.estimate_active_users,
    activity.close_visits,
    activity.drop_resent_events,
    distribution.sum_replicated_numbers,
    distribution.replicate_table,
    distribution.route_rows,
    distribution.balance_feed,
    distribution.count_replicated_rows,
    distribution.clean_feeds,
    words.count_words,
    words.keep_word_counts,
    ingest.ingest_feed_files,
    run_query,
)


def offsets(text: str) -> Offsets:
    """Parse ``earliest``, ``latest``, a single offset, or per-partition offsets: ``0=120,1=75``."""
    if text in (EARLIEST, LATEST):
        return text
    if "=" not in text:
        return int(text)
    return {
        int(partition): int(offset)
        for partition, offset in (x.split("=") for x in text.split(","))
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands, options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tidegate", description="Event-time jobs on Spark."
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print rows of the result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_format_help_text(job).splitlines()[0],
            description=_format_help_text(job),
            epilog=_format_query_catalog() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _format_help_text(function: Callable) -> str:
    return re.sub("(:func:)?`+", "'", inspect.getdoc(function))


def _format_query_catalog() -> str:
    summaries = {
        name: _format_help_text(query).splitlines()[0]
        for name, query in get_standard_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n    {text}" for name, text in summaries.items()
    )


def _parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _parameters(target):
        if param.annotation is StreamOptions:
            _add_options(parser, StreamOptions)
            continue
        option_kwargs = {"default": param.default, "help": "default: %(default)s"}
        if param.default is inspect.Parameter.empty:
            option_kwargs = {"required": True}
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag, **option_kwargs, **_get_argparse_kwargs(param.annotation)
        )


def _get_argparse_kwargs(annotation: typing.Any) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (Offsets, Offsets | None):
        return {"type": offsets}
    if annotation in (list[str], Sequence[str]):
        return {"nargs": "+"}
    if isinstance(annotation, types.UnionType):
        return {"type": typing.get_args(annotation)[0]}
    return {"type": annotation}


def build_job_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    """Build the keyword arguments for ``target`` from parsed command-line arguments."""
    return {
        param.name: (
            StreamOptions(**build_job_kwargs(StreamOptions, args))
            if param.annotation is StreamOptions
            else getattr(args, param.name)
        )
        for param in _parameters(target)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the cluster when launched by ``spark-submit``, or locally otherwise."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logger = logging.getLogger("tidegate")
    logger.setLevel(logging.INFO)
    try:
        job_kwargs = build_job_kwargs(args.job, args)
        result_df = args.job(get_cli_session(), **job_kwargs)
    except NothingWritten:
        logger.info("no input has arrived yet")
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    else:
        if args.show:
            result_df.show(args.show, truncate=False)
