"""Command-line interface. Each job is a subcommand with flags named after its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import Tumbling
from windrow.jobs import (
    archive,
    feed,
    maintenance,
    publishing,
    summaries,
    votes,
    windowed_words,
    wordcount,
)
from windrow.loads import Load
from windrow.parquet import write_parquet
from windrow.plans.catalog import discover_queries
from windrow.session import create_session
from windrow.streaming.job import StreamJob
from windrow.streaming.options import DEFAULT_OPTIONS, StreamOptions

JOBS = (
    wordcount.wordcount_to_text,
    wordcount.wordcount_to_table,
    wordcount.add_day_to_totals,
    wordcount.build_word_index,
    wordcount.look_up_words,
    summaries.summarize_word_counts,
    summaries.estimate_word_counts,
    summaries.summarize_vocabulary,
    summaries.estimate_vocabulary,
    windowed_words.windowed_wordcount_to_table,
    windowed_words.windowed_wordcount_to_files,
    windowed_words.corrected_wordcount,
    windowed_words.sliding_wordcount,
    windowed_words.window_top_words,
    windowed_words.heavy_words,
    windowed_words.new_words,
    windowed_words.shared_words,
    votes.votes_to_table,
    votes.unique_votes_to_table,
    votes.upsert_votes,
    votes.windowed_vote_tally,
    votes.publisher_sessions,
    archive.records_to_files,
    archive.records_to_sharded_files,
    archive.records_to_objects,
    maintenance.backfill_votes,
    maintenance.repair_votes,
    maintenance.reload_late_records,
    maintenance.compact_archive,
    publishing.titles_to_topic,
    publishing.publish_votes,
    publishing.split_shared_topic,
    feed.feed_to_table,
    feed.merge_posts,
    feed.tracked_wordcount,
    feed.term_windows,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected command, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    spark = spark or create_session(f"windrow {args.command}")
    parameters = _get_cli_parameters(args.function)
    result = args.function(
        *(_resolve_argument(parameter, args, spark) for parameter in parameters)
    )
    if isinstance(result, StreamJob):
        _run_stream(result, args)
    elif isinstance(result, DataFrame) and args.save_to:
        write_parquet(result, args.save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus `query` for predefined queries."""
    parser = argparse.ArgumentParser(
        "windrow", description="Count words and ingest messages."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job in JOBS:
        _add_command(subparsers, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on recorded tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="QUERY", required=True)
    for function in discover_queries():
        _add_command(query_subparsers, function)
    return parser


def window_seconds(text: str) -> Tumbling:
    """Parse a tumbling window from `SECONDS` or `SECONDS+OFFSET`."""
    return Tumbling(*map(int, text.split("+", 1)))


def lateness_seconds(text: str) -> int | None:
    """Parse the allowed lateness in seconds, returning None for `unlimited`."""
    return None if text == "unlimited" else int(text)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a `KEY=VALUE` option."""
    key, value = text.split("=", 1)
    return key, value


# Keyword arguments for `add_argument`, keyed by parameter type annotation.
_FLAG_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    str | Sequence[str]: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    Tumbling: {"type": window_seconds, "metavar": "SECONDS[+OFFSET]"},
    Load: {
        "type": Load,
        "metavar": "NAME",
        "help": "a name that a repeat of this run shares",
    },
    DataFrame: {"metavar": "TABLE", "help": "a Parquet path or a catalog table"},
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding keyword-only ones because they take Python objects."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def _add_command(subparsers: Any, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    parser.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        if parameter.annotation is StreamOptions:
            _add_stream_flags(parser)
        elif parameter.annotation is not SparkSession:
            parser.add_argument(
                f"--{parameter.name}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_FLAG_TYPES[parameter.annotation],
            )
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--save_to", help="write the result to this new Parquet folder"
        )


def _add_stream_flags(parser: argparse.ArgumentParser) -> None:
    add_flag = parser.add_argument_group("streaming").add_argument
    add_flag(
        "--run",
        choices=["follow", "catch_up", "drain"],
        default="follow",
        help="when to stop",
    )
    add_flag(
        "--interval",
        type=float,
        default=30.0,
        help="seconds between batches while following",
    )
    add_flag(
        "--allowed_lateness",
        type=lateness_seconds,
        default=DEFAULT_OPTIONS.allowed_lateness,
        help="seconds that a window stays open past its end, or 'unlimited'",
    )
    add_flag("--strict", action="store_true", help="stop at the first bad row")
    add_flag("--quarantine", help="the table for bad rows")
    add_flag("--checkpoint", help="the folder for progress and state")
    add_flag(
        "--source_option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, spark: SparkSession
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is StreamOptions:
        return StreamOptions(
            allowed_lateness=args.allowed_lateness,
            strict=args.strict,
            quarantine=args.quarantine,
            checkpoint=args.checkpoint,
            source_options=dict(args.source_option),
        )
    value = getattr(args, parameter.name)
    if parameter.annotation is DataFrame:
        return spark.read.parquet(value) if "/" in value else spark.table(value)
    return value


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    match args.run:
        case "follow":
            job.follow(args.interval)
        case "catch_up":
            job.catch_up()
        case "drain":
            job.drain()
