"""Command-line interface for the pipeline, CSV ingestion, individual queries, streaming jobs and lookups."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from repeatlens.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from repeatlens.operators.targeting import TOP_N
from repeatlens.plans import answers
from repeatlens.plans.catalog import (
    discover_queries,
    discover_streams,
    get_docstring_summary,
    has_parameter,
)
from repeatlens.plans.ingest.queries import clean_csv_folder
from repeatlens.plans.runs import STAGES, RetentionRun
from repeatlens.session import build_session
from repeatlens.sources.chat_model import ChatModelWriter
from repeatlens.sources.workspace import Workspace

_FOLDER_OPTION_HELP = {
    "input": "folder to read",
    "output": "folder for tables, models and reports",
    "arrivals": "folder with one subfolder of newly arrived Parquet files per table",
    "run": "output folder of a finished run",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    if (
        options.command == "stream"
        and not options.input
        and has_parameter(discover_streams()[options.name], "data_dir")
    ):
        parser.error(
            f"the stream {options.name} also reads tables at rest; name their folder with --input"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("repeatlens").setLevel(logging.INFO)
    options.action(build_session(options.master, dict(options.conf)), options)


def _list_jobs() -> None:
    for heading, functions in (
        ("Queries", discover_queries()),
        ("Streams", discover_streams()),
    ):
        print(heading)
        for name, function in functions.items():
            print(f"  {name}: {get_docstring_summary(function)}")


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = None if options.stored_model else BoostingSettings(trees=options.trees)
    workspace = Workspace(spark, options.output)
    writer = ChatModelWriter.from_settings(spark)
    pipeline = RetentionRun(
        options.input, workspace, settings, options.top, writer, options.from_csv
    )
    if options.stage:
        pipeline.run_stage(options.stage)
    elif options.resume:
        pipeline.resume()
    else:
        pipeline.run()


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    clean_csv_folder(spark, options.input, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    writer = ChatModelWriter.from_settings(spark)
    result = _call_with_supported_args(
        query,
        spark,
        data_dir=options.input,
        output_dir=options.output,
        top_n=options.top,
        writer=writer,
    )
    Workspace(spark, options.output).write(
        f"results/{options.name}", result, options.format
    ).show(truncate=60)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _call_with_supported_args(
        discover_streams()[options.name],
        spark,
        data_dir=options.input,
        output_dir=options.output,
    )
    job.follow(
        options.arrivals, options.every, options.files_per_batch
    ).awaitTermination()


def _show_at_risk(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_records(
        answers.get_at_risk_customers(Workspace(spark, options.run), options.top)
    )


def _show_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.run)
    if options.email:
        _print_records(
            answers.draft_customer_emails(
                workspace, options.ids, ChatModelWriter.from_settings(spark)
            )
        )
    else:
        _print_records(answers.get_customer_details(workspace, options.ids))


def _answer_question(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.run)
    _print_records(
        answers.compute_question_metrics(
            workspace,
            options.question,
            answers.build_requests_for_ids(workspace, options.ids),
        )
    )


def _print_records(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict()))


def _call_with_supported_args(
    function: Callable, spark: SparkSession, **offered: Any
) -> Any:
    """Call ``function``, omitting keyword arguments that are None or not in its signature."""
    supported_args = {
        name: value
        for name, value in offered.items()
        if value is not None and has_parameter(function, name)
    }
    return function(spark, **supported_args)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="repeatlens",
        description="Customer value and retention analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries and streams")

    def add_command(
        name: str, handler: Callable, folder_options: Sequence[str], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_OPTION_HELP[option]
            )
        subparser.add_argument(
            "--master", help="Spark master URL; leave out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command(
        "run",
        _run_pipeline,
        ["input", "output"],
        "go from the raw tables to the retention campaign",
    )
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--stored-model",
        action="store_true",
        help="score with model_nodes instead of training",
    )
    source_group.add_argument(
        "--from-csv", action="store_true", help="the input folder holds CSV exports"
    )
    run.add_argument(
        "--trees",
        type=int,
        default=DEFAULT_SETTINGS.trees,
        help="trees per trained model",
    )
    run.add_argument("--top", type=int, default=TOP_N, help="customers in the campaign")
    stage_group = run.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that have already finished",
    )
    stage_group.add_argument("--stage", choices=STAGES, help="run only this stage")

    add_command(
        "load-csv",
        _load_csv,
        ["input", "output"],
        "turn CSV exports into typed tables and a master table",
    )

    query = add_command(
        "query",
        _run_query,
        ["input", "output"],
        "write one query's result and show its first rows",
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    query.add_argument(
        "--top", type=int, help="length of the list, for the queries that return one"
    )

    stream = add_command(
        "stream",
        _run_stream,
        ["arrivals", "output"],
        "process the files that came since the last start",
    )
    stream.add_argument("name", choices=discover_streams())
    stream.add_argument(
        "--input", help="folder of the tables at rest, for the streams that need any"
    )
    stream.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at a time"
    )

    at_risk = add_command(
        "at-risk",
        _show_at_risk,
        ["run"],
        "print the top at-risk customers of a run as JSON lines",
    )
    at_risk.add_argument("--top", type=int, default=TOP_N, help="length of the list")

    customer = add_command(
        "customer",
        _show_customers,
        ["run"],
        "print what a run says about customers as JSON lines",
    )
    customer.add_argument("ids", nargs="+", help="values of customer_unique_id")
    customer.add_argument(
        "--email", action="store_true", help="draft their retention emails instead"
    )

    ask = add_command(
        "ask",
        _answer_question,
        ["run"],
        "answer a question from a run's saved tables and models, as JSON lines",
    )
    ask.add_argument("question", choices=answers.QUESTIONS)
    ask.add_argument("ids", nargs="*", help="the customers to explain")
    return parser
