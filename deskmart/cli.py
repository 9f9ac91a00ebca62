"""CLI for running batch and streaming jobs, landing files, and publishing or maintaining tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart import catalog
from deskmart.feeds import CsvFeed, Feed, JsonFeed, XmlFeed
from deskmart.loads.audit import utc_now
from deskmart.loads.publication import leftovers, publish_tables
from deskmart.session import build_session
from deskmart.sources import scratch, topic
from deskmart.sources.drop_folder import land_files
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.jobs import DEFAULT_INTERVAL, StreamJob

_FORMATS = {"csv": CsvFeed, "json": JsonFeed, "xml": XmlFeed}
_HELP = {
    "output": "a branch that takes the changes; default: the warehouse itself",
    "load_time": "when the new versions start; default: now, in UTC",
    "run_id": "give that of a failed run to finish it",
    "feeds": "each written csv:NAME, json:NAME or xml:NAME",
}
_POSITIONAL = ("spark", "location", "warehouse")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate all arguments before starting Spark, then run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "stream" and bool(options.kafka_servers) != bool(
        options.kafka_topic
    ):
        parser.error("--kafka-servers and --kafka-topic must be given together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskmart").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    with scratch.temporary(spark):
        options.action(spark, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand per job and an option per job parameter."""
    parser = argparse.ArgumentParser(prog="deskmart", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has decided"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a load, check, report or model once"
    )
    for job_parser in _add_job_parsers(
        run_parser, catalog.discover_queries(), _run_query
    ):
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result there, as Parquet"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="or print so many"
        )
        if "output" in inspect.signature(job_parser.get_default("job")).parameters:
            job_parser.add_argument(
                "--trial", action="store_true", help="write to a scratch branch"
            )

    stream_parser = subparsers.add_parser(
        "stream", help="follow a stream until it is stopped"
    )
    for job_parser in _add_job_parsers(
        stream_parser, catalog.discover_stream_jobs(), _run_stream_job
    ):
        source_group = job_parser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--files", metavar="FOLDER", help="read Parquet files as they appear"
        )
        source_group.add_argument("--kafka-servers", metavar="HOST:PORT")
        job_parser.add_argument("--kafka-topic")
        job_parser.add_argument(
            "--batch-size", type=int, help="bytes of files, or Kafka messages"
        )
        job_parser.add_argument(
            "--every", default=DEFAULT_INTERVAL, help="default: %(default)s"
        )
        job_parser.add_argument(
            "--once", action="store_true", help="take what is there, then stop"
        )

    land_parser = subparsers.add_parser(
        "land", help="copy new ticket files into the table ticket_lines"
    )
    land_parser.add_argument("location", help="the warehouse")
    land_parser.add_argument("drop_folder")
    land_parser.add_argument(
        "--source-name", help="take only this source's ticket files"
    )
    land_parser.set_defaults(action=_land_feed_files)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables so that they read fastest"
    )
    compact_parser.add_argument("location", help="the warehouse")
    compact_parser.add_argument(
        "tables", nargs="+", choices=catalog.tables(), metavar="table"
    )
    compact_parser.set_defaults(action=_compact_tables)

    publish_parser = subparsers.add_parser(
        "publish", help="write the stored tables as plain Parquet"
    )
    publish_parser.add_argument("location", help="the warehouse")
    publish_parser.add_argument("target", help="gets a folder for each table")
    publish_parser.set_defaults(action=_publish)

    leftovers_parser = subparsers.add_parser(
        "leftovers", help="list what earlier runs left and none needs"
    )
    leftovers_parser.add_argument("location", help="the warehouse")
    leftovers_parser.set_defaults(action=_print_orphan_paths)
    return parser


def _add_job_parsers(
    command_parser: argparse.ArgumentParser, jobs: dict[str, Callable], action: Callable
) -> list[argparse.ArgumentParser]:
    subparsers = command_parser.add_subparsers(metavar="job", required=True)
    job_parsers = []
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parser.add_argument("location", help="the warehouse")
        parser.set_defaults(action=action, job=job)
        for parameter in _get_job_parameters(job):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        job_parsers.append(parser)
    return job_parsers


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        parameter for name, parameter in parameters.items() if name not in _POSITIONAL
    ]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    """Build `add_argument` kwargs from a parameter's annotation. `load_time` defaults to now."""
    converters = {
        "str": str,
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": datetime.fromisoformat,
        "Feed": _parse_feed,
    }
    type_name = parameter.annotation.removesuffix(" | None")
    element_type = type_name.removeprefix("Sequence[").removesuffix("]")
    default = utc_now() if parameter.name == "load_time" else parameter.default
    return {
        "type": converters[element_type],
        "nargs": None if element_type == type_name else "+",
        "default": default,
        "help": _HELP.get(parameter.name, "default: %(default)s"),
    }


def _parse_feed(text: str) -> Feed:
    feed_format, _, source_name = text.partition(":")
    if feed_format not in _FORMATS or not source_name:
        raise argparse.ArgumentTypeError(
            "a feed is written csv:NAME, json:NAME or xml:NAME"
        )
    return _FORMATS[feed_format](source_name)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting is written KEY=VALUE")
    return key, value


def _get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    return {
        param.name: getattr(options, param.name)
        for param in _get_job_parameters(options.job)
    }


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if "output" in options:
        options.output = None if options.trial else options.output or options.location
    result_df: DataFrame = options.job(
        spark, options.location, **_get_job_arguments(options)
    )
    if options.save:
        result_df.write.parquet(options.save)
    elif options.show:
        result_df.show(options.show, truncate=False)


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job: StreamJob = options.job(
        Warehouse(spark, options.location), **_get_job_arguments(options)
    )
    batch_size = options.batch_size
    if options.kafka_topic:
        stream = topic.stream_kafka(
            spark, options.kafka_servers, options.kafka_topic, batch_size
        )
    elif options.files:
        stream = topic.stream_files(spark, options.files, job.source_table, batch_size)
    else:
        stream = job.table_stream(batch_size)
    job.start(stream, None if options.once else options.every).awaitTermination()


def _land_feed_files(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = CsvFeed(options.source_name) if options.source_name else None
    print(
        land_files(Warehouse(spark, options.location), options.drop_folder, feed),
        "files landed",
    )


def _compact_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.location)
    for name in options.tables:
        warehouse.table(catalog.tables()[name]).compact()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_tables(Warehouse(spark, options.location), options.target)


def _print_orphan_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in leftovers(
        Warehouse(spark, options.location), catalog.tables().values()
    ):
        print(path)
