"""Command-line interface: ``python -m pixverdict <job> --data-dir ... [--out-dir ...]``, plus job-specific options."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pixverdict import plans, streaming
from pixverdict.functions.codec import codec_jar
from pixverdict.runtime import build_session
from pixverdict.sources.topics import stream_kafka, stream_published, forward_to_kafka
from pixverdict.streaming.runner import DRAIN, Feed

_OPTION_TYPES = {"int": int, "float": float, "str": str, "str | None": str}
_PLUGIN_PARAMS = ("models", "trainer", "detector")
_POLL_INTERVAL_HELP = "keep running and poll this often: '5 seconds'"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if parameter.annotation in _OPTION_TYPES:
            help_text = (
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            )
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[parameter.annotation],
                required=required,
                help=help_text,
            )
        elif name in _PLUGIN_PARAMS:
            parser.add_argument(
                flag,
                type=pkgutil.resolve_name,
                metavar="MODULE:NAME",
                help=f"your own {name}",
            )
        elif name == "feed":
            parser.add_argument(
                "--files-per-batch", type=int, default=DRAIN.files_per_batch
            )
            parser.add_argument("--every", metavar="INTERVAL", help=_POLL_INTERVAL_HELP)
            sources = parser.add_mutually_exclusive_group()
            sources.add_argument(
                "--follow",
                metavar="OUT_DIR",
                help="take the messages that another job publishes",
            )
            sources.add_argument(
                "--kafka",
                nargs=2,
                metavar=("SERVERS", "TOPIC_PATTERN"),
                help="take them from Kafka",
            )
    parser.add_argument(
        "--report",
        metavar="PATH",
        help="write the report to this new folder instead of showing it",
    )


def _build_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    source = None
    if args.follow:
        source = stream_published(spark, args.follow, args.files_per_batch)
    elif args.kafka:
        source = stream_kafka(spark, *args.kafka)
    return Feed(args.files_per_batch, args.every, source)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the command line and run the selected job. ``jobs`` overrides the default set of jobs."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(prog="pixverdict")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    subparsers.add_parser(
        "build-codec", help="Build the image codec's jar."
    ).add_argument("jar_path")
    forward_parser = subparsers.add_parser(
        "forward-to-kafka", help="Send what an output folder publishes to Kafka."
    )
    forward_parser.add_argument("out_dir")
    forward_parser.add_argument("servers")
    forward_parser.add_argument("--every", metavar="INTERVAL", help=_POLL_INTERVAL_HELP)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "build-codec":
        Path(args.jar_path).write_bytes(codec_jar())
        return
    if args.command == "forward-to-kafka":
        forward_to_kafka(spark, args.out_dir, args.servers, args.every)
        return
    job = jobs[args.command]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    report = job(
        spark,
        **job_kwargs,
        **({"feed": _build_feed(spark, args)} if "feed" in job_params else {}),
    )
    if args.report:
        report.write.parquet(args.report)
    else:
        report.show(truncate=48)
