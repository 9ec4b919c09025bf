"""Command-line interface to list jobs, run a job or start the streaming service."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    ingest,
    inputs,
    models,
    predictions,
    quality,
    reports,
    serving,
    streams,
)
from moodwire.plans import text as text_jobs
from moodwire.session import build_session
from moodwire.sources import broker
from moodwire.sources.datasets import SEARCHES
from moodwire.sources.messages import HEADLINE_TOPIC
from moodwire.sources.responses import RESULTS_PAGE_SIZE
from moodwire.streaming import service
from moodwire.streaming.admission import Intake, Mode
from moodwire.streaming.target import Target, running

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    text_jobs,
    models,
    predictions,
    reports,
    quality,
    streams,
    serving,
)
SWITCHES = {"true": True, "false": False}


def get_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodwire", description="Headline sentiment on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job over stored tables")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    run.add_argument(
        "--rows", type=int, default=20, help="rows to print if nothing is saved"
    )

    serve = subparsers.add_parser(
        "serve", help="score live input and print the dashboard"
    )
    serve.set_defaults(command=_serve)
    serve.add_argument("mode", type=Mode, choices=list(Mode))
    serve.add_argument(
        "data_dir", help="the folder of the labelled corpus and the stop words"
    )
    serve.add_argument(
        "out_dir", help="the shared folder for the model, the table and progress"
    )
    source_group = serve.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inbox", help="a folder in which Parquet files arrive")
    source_group.add_argument("--servers", help="Kafka servers, for topic mode")
    serve.add_argument("--topic", default=HEADLINE_TOPIC)
    serve.add_argument("--terms", help="admit only headlines that hold all these words")
    serve.add_argument("--lang", help="admit only responses in this language")
    serve.add_argument(
        "--saved-searches", action="store_true", help="serve each of poll_feeds"
    )
    serve.add_argument(
        "--all-titles", action="store_true", help="keep blank and repeated titles"
    )
    serve.add_argument("--page-size", type=int, default=RESULTS_PAGE_SIZE)
    serve.add_argument(
        "--rate", type=int, help="files or offsets per batch; the rest waits"
    )
    serve.add_argument("--table", default="headline_predictions")
    serve.add_argument(
        "--every", default="10 seconds", help="the interval between batches"
    )
    serve.add_argument(
        "--once", action="store_true", help="process what has arrived, then end"
    )
    serve.add_argument(
        "--refresh", type=float, default=service.REFRESH_SECONDS, metavar="SECONDS"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = get_jobs()[args.job]
    job_kwargs = dict(_parse_setting(job, setting) for setting in args.settings)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _serve(args: argparse.Namespace) -> None:
    if args.servers and args.mode is not Mode.TOPIC:
        raise SystemExit("--servers needs topic mode")
    spark = build_session()
    ingest_config = Intake(
        args.mode,
        args.topic,
        args.page_size,
        args.terms,
        args.lang,
        searches=SEARCHES.read(spark, args.data_dir) if args.saved_searches else None,
        distinct_titles=not args.all_titles,
        redeliveries=not args.servers,
    )
    model = inputs.get_or_create_serving_model(spark, args.data_dir, args.out_dir)
    target = Target(
        args.table, f"{args.out_dir}/{args.table}", None if args.once else args.every
    )
    with running(
        service.start(ingest_config, _read_input_stream(spark, args), model, target)
    ) as query:
        for panels_df in service.watch_panels(spark, target, query, args.refresh):
            _print_panels(panels_df, ["feed_id"] if args.saved_searches else [])


def _read_input_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.servers:
        rate_limit_options = {"maxOffsetsPerTrigger": args.rate} if args.rate else {}
        return broker.subscribe(spark, args.servers, args.topic, rate_limit_options)
    rate_limit_options = {"maxFilesPerTrigger": args.rate} if args.rate else {}
    return args.mode.dataset.watch(spark, args.inbox, **rate_limit_options)


def _print_panels(panels_df: DataFrame, group: list[str]) -> None:
    headlines_df = panels_df.filter("listed").orderBy(*group, "recency")
    sentiment_counts_df = panels_df.select(
        *group, "sentiment", "sentiment_cnt"
    ).distinct()
    row_count = panels_df.count()
    headlines_df.select(*group, "sentiment", "title", "source", "ingested_at").show(
        row_count, truncate=60
    )
    sentiment_counts_df.orderBy(*group, "sentiment").show(row_count)


def _parse_setting(job: Job, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` using the job parameter's type annotation. Tuples are comma-separated."""
    name, _, raw_value = setting.partition("=")
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in job_params:
        raise SystemExit(
            f"{job.__name__} takes {', '.join(job_params) or 'no parameters'}, not {name}"
        )
    annotation = job_params[name].annotation
    value_type = (typing.get_args(annotation) or [annotation])[0]
    try:
        if typing.get_origin(annotation) is tuple:
            return name, tuple(
                _parse_value(value_type, part) for part in raw_value.split(",")
            )
        return name, _parse_value(value_type, raw_value)
    except ValueError as error:
        raise SystemExit(f"{name}: {error}") from error


def _parse_value(value_type: type, text: str) -> object:
    """Parse ``text`` as ``value_type``, treating naive datetimes as UTC."""
    if value_type is bool:
        if text not in SWITCHES:
            raise ValueError(f"expected true or false, not {text}")
        return SWITCHES[text]
    value = (
        value_type.fromisoformat(text)
        if issubclass(value_type, date)
        else value_type(text)
    )
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value
