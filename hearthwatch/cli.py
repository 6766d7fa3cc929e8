"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries.

Each job's options and defaults are derived from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.jobs import (
    alarms,
    backfills,
    intake,
    learning,
    records,
    repairs,
    scoring,
    watches,
)
from hearthwatch.plans.catalog import PLANS
from hearthwatch.session import build_session
from hearthwatch.sinks.feeds import Feed, FolderFeed, KafkaFeed
from hearthwatch.sources.lists import LIST_NAMES, ListFiles
from hearthwatch.sources.tables import SCHEMAS
from hearthwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from hearthwatch.streaming.running import FOLLOW, RunOptions, run_as_service

JOBS: dict[str, Callable] = {
    "presence-alarms": alarms.start_presence_alarms,
    "region-alarms": alarms.start_region_alarms,
    "alarm-feed": alarms.start_alarm_feed,
    "running-counts": watches.start_running_counts,
    "absence-notices": watches.start_absence_notices,
    "door-watch": watches.start_door_watch,
    "crossing-log": watches.start_crossing_log,
    "overdue-watch": watches.start_overdue_watch,
    "last-seen": watches.start_last_seen,
    "whereabouts": watches.start_whereabouts,
    "topic-tail": intake.start_topic_tail,
    "dead-letters": intake.start_dead_letters,
    "resend-filter": intake.start_resend_filter,
    "traffic-windows": intake.start_traffic_windows,
    "delivery-lag": intake.start_delivery_lag,
    "backfill-absences": backfills.backfill_absences,
    "backfill-region-alarms": backfills.backfill_region_alarms,
    "redrive-dead-letters": repairs.redrive_dead_letters,
    "daily-activity": backfills.build_daily_activity,
    "visitor-sketches": backfills.build_visitor_sketches,
    "value-maps": backfills.build_value_maps,
    "merge-archive": records.merge_into_archive,
    "device-registry": records.store_device_registry,
    "card-registry": records.store_card_registry,
    "sensor-registry": records.store_sensor_registry,
    "edit-lists": records.edit_lists,
    "apply-card-changes": records.apply_card_changes,
    "latest-metrics": records.upsert_latest_metrics,
    "learn-routines": learning.learn_routines,
    "learn-triage": learning.learn_triage,
    "learn-activity": learning.learn_activity,
    "learn-outing-durations": learning.learn_outing_durations,
    "learn-walks": learning.learn_walks,
    "learn-walk-risk": learning.learn_walk_risk,
    "assign-routines": scoring.assign_routines,
    "rank-homes": scoring.rank_homes,
    "forecast-activity": scoring.forecast_activity,
    "expect-returns": scoring.expect_returns,
    "assess-walks": scoring.assess_walks,
    "rank-walks": scoring.rank_walks,
}

_KAFKA_SCHEME = "kafka://"

_STRING_OPTION_HELP = {
    "source": f"the topic to read: a folder of Parquet files, or {_KAFKA_SCHEME}BROKERS/TOPIC",
    "output": f"the folder to write to; alarms can also go to {_KAFKA_SCHEME}BROKERS/TOPIC",
    "checkpoint": "the folder from which the job continues after a restart",
    "archive": "recorded messages, as Parquet",
    "diagnostics": "a folder in which to log what passes each stage of the job",
    "model": "the folder in which the model is saved",
    "messages": "the messages to add, as Parquet",
    "changes": "edits of the card list, as Parquet",
    "records": "health records of devices, as Parquet",
    "checks": "carers' visits, as Parquet",
    "reviews": "carers' judgements of walks, as Parquet",
    "quarantine": "the folder for edits or messages that cannot be used",
    "origin": "the mark for the messages that this run adds",
    "consumer_name": "the name under which the topic is read",
}
_DURATION_OPTION_HELP = {
    "timeout": "silence after which a home is absent",
    "every": "time between two alarms for the same home",
    "interval": "length of a batch of sightings",
    "wait": "time in which a movement has to follow a door reading",
    "idle": "time without sightings after which a position is forgotten",
    "limit": "time after which a person who has left is overdue",
    "within": "time in which the same payload counts as a resend",
    "length": "length of a window",
    "slide": "time between the starts of two windows",
    "held_out": "the end of the archive that is predicted and not learned from",
}
_INPUT_TABLES = {
    "messages": "live_messages",
    "changes": "card_changes",
    "records": "metric_records",
    "checks": "welfare_checks",
    "reviews": "walk_reviews",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming jobs block until they terminate; batch jobs preview their result."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, plan in sorted(PLANS.items()):
            print(f"{name:30} {_get_docstring_summary(plan)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthwatch").setLevel(logging.INFO)
    spark = build_session(f"hearthwatch {args.command}")
    if args.command == "query":
        _show_or_write_result(PLANS[args.name](spark, args.tables), args.result)
    elif _is_streaming_job(JOBS[args.command]):
        run_as_service(spark, lambda: _run_job(spark, JOBS[args.command], args))
    else:
        _show_or_write_result(_run_job(spark, JOBS[args.command], args), args.result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="hearthwatch", description="Sensor alarms on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument("name", choices=sorted(PLANS), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="the folder of Parquet tables"
    )
    _add_result_option(query_parser)

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        for parameter in _get_job_parameters(job):
            _add_options(job_parser, parameter)
        if not _is_streaming_job(job):
            _add_result_option(job_parser)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _is_streaming_job(job: Callable) -> bool:
    return any(
        parameter.annotation is RunOptions for parameter in _get_job_parameters(job)
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is no positive whole number")
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="a new folder for the result, which is else only shown"
    )


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is ListFiles:
        for list_name in LIST_NAMES:
            parser.add_argument("--" + list_name.replace("_", "-"), metavar="FILE")
        parser.add_argument(
            "--edits", metavar="FOLDER", help="list edits for running streams"
        )
    elif parameter.annotation is RunOptions:
        _add_run_options(parser)
    elif name == "day":
        parser.add_argument(
            flag, type=date.fromisoformat, help="redo only this UTC day"
        )
    elif name == "effective":
        parser.add_argument(
            flag, type=datetime.fromisoformat, required=True, metavar="UTC_TIME"
        )
    elif name in _DURATION_OPTION_HELP:
        help_kwargs = {
            "metavar": "SECONDS",
            "help": f"{_DURATION_OPTION_HELP[name]} (default %(default)s)",
        }
        parser.add_argument(
            flag, type=_parse_positive_int, default=parameter.default, **help_kwargs
        )
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, help=_STRING_OPTION_HELP[name])
    else:
        parser.add_argument(
            flag, default=parameter.default, help=_STRING_OPTION_HELP[name]
        )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group(
        "how to run (the README has the details)"
    ).add_argument
    add("--mode", choices=["follow", "catch_up", "drain"], default=FOLLOW.mode)
    add(
        "--start-position",
        choices=["latest", "earliest"],
        default=FOLLOW.start_position,
    )
    add("--trigger-seconds", type=_parse_positive_int, default=FOLLOW.trigger_seconds)
    add("--lateness-seconds", type=_parse_positive_int, default=FOLLOW.lateness_seconds)
    add(
        "--wall-clock",
        action="store_true",
        help="let time pass even when no message arrives",
    )
    add("--state-partitions", type=_parse_positive_int)
    add(
        "--state-snapshots",
        action="store_true",
        help="restart faster after large micro-batches",
    )
    add(
        "--batch-limit",
        type=_parse_positive_int,
        help="the most files or Kafka messages per micro-batch",
    )
    add(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, given: argparse.Namespace
) -> Any:
    if parameter.annotation is ListFiles:
        return ListFiles(
            **{name: getattr(given, name) for name in (*LIST_NAMES, "edits")}
        )
    if parameter.annotation is RunOptions:
        return RunOptions(
            **{name: getattr(given, name) for name in vars(FOLLOW) if name in given}
        )
    value = getattr(given, parameter.name)
    if parameter.annotation is Topic:
        return _resolve_endpoint(value, FolderTopic, KafkaTopic, given)
    if parameter.annotation is Feed:
        return _resolve_endpoint(value, FolderFeed, KafkaFeed, given)
    if parameter.annotation is DataFrame:
        schema = SCHEMAS[_INPUT_TABLES[parameter.name]]
        return spark.read.schema(schema).parquet(value, recursiveFileLookup=True)
    return value


def _resolve_endpoint(
    address: str, folder_cls: type, kafka_cls: type, given: argparse.Namespace
) -> Topic | Feed:
    if not address.startswith(_KAFKA_SCHEME):
        return folder_cls(address, **_limit(folder_cls, "max_files", given))
    brokers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (brokers and topic):
        raise ValueError(f"{address!r} is not of the form {_KAFKA_SCHEME}BROKERS/TOPIC")
    return kafka_cls(
        brokers,
        topic,
        dict(given.kafka_option),
        **_limit(kafka_cls, "max_messages", given),
    )


def _limit(endpoint_cls: type, field: str, given: argparse.Namespace) -> dict[str, int]:
    return (
        {field: given.batch_limit}
        if given.batch_limit and hasattr(endpoint_cls, field)
        else {}
    )


def _run_job(spark: SparkSession, job: Callable, given: argparse.Namespace) -> Any:
    return job(
        spark,
        **{
            param.name: _resolve_argument(spark, param, given)
            for param in _get_job_parameters(job)
        },
    )


def _show_or_write_result(result: DataFrame, path: str | None) -> None:
    if path is None:
        result.show(truncate=40)
    else:
        result.write.parquet(path)
