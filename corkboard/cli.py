"""Run the pipeline's jobs and queries from the command line."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from corkboard import files
from corkboard.functions.times import HOUR
from corkboard.jobs import archiving, ingest, loading, maintenance, purging, workflows
from corkboard.plans.catalog import discover_queries
from corkboard.schema import REQUEST_SCHEMA
from corkboard.session import build_session
from corkboard.sources import addresses
from corkboard.sources.addresses import StoreFactory
from corkboard.sources.archive import (
    Archive,
    ObjectExport,
    next_sequence_number,
    write_objects,
)
from corkboard.sources.consumers import ConsumerGroup, RunLog
from corkboard.sources.tables import DailyTable, ParquetTable, query_table
from corkboard.streaming import aggregates, cleaning, lookups
from corkboard.streaming.runner import StreamRunner

log = logging.getLogger("corkboard")

Command = Callable[[StoreFactory, Namespace], None]

_TRACKERS = {
    "latest-pins": (aggregates.track_latest_pins, aggregates.LATEST_PIN_KEY),
    "hourly-counts": (aggregates.track_hourly_counts, aggregates.HOURLY_COUNTS_KEY),
    "dead-letter-rate": (
        aggregates.track_dead_letter_rate,
        aggregates.DEAD_LETTER_RATE_KEY,
    ),
    "activity": (aggregates.track_activity, aggregates.ACTIVITY_KEY),
    "top-tags": (aggregates.track_top_tags, ()),
}

_ARGUMENTS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "snapshot": {"help": "folder with an export of each store"},
    "what": {"choices": list(_TRACKERS)},
    "--source": {"required": True, "help": "table or export to read"},
    "--requests": {
        "required": True,
        "help": "Parquet files of request_id, received_at and body",
    },
    "--topic": {"required": True},
    "--archive": {"required": True, "help": "folder of the raw archive"},
    "--target": {"required": True, "help": "table to write"},
    "--serving": {"required": True, "help": "the batch path's table"},
    "--appended": {"required": True, "help": "the streaming path's table"},
    "--quarantine": {"required": True, "help": "table for what is turned away"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--every": {
        "help": "keep running, such as every '30 seconds'; default: catch up and exit"
    },
    "--start": {"choices": ["earliest", "latest"], "default": "earliest"},
    "--memory-hours": {
        "type": float,
        "default": 24,
        "help": "how long a row is remembered",
    },
    "--commits": {
        "help": "table of consumer positions; default: go on from the last run"
    },
    "--group": {"default": "archiver", "help": "consumer group within --commits"},
    "--limit": {"type": int, "help": "most messages in this run"},
    "--continues": {
        "help": "folder or export of an older archive, whose numbering goes on"
    },
    "--sample": {
        "type": int,
        "metavar": "DRAWS",
        "help": "publish a sample with replacement",
    },
    "--seed": {"type": int, "default": 100},
    "--lines": {"action": "store_true", "help": "files hold one document per line"},
    "--purged-archive": {
        "required": True,
        "help": "new folder for the documents that stay",
    },
    "--key": {"nargs": "+", "metavar": "COLUMN", "help": "primary key of the target"},
    "--dates": {"nargs": "+", "type": date.fromisoformat, "help": "default: all dates"},
    "--statement": {"help": "SQL over the table 'pins'; default: all of it"},
    "--output": {
        "help": "new folder for the result as Parquet; default: print the first rows"
    },
}

_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def command(name: str, arguments: str) -> Callable[[Command], Command]:
    """Register a handler for subcommand ``name``; ``arguments`` lists its ``_ARGUMENTS`` keys."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments.split()
        return handler

    return register


def _create_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.every)


def _group(stores: StoreFactory, args: Namespace) -> ConsumerGroup | None:
    if not args.commits:
        return None
    return ConsumerGroup(stores.spark, stores.table(args.commits), args.group)


def _read_request_stream(stores: StoreFactory, args: Namespace) -> DataFrame:
    pattern = files.path_to_glob(stores.spark, args.requests)
    return files.stream_parquet(stores.spark, pattern, REQUEST_SCHEMA)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@command("ingest-source", "--source --topic --quarantine --sample --seed")
def _ingest_source(stores: StoreFactory, args: Namespace) -> None:
    """Validate a source table's rows and publish the valid ones."""
    source_and_sinks = (
        stores.rows(args.source),
        stores.topic(args.topic),
        stores.table(args.quarantine),
    )
    if args.sample is None:
        ingest.ingest_rows(*source_and_sinks)
    else:
        ingest.ingest_sample(*source_and_sinks, args.sample, args.seed)


@command("ingest-requests", "--requests --topic --quarantine")
def _ingest_requests(stores: StoreFactory, args: Namespace) -> None:
    """Validate request bodies and publish the valid ones."""
    requests = stores.spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    ingest.ingest_requests(
        requests, stores.topic(args.topic), stores.table(args.quarantine)
    )


@command("archive", "--topic --archive --commits --group --limit --continues")
def _archive(stores: StoreFactory, args: Namespace) -> None:
    """Append the topic's unread messages to the raw archive."""
    topic = stores.topic(args.topic)
    archive = Archive(stores.spark, args.archive)
    first_seq = (
        next_sequence_number(stores.objects(args.continues)) if args.continues else 0
    )
    run = archiving.archive_topic(
        topic, archive, _group(stores, args), args.limit, first_seq
    )
    log.info("%s", run or "no unread messages")


@command("drain", "--topic --target --commits --group --limit")
def _drain(stores: StoreFactory, args: Namespace) -> None:
    """Copy the next batch of unread messages, unchanged, to a run log."""
    topic = stores.topic(args.topic)
    run_log = RunLog(stores.spark, args.target)
    limit = archiving.DRAIN_LIMIT if args.limit is None else args.limit
    run = archiving.drain_topic(topic, run_log, _group(stores, args), limit)
    log.info("%s", run or "no unread messages")


@command("compact", "--archive --target")
def _compact(stores: StoreFactory, args: Namespace) -> None:
    """Compact single-document files into large daily files and verify the output."""
    archiving.compact_archive(stores.objects(args.archive), args.target)


@command("unpack", "--archive --target")
def _unpack(stores: StoreFactory, args: Namespace) -> None:
    """Write each document of a raw or compacted archive to a file named by its key."""
    write_objects(stores.objects(args.archive), args.target)


@command("dead-letters", "--topic --target")
def _dead_letters(stores: StoreFactory, args: Namespace) -> None:
    """Write messages that yield no record to a dead-letter table, with failure reasons."""
    archiving.save_dead_letters(stores.topic(args.topic), stores.table(args.target))


@command("load", "--archive --target --quarantine --key --lines")
def _load(stores: StoreFactory, args: Namespace) -> None:
    """Run the batch job: clean the archive and overwrite the serving table."""
    archive = stores.documents(args.archive, args.lines)
    tables = stores.table(args.target), stores.table(args.quarantine)
    if args.key:
        loading.load_archive_by_key(archive, *tables, args.key)
    else:
        loading.load_archive(archive, *tables)


@command("load-inferred", "--archive --target --lines")
def _load_inferred(stores: StoreFactory, args: Namespace) -> None:
    """Run the batch job with an inferred schema."""
    archive = stores.documents(args.archive, args.lines)
    loading.load_archive_inferred(archive, stores.table(args.target))


@command("load-dates", "--archive --target --dates")
def _load_dates(stores: StoreFactory, args: Namespace) -> None:
    """Load single-document files into a date-partitioned table, or reload selected dates."""
    target = DailyTable(stores.spark, args.target)
    loading.load_dates(stores.objects(args.archive), target, args.dates)


@command("backfill", "--source --target")
def _backfill(stores: StoreFactory, args: Namespace) -> None:
    """Overwrite the serving table with the cleaned source table."""
    loading.load_source(stores.rows(args.source), stores.table(args.target))


@command("merge", "--topic --target --quarantine")
def _merge(stores: StoreFactory, args: Namespace) -> None:
    """Upsert each pin's latest record into the serving table."""
    tables = stores.table(args.target), stores.table(args.quarantine)
    maintenance.upsert_latest(stores.topic(args.topic), *tables)


@command("catch-up", "--topic --target")
def _catch_up(stores: StoreFactory, args: Namespace) -> None:
    """Append the topic's cleaned rows that are missing from a table."""
    maintenance.append_missing(stores.topic(args.topic), stores.table(args.target))


@command("remove-repeats", "--target")
def _remove_repeats(stores: StoreFactory, args: Namespace) -> None:
    """Rewrite a table without duplicate rows."""
    maintenance.remove_repeats(stores.table(args.target))


@command(
    "purge", "--source --topic --archive --purged-archive --serving --appended --output"
)
def _purge(stores: StoreFactory, args: Namespace) -> None:
    """Purge the archive and both tables of pins found in neither the source nor the topic."""
    upstream = stores.rows(args.source), stores.topic(args.topic)
    archive = ObjectExport(stores.objects(args.archive), args.purged_archive)
    tables = stores.table(args.serving), stores.table(args.appended)
    _write_or_show(purging.purge_deleted(*upstream, archive, *tables), args)


@command("superseded", "--target")
def _superseded(stores: StoreFactory, args: Namespace) -> None:
    """List the subdirectories of a table that can be removed to free up space."""
    for directory in ParquetTable(stores.spark, args.target).superseded():
        print(directory)


@command("history", "--topic --target")
def _history(stores: StoreFactory, args: Namespace) -> None:
    """Write the full version history of every pin."""
    maintenance.save_version_history(
        stores.topic(args.topic), stores.table(args.target)
    )


@command("stream", "--topic --target --checkpoint --every --start")
def _stream(stores: StoreFactory, args: Namespace) -> None:
    """Run the streaming job: clean the topic's pins and append them to a table."""
    start = "latest" if args.start == "latest" else None
    cleaning.clean_topic(
        stores.topic(args.topic), stores.table(args.target), _create_runner(args), start
    )


@command("stream-expiring", "--topic --target --checkpoint --every --memory-hours")
def _stream_expiring(stores: StoreFactory, args: Namespace) -> None:
    """Run the streaming job with expiring deduplication state."""
    topic = stores.topic(args.topic)
    target = stores.table(args.target)
    cleaning.clean_topic_with_expiry(
        topic, target, _create_runner(args), args.memory_hours * HOUR
    )


@command("stream-files", "--archive --target --checkpoint --every --lines")
def _stream_files(stores: StoreFactory, args: Namespace) -> None:
    """Clean the archive's new files and append previously unseen pins."""
    archive = stores.documents(args.archive, args.lines)
    cleaning.clean_new_files(archive, stores.table(args.target), _create_runner(args))


@command("stream-requests", "--requests --topic --quarantine --checkpoint --every")
def _stream_requests(stores: StoreFactory, args: Namespace) -> None:
    """Validate requests as they arrive and publish the valid ones."""
    topic = stores.topic(args.topic)
    quarantine = stores.table(args.quarantine)
    cleaning.route_requests(
        _read_request_stream(stores, args), topic, quarantine, _create_runner(args)
    )


@command("track", "what --topic --target --checkpoint --every")
def _track(stores: StoreFactory, args: Namespace) -> None:
    """Keep a result table up to date from the topic."""
    tracker, key = _TRACKERS[args.what]
    tracker(
        stores.topic(args.topic), stores.table(args.target, key), _create_runner(args)
    )


@command("track-unpublished", "--requests --topic --target --checkpoint --every")
def _track_unpublished(stores: StoreFactory, args: Namespace) -> None:
    """Maintain a date-partitioned table of accepted requests that weren't published in time."""
    topic = stores.topic(args.topic)
    target = DailyTable(stores.spark, args.target)
    lookups.track_unpublished(
        _read_request_stream(stores, args), topic, target, _create_runner(args)
    )


@command("mark", "--topic --serving --target --checkpoint --every")
def _mark(stores: StoreFactory, args: Namespace) -> None:
    """Classify incoming pins as new, already served or changed."""
    topic = stores.topic(args.topic)
    serving = stores.rows(args.serving)
    lookups.append_serving_status(
        topic, serving, stores.table(args.target), _create_runner(args)
    )


@command(
    "run",
    "--archive --topic --serving --appended --quarantine --checkpoint --every --output",
)
def _run(stores: StoreFactory, args: Namespace) -> None:
    """Run the batch job, its query and the streaming job in sequence."""
    targets = workflows.Targets(
        *map(stores.table, (args.serving, args.appended, args.quarantine))
    )
    archive = stores.documents(args.archive)
    topic = stores.topic(args.topic)
    _write_or_show(
        workflows.run_batch_then_stream(archive, topic, targets, _create_runner(args)),
        args,
    )


@command("sql", "--source --statement --output")
def _sql(stores: StoreFactory, args: Namespace) -> None:
    """Query a table with Spark SQL."""
    _write_or_show(query_table(stores.rows(args.source), "pins", args.statement), args)


@command("query", "name snapshot --output")
def _query(stores: StoreFactory, args: Namespace) -> None:
    """Run a named query over a snapshot."""
    _write_or_show(discover_queries()[args.name](stores.spark, args.snapshot), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corkboard",
        description=__doc__,
        epilog=addresses.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="Spark master; default: as spark-submit was told"
    )
    parser.add_argument(
        "--options", type=Path, help="JSON file of options for each kind of store"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return an exit code that tells a scheduler whether to retry."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    options = json.loads(args.options.read_text()) if args.options else {}
    handler, _ = _COMMANDS[args.command]
    try:
        handler(StoreFactory(build_session(args.master), options), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
