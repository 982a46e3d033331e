"""Command-line interface. Each command runs one job and exits with 1 on a rule violation or key mismatch."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.pages import publish_pages
from matchlake.catalog import discover_queries
from matchlake.errors import KeyMismatchError, RuleViolationError
from matchlake.operators.differences import diff_tables
from matchlake.operators.integrity import violations
from matchlake.plans import (
    activity,
    friendships,
    hobbies,
    maintenance,
    migration,
    pictures,
    profiles,
    publishing,
)
from matchlake.plans.accounts import merge_duplicate_accounts
from matchlake.plans.requests import process_backlog
from matchlake.plans.screening import OnViolation
from matchlake.privacy import (
    access,
    backup,
    encryption,
    erasure,
    expiry,
    rectification,
    reporting,
    scrubbing,
)
from matchlake.reports.verification import verify
from matchlake.session import get_session
from matchlake.sinks import csv_dump, database, script
from matchlake.sources.data_folder import DataFolder
from matchlake.sources.exports import Source, read_activity, read_hobbies, read_profiles
from matchlake.sources.ingest import ingest
from matchlake.sources.requests import REQUEST_SCHEMA
from matchlake.sources.time_formats import UNDECIDED
from matchlake.storage.store import Store
from matchlake.streaming import loads, matches, messages
from matchlake.streaming.batches import read_parquet_stream

Command = Callable[[SparkSession, Namespace], None]

EXPORT_READERS = {
    "profile_sheet": read_profiles,
    "hobby_xml": read_hobbies,
    "activity_docs": read_activity,
}

# Maps each streaming job to its source table and the function that starts it.
STREAMS = {
    "profiles": ("profile_sheet", loads.upsert_profiles),
    "activity": ("activity_docs", loads.load_activity),
    "erasures": ("account_requests", loads.erase_users),
    "requests": ("account_requests", loads.process_requests),
    "daily-messages": ("messages", messages.count_daily),
    "chat-sessions": ("messages", messages.track_sessions),
    "matches": ("likes", matches.announce_matches),
}


def _read_secret(path: str) -> bytes:
    return Path(path).read_bytes()


def _read_picture_key(path: str | Path) -> encryption.PictureKey:
    """Read a picture encryption key, using the file stem as the key name."""
    return encryption.PictureKey(Path(path).stem, _read_secret(path))


ARGUMENTS = {
    "profiles": {
        "type": Source.parse,
        "help": "the profile sheet: PATH of a Parquet table, xlsx=FOLDER or csv=FOLDER",
    },
    "hobbies": {
        "type": Source.parse,
        "help": "the hobby records: PATH of a Parquet table, or xml=FOLDER",
    },
    "activity": {
        "type": Source.parse,
        "help": "the user documents: PATH of a Parquet table, or jsonl=FOLDER",
    },
    "export": {"choices": list(EXPORT_READERS)},
    "source": {"type": Source.parse, "help": "FORMAT=FOLDER"},
    "requests": {"help": "a Parquet table of account requests"},
    "store": {"help": "the folder of the store that holds the tables"},
    "output": {"help": "the folder to write to"},
    "data_dir": {"help": "a folder of <table>.parquet tables"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "backup": {"help": "the folder of the backup"},
    "mapping": {
        "help": "the folder for the mapping from ids to pseudonyms, which reporting roles must not read"
    },
    "old_key": {
        "type": _read_picture_key,
        "help": "the file of the key that the pictures have",
    },
    "new_key": {
        "type": _read_picture_key,
        "help": "the file of the key that they get; its name goes with them",
    },
    "url": {"help": "a JDBC URL"},
    "version": {"type": int, "help": "a version of the store"},
    "datasets": {"nargs": "+", "help": "names of tables or reports"},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--time": {
        "type": datetime.fromisoformat,
        "help": "the ISO time to take as now; UTC unless it has a zone",
    },
    "--on-violation": {
        "type": OnViolation,
        "choices": list(OnViolation),
        "default": OnViolation.FAIL,
    },
    "--name": {
        "default": "migration",
        "help": "runs of one name continue each other; a new name starts over",
    },
    "--signed": {"action": "store_true", "help": "accept negative hobby ratings"},
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "a Spark datetime pattern to accept besides ISO",
    },
    "--pattern": {
        "required": True,
        "help": "the e-mails to spot-check, as a LIKE pattern",
    },
    "--properties": {
        "type": Path,
        "help": "a JSON file of connection properties, such as user and password",
    },
    "--key-file": {
        "type": Path,
        "required": True,
        "help": "a file of 16, 24 or 32 secret bytes",
    },
    "--picture-key": {
        "type": _read_picture_key,
        "help": "the key file of encrypted pictures",
    },
    "--suppression-key": {
        "type": _read_secret,
        "help": "the key file of the list that keeps erased people out",
    },
    "--infer-times": {
        "action": "store_true",
        "help": "recognise unlisted time formats, file by file",
    },
    "--batches": {
        "type": int,
        "default": 1,
        "help": "in how many commits to work off the requests",
    },
    "--resume": {
        "action": "store_true",
        "help": "the tables exist already; insert what they lack",
    },
    "--interval": {
        "help": "keep running, with a batch every e.g. '5 minutes'; by default stop when caught up"
    },
    "--output": {
        "help": "write the result there as Parquet instead of showing its first rows"
    },
}

VALUE_OPTIONS = ("--signed", "--time-format", "--infer-times")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}

logger = logging.getLogger("matchlake")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    parser = ArgumentParser("matchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in (
            (*arguments, "--suppression-key") if "store" in arguments else arguments
        ):
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(run=handler, time=datetime.now(timezone.utc))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or get_session(), args)
    except (RuleViolationError, KeyMismatchError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.suppression_key)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store, or exit if it has no commits.

    Otherwise a mistyped path would be treated as an empty store, and an erasure would appear to succeed.
    """
    store = _open_store(spark, args)
    if store.current().version == 0:
        raise SystemExit(f"nothing has been committed to {store.root}")
    return store


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)


@_register_command(
    "migrate",
    "profiles",
    "hobbies",
    "activity",
    "store",
    "--time",
    "--on-violation",
    "--name",
    *VALUE_OPTIONS,
)
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Build, validate and publish the ten tables from the three exports, or resume an interrupted run."""
    options = profiles.ProfileOptions(signed=args.signed)
    exports = (args.profiles, args.hobbies, args.activity)
    sources = migration.Sources(
        *exports, options, tuple(args.time_format), args.infer_times
    )
    migration.migrate(
        sources, _open_store(spark, args), args.time, args.on_violation, args.name
    )


@_register_command("reset", "store")
def _reset(spark: SparkSession, args: Namespace) -> None:
    """Start a new version with ten empty tables."""
    maintenance.reset_schema(_open_store(spark, args))


@_register_command("adopt", "data_dir", "store")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a new version from existing Parquet tables, without copying them."""
    data_folder = DataFolder(spark, args.data_dir)
    data_folder.adopt_into(_open_store(spark, args), *data_folder.stored_names())


@_register_command("ingest", "export", "source", "store")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse an export's files once into a Parquet table that the load commands accept as a source."""
    snapshot = ingest(
        EXPORT_READERS[args.export](spark, args.source),
        _open_store(spark, args),
        args.export,
    )
    logger.info("%s lies in %s", args.export, *snapshot.datasets[args.export].folders)


@_register_command(
    "load-profiles", "profiles", "store", "--time", "--on-violation", "--signed"
)
def _load_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge the profile sheet into the tables."""
    options = profiles.ProfileOptions(signed=args.signed)
    profiles.load_profiles(
        args.profiles, _open_store(spark, args), args.time, args.on_violation, options
    )


@_register_command("load-hobbies", "hobbies", "store", "--time", "--on-violation")
def _load_hobbies(spark: SparkSession, args: Namespace) -> None:
    """Merge the hobby records into the tables."""
    hobbies.load_hobbies(
        args.hobbies, _open_store(spark, args), args.time, args.on_violation
    )


@_register_command(
    "load-activity",
    "activity",
    "store",
    "--on-violation",
    "--time-format",
    "--infer-times",
)
def _load_activity(spark: SparkSession, args: Namespace) -> None:
    """Load likes and messages from the activity documents and show the load counts."""
    store = _open_existing_store(spark, args)
    snapshot = activity.load_activity(
        args.activity, store, args.on_violation, args.time_format, args.infer_times
    )
    snapshot[activity.COUNTS].filter(f"version = {snapshot.version}").show()
    if args.infer_times:
        ambiguous_filter = f"version = {snapshot.version} AND date_order = '{UNDECIDED}' AND ambiguous > 0"
        snapshot[activity.DATE_ORDERS].filter(ambiguous_filter).show(truncate=False)


@_register_command("replay", "store")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Load previously skipped likes and messages whose users now exist."""
    activity.replay_pending(_open_existing_store(spark, args))


@_register_command("load-friend-lists", "activity", "store", "--time")
def _load_friend_lists(spark: SparkSession, args: Namespace) -> None:
    """Load the friend lists in the activity documents as friendships."""
    friendships.import_friend_lists(
        args.activity, _open_existing_store(spark, args), args.time
    )


@_register_command("load-friendships", "requests", "store")
def _load_friendships(spark: SparkSession, args: Namespace) -> None:
    """Process friend requests."""
    friendships.load_friendships(
        _read_requests(spark, args), _open_existing_store(spark, args)
    )


@_register_command("load-pictures", "requests", "store", "--picture-key")
def _load_pictures(spark: SparkSession, args: Namespace) -> None:
    """Process picture requests."""
    pictures.load_pictures(
        _read_requests(spark, args), _open_existing_store(spark, args), args.picture_key
    )


@_register_command("rectify", "requests", "store")
def _rectify(spark: SparkSession, args: Namespace) -> None:
    """Process rectification requests."""
    rectification.rectify_users(
        _read_requests(spark, args), _open_existing_store(spark, args)
    )


@_register_command("erase", "requests", "store", "--time")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the accounts of users who requested erasure."""
    erasure.erase_users(
        _read_requests(spark, args), _open_existing_store(spark, args), args.time
    )


@_register_command(
    "process-requests", "requests", "store", "--time", "--batches", "--picture-key"
)
def _process_requests(spark: SparkSession, args: Namespace) -> None:
    """Process requests of all types in id order, skipping those already processed."""
    process_backlog(
        _read_requests(spark, args),
        _open_existing_store(spark, args),
        args.time,
        args.batches,
        args.picture_key,
    )


@_register_command("purge", "store", "--time")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Remove the messages of users who were erased at least a year ago."""
    erasure.purge_messages(_open_existing_store(spark, args), args.time)


@_register_command("export", "requests", "store", "output", "--picture-key")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a JSON document for each user who made a subject access request."""
    tables = _open_existing_store(spark, args).current()
    if "bild" in tables:
        tables = {
            **tables,
            "bild": encryption.readable_pictures(tables, args.picture_key),
        }
    access.export_subject_data(tables, _read_requests(spark, args), args.output)


@_register_command("encrypt-uploads", "requests", "store", "--key-file")
def _encrypt_uploads(spark: SparkSession, args: Namespace) -> None:
    """Store all uploaded pictures in encrypted form."""
    encryption.encrypt_uploads(
        _read_requests(spark, args),
        _open_store(spark, args),
        args.key_file.read_bytes(),
    )


@_register_command("encrypt-pictures", "store", "--key-file")
def _encrypt_pictures(spark: SparkSession, args: Namespace) -> None:
    """Convert the picture table to encrypted storage."""
    store = _open_existing_store(spark, args)
    encryption.encrypt_picture_table(
        store.current()["bild"], store, _read_picture_key(args.key_file)
    )


@_register_command("rotate-picture-key", "store", "old_key", "new_key")
def _rotate_picture_key(spark: SparkSession, args: Namespace) -> None:
    """Re-encrypt all pictures with a new key."""
    encryption.rotate_picture_key(
        _open_existing_store(spark, args), args.old_key, args.new_key
    )


@_register_command(
    "erase-from-exports", "profiles", "hobbies", "activity", "requests", "output"
)
def _erase_from_exports(spark: SparkSession, args: Namespace) -> None:
    """Write the three exports as loadable Parquet sources, excluding users who requested erasure."""
    sources = zip(
        EXPORT_READERS.items(),
        (args.profiles, args.hobbies, args.activity),
        strict=True,
    )
    exports = {
        name: reader(spark, source).records for (name, reader), source in sources
    }
    scrubbed = scrubbing.erase_from_exports(
        exports, _read_requests(spark, args), Store(spark, args.output)
    )
    for name in exports:
        logger.info("%s lies in %s", name, *scrubbed.datasets[name].folders)


@_register_command("backup", "store", "backup", "--key-file")
def _backup(spark: SparkSession, args: Namespace) -> None:
    """Write an encrypted backup of the ten tables."""
    backup.back_up(
        _open_existing_store(spark, args).current(),
        Store(spark, args.backup),
        args.key_file.read_bytes(),
    )


@_register_command("restore", "backup", "requests", "store", "--key-file", "--time")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the latest backup, excluding users who requested erasure."""
    snapshot = Store(spark, args.backup).current()
    key = args.key_file.read_bytes()
    backup.restore(
        snapshot, key, _read_requests(spark, args), _open_store(spark, args), args.time
    )


@_register_command("reporting-copy", "store", "output", "mapping", "--key-file")
def _publish_reporting_copy(spark: SparkSession, args: Namespace) -> None:
    """Publish a pseudonymized copy of users, likes and messages."""
    tables = _open_existing_store(spark, args).current()
    key = args.key_file.read_bytes()
    reporting.publish_copy(
        tables, Store(spark, args.output), Store(spark, args.mapping), key
    )


@_register_command("profile-pages", "store", "output")
def _write_profile_pages(spark: SparkSession, args: Namespace) -> None:
    """Write the serving table for the app's profile pages."""
    publish_pages(
        _open_existing_store(spark, args).current(), Store(spark, args.output)
    )


@_register_command("check", "store", "output")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Report every row that violates a data model rule."""
    report = Store(spark, args.output).save(
        "check", violations=violations(_open_existing_store(spark, args).current())
    )
    if (
        violation_counts := report["violations"]
        .groupBy("table_name", "rule")
        .count()
        .collect()
    ):
        raise RuleViolationError(
            "check failed",
            {f"{table}.{rule}": count for table, rule, count in violation_counts},
        )


@_register_command("merge-accounts", "store")
def _merge_accounts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate accounts by e-mail, merging duplicates into the first account."""
    merge_duplicate_accounts(_open_existing_store(spark, args))


@_register_command("diff", "store", "version", "output")
def _diff(spark: SparkSession, args: Namespace) -> None:
    """Compare an earlier version with the current one and write the keys of differing rows as Parquet."""
    store = _open_existing_store(spark, args)
    diff_tables(store.at(args.version), store.current()).write.parquet(args.output)


@_register_command("repair", "store")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows that violate a rule."""
    publishing.repair(_open_existing_store(spark, args))


@_register_command("publish", "store", "output")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables as the next version of another store if they pass validation."""
    publishing.publish(
        _open_existing_store(spark, args).current(),
        Store(spark, args.output, args.suppression_key),
    )


@_register_command("verify", "store", "output", "--pattern")
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Write the verification reports and show the totals and check results."""
    reports = verify(
        _open_existing_store(spark, args).current(),
        args.pattern,
        Store(spark, args.output),
    )
    reports["summary"].show(truncate=False, vertical=True)


@_register_command("compact", "store", "datasets")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact datasets that consist of many small files."""
    maintenance.compact(_open_existing_store(spark, args), *args.datasets)


@_register_command("superseded", "store")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List folders no longer referenced by the store or its staging areas. Downstream stores may still use them."""
    print(*_open_existing_store(spark, args).superseded_folders(), sep="\n")


@_register_command("files-to-expire", "store", "output")
def _write_files_to_expire(spark: SparkSession, args: Namespace) -> None:
    """Write the paths of superseded files that still contain erased users. Deleting the files completes the erasure."""
    expiry.find_files_with_erased_subjects(_open_existing_store(spark, args)).select(
        "file"
    ).write.text(args.output)


@_register_command("dump", "store", "output")
def _dump(spark: SparkSession, args: Namespace) -> None:
    """Write the tables as CSV."""
    csv_dump.write_dump(spark, _open_existing_store(spark, args).current(), args.output)


@_register_command("to-script", "store", "output")
def _export_sql_script(spark: SparkSession, args: Namespace) -> None:
    """Write a psql script, with data files, that replaces the ten tables of a database."""
    script.write_script(_open_existing_store(spark, args).current(), args.output)


@_register_command("to-database", "store", "url", "--properties", "--resume")
def _export_to_database(spark: SparkSession, args: Namespace) -> None:
    """Create and populate the tables in a relational database."""
    target = database.Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )
    if not args.resume:
        database.create_tables(spark, target)
    logger.info(
        "rows in the database: %s",
        database.write_tables(
            spark, _open_existing_store(spark, args).current(), target
        ),
    )


@_register_command("stream", "job", "inbox", "store", "--interval", "--picture-key")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming files."""
    table, start_query = STREAMS[args.job]
    job_kwargs = (
        {"picture_key": args.picture_key}
        if start_query is loads.process_requests
        else {}
    )
    start_query(
        read_parquet_stream(spark, args.inbox, table),
        _open_store(spark, args),
        interval=args.interval,
        **job_kwargs,
    ).awaitTermination()


@_register_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data folder without modifying the folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
