"""Command-line interface: ``python -m docferry <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import queries
from docferry.functions.content_types import ALL_FORMATS, COMMON_FORMATS
from docferry.locations import Location
from docferry.plans import repair, steps
from docferry.plans.batched_backfill import JOBS, BatchedBackfill
from docferry.plans.directory_copy import copy_tree
from docferry.plans.sync import Milestone, run_sync
from docferry.schemas import (
    LISTING_PAGES,
    SOURCE_BLOBS,
    SOURCE_ITEMS,
    STATE_TABLES,
    STORE_OBJECTS,
)
from docferry.session import build_session
from docferry.settings import RunSettings
from docferry.sources.base import Source
from docferry.sources.calls import SOURCE_RETRY_POLICY, UPLOAD_RETRY_POLICY
from docferry.sources.database import Database
from docferry.sources.destination import Destination
from docferry.sources.directory import DirectorySource
from docferry.sources.landed import LandedPagesSource, LandedSource
from docferry.sources.remote import Connection, RemoteSource
from docferry.sources.rest import RestClient
from docferry.sources.state import StateStore, save_snapshot
from docferry.sources.stores import open_store
from docferry.sources.tables import DataFolder
from docferry.streaming.sync import ContinuousSyncJob

JDBC_URL_ENV_VAR = "DOCFERRY_JDBC_URL"

# Command name -> (jobs, help text, whether --account is required).
_ACCOUNT_COMMANDS = {
    "backfill-folders": (
        [steps.build_hierarchy],
        "build folder hierarchies from the folder manifest",
        False,
    ),
    "backfill-documents": (
        [steps.file_documents],
        "file unfiled documents into existing folders",
        False,
    ),
    "rollback": (
        [repair.rollback_account],
        "remove an account's folders and unfile its documents",
        True,
    ),
    "rebuild": (
        [repair.rollback_account, repair.backfill],
        "roll an account back and run both backfills",
        True,
    ),
}

_REPAIR_COMMANDS = {
    "adopt-replaced-folders": (
        repair.adopt_replaced_folders,
        "move what is in deleted folders to their successors",
    ),
    "create-wanted-folders": (
        repair.create_wanted_folders,
        "create the folders that unresolved documents lack",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "api", None) and not options.token_url:
        parser.error("--api needs --token-url")
    if getattr(options, "database", False) and JDBC_URL_ENV_VAR not in os.environ:
        parser.error(f"--database needs the variable {JDBC_URL_ENV_VAR}")
    if options.run is _query and (
        unsupported := _get_query_arguments(options).keys()
        - _get_query_parameters(options.name)
    ):
        parser.error(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``docferry.queries`` that take a ``data_dir`` parameter, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: query
        for name, query in functions
        if "data_dir" in inspect.signature(query).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "docferry", description="Incremental ingestion and cataloguing of documents."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    state_parser = argparse.ArgumentParser(add_help=False)
    state_parser.add_argument(
        "--state",
        required=True,
        metavar="URI",
        help="where state, metrics and issues are kept",
    )
    state_source = state_parser.add_mutually_exclusive_group()
    state_source.add_argument(
        "--seed",
        metavar="URI",
        help="a folder of <table>.parquet for tables that the state lacks",
    )
    state_source.add_argument(
        "--database",
        action="store_true",
        help=f"read and update the database at ${JDBC_URL_ENV_VAR}",
    )
    state_parser.add_argument(
        "--names",
        type=Path,
        metavar="FILE",
        help="JSON with the database's table and column names",
    )

    sync = commands.add_parser(
        "sync", parents=[state_parser], help="run the nightly job"
    )
    _add_run_options(sync)
    sync.add_argument(
        "--skip-discovery",
        action="store_true",
        help="only finish what earlier runs staged",
    )
    sync.add_argument(
        "--stop-after", choices=[milestone.value for milestone in Milestone]
    )
    sync.set_defaults(run=_sync)

    sync_changed = commands.add_parser(
        "sync-changed",
        parents=[state_parser],
        help="copy renamed, moved and edited files again",
    )
    _add_run_options(sync_changed)
    sync_changed.set_defaults(run=_sync_changed)

    watch = commands.add_parser(
        "watch", help="run the job for each listing that lands in a folder"
    )
    _add_run_options(watch)
    watch.add_argument(
        "--listings",
        required=True,
        metavar="URI",
        help="the folder whose source_items table grows",
    )
    watch.add_argument(
        "--state",
        required=True,
        metavar="URI",
        help="where the stream keeps its progress and state",
    )
    watch.add_argument(
        "--seed",
        required=True,
        metavar="URI",
        help="a folder with the tables to start from",
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, e.g. '10 minutes'",
    )
    watch.set_defaults(run=_watch, database=False)

    for name, (jobs, help_text, requires_account) in _ACCOUNT_COMMANDS.items():
        command = commands.add_parser(name, parents=[state_parser], help=help_text)
        command.add_argument(
            "--account",
            required=requires_account,
            help="the id of the one account to work on",
        )
        command.set_defaults(run=partial(_for_account, jobs))

    backfill = commands.add_parser(
        "backfill-batches",
        parents=[state_parser],
        help="run both backfills batch by batch",
    )
    backfill.add_argument(
        "--name", default="backfill", help="the backfill to start or to go on with"
    )
    backfill.add_argument("--account", help="the id of the one account to work on")
    for job in JOBS:
        backfill.add_argument(
            f"--{job}",
            nargs=2,
            type=int,
            metavar=("FIRST", "LAST"),
            help="apply only these batches",
        )
    backfill.set_defaults(run=_backfill_batches)

    for name, (job, help_text) in _REPAIR_COMMANDS.items():
        commands.add_parser(name, parents=[state_parser], help=help_text).set_defaults(
            run=partial(_repair, job)
        )

    reopen = commands.add_parser(
        "reopen-damaged",
        parents=[state_parser],
        help="make files with bad objects pending again",
    )
    reopen.add_argument(
        "--inventory",
        required=True,
        metavar="URI",
        help="a folder with the table store_objects",
    )
    reopen.set_defaults(run=_reopen_damaged)

    snapshot = commands.add_parser(
        "snapshot",
        parents=[state_parser],
        help="validate the state and save it as one version",
    )
    snapshot.add_argument("--to", required=True, metavar="URI")
    snapshot.set_defaults(run=_snapshot)

    copy = commands.add_parser(
        "copy-tree", help="copy a directory tree once, without any state"
    )
    copy.add_argument("source", metavar="SOURCE_URI")
    copy.add_argument("destination", metavar="DESTINATION_URI")
    copy.set_defaults(run=_copy_tree)

    query = commands.add_parser(
        "query", help="run a report, an audit or the rehearsal of a job"
    )
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", metavar="URI", help="a folder of <table>.parquet")
    query.add_argument(
        "--output",
        metavar="URI",
        help="write the result to this new path instead of showing its start",
    )
    query.add_argument("--account", help="the account, for queries that work on one")
    query.add_argument(
        "--location",
        metavar="URI",
        help="where the query keeps its model, summary or side tables",
    )
    _add_tree_options(query)
    query.set_defaults(run=_query)
    return parser


def _add_tree_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--root-id", default=RunSettings.root_id, help="the source folder to start at"
    )
    job.add_argument(
        "--prefix", default=RunSettings.prefix, help="the path given to that folder"
    )
    job.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the run's time with a zone, instead of now",
    )
    job.add_argument(
        "--link-prefix",
        default=RunSettings.link_prefix,
        help="put before a file's id to link to it",
    )
    job.add_argument(
        "--copy-slices",
        type=int,
        default=1,
        help="copy and mark the backlog in this many parts",
    )
    job.add_argument(
        "--common-formats",
        action="store_true",
        help="detect only PDF, six image formats, zip and gzip",
    )
    job.add_argument(
        "--allow-repeats",
        action="store_true",
        help="only warn of manifests that hold an item twice",
    )


def _add_run_options(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--api", metavar="URL", help="read a live REST source")
    source.add_argument("--directory", metavar="URI", help="read a directory tree")
    source.add_argument(
        "--landed", metavar="URI", help="read the tables source_items and source_blobs"
    )
    source.add_argument(
        "--landed-pages",
        metavar="URI",
        help="read the tables listing_pages and source_blobs",
    )
    job.add_argument(
        "--token-url", metavar="URL", help="where the REST source issues access tokens"
    )
    job.add_argument(
        "--destination",
        required=True,
        metavar="URI",
        help="the root below which objects are written",
    )
    _add_tree_options(job)
    job.add_argument(
        "--connections",
        type=int,
        default=Connection.tasks,
        help="tasks calling the REST source at once",
    )
    job.add_argument(
        "--call-spacing",
        type=float,
        default=Connection.spacing,
        help="seconds between any two calls",
    )
    job.add_argument(
        "--retries",
        type=int,
        default=SOURCE_RETRY_POLICY.retries,
        help="retries per page, download or upload",
    )


def _state(
    spark: SparkSession, options: argparse.Namespace
) -> AbstractContextManager[StateStore]:
    if options.database:
        names = json.loads(options.names.read_text()) if options.names else {}
        return Database(spark, os.environ[JDBC_URL_ENV_VAR], names=names).as_state(
            options.state
        )
    seed = (
        DataFolder(spark, options.seed).available(STATE_TABLES)
        if options.seed
        else None
    )
    return nullcontext(StateStore(spark, options.state, seed))


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.api:
        client_factory = partial(RestClient, options.api, options.token_url)
        policy = replace(SOURCE_RETRY_POLICY, retries=options.retries)
        return RemoteSource(
            spark,
            Connection(
                client_factory, options.connections, options.call_spacing, policy
            ),
        )
    if options.directory:
        return DirectorySource(spark, options.directory)
    landed = DataFolder(spark, options.landed or options.landed_pages)
    if options.landed:
        return LandedSource(landed[SOURCE_ITEMS], landed[SOURCE_BLOBS])
    return LandedPagesSource(landed[LISTING_PAGES], landed[SOURCE_BLOBS])


def _settings(options: argparse.Namespace) -> RunSettings:
    return RunSettings(
        run_at=options.run_at or datetime.now(timezone.utc),
        root_id=options.root_id,
        prefix=options.prefix,
        link_prefix=options.link_prefix,
        formats=COMMON_FORMATS if options.common_formats else ALL_FORMATS,
        copy_slices=options.copy_slices,
        strict=not options.allow_repeats,
    )


def _destination(spark: SparkSession, options: argparse.Namespace) -> Destination:
    """Build a destination that writes objects under ``--destination`` and their receipts under ``--state``."""
    policy = replace(UPLOAD_RETRY_POLICY, retries=options.retries)
    store = open_store(Location(spark, options.destination).qualified())
    return Destination(spark, options.state, store=store, upload_policy=policy)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _source(spark, options)
    destination = _destination(spark, options)
    settings = _settings(options)
    stop_after = Milestone(options.stop_after) if options.stop_after else None
    with _state(spark, options) as state:
        run_sync(
            state,
            source,
            destination,
            settings,
            discover=not options.skip_discovery,
            stop_after=stop_after,
        )


def _sync_changed(spark: SparkSession, options: argparse.Namespace) -> None:
    with _state(spark, options) as state:
        repair.recopy_changed_files(
            state,
            _source(spark, options),
            _destination(spark, options),
            _settings(options),
        )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _source(spark, options)
    destination = _destination(spark, options)
    with _state(spark, options) as initial_state:
        job = ContinuousSyncJob(
            spark,
            f"{options.state}/stream",
            initial_state,
            source,
            destination,
            _settings(options),
        )
        job.start(
            DataFolder(spark, options.listings).stream(SOURCE_ITEMS), options.every
        ).awaitTermination()


def _for_account(
    jobs: Sequence[Callable], spark: SparkSession, options: argparse.Namespace
) -> None:
    """Run and commit each job separately, since a database may reject a new folder until the old one is deleted."""
    for job in jobs:
        with _state(spark, options) as state:
            job(state, options.account)


def _backfill_batches(spark: SparkSession, options: argparse.Namespace) -> None:
    batch_ranges = {job: batches for job in JOBS if (batches := getattr(options, job))}
    with _state(spark, options) as state:
        backfill = BatchedBackfill(state, options.name, options.account)
        for job, (first, last) in batch_ranges.items():
            backfill.apply(job, first, last)
        if not batch_ranges:
            backfill.finish()
        backfill.report().groupBy("job").agg(
            F.count("*").alias("finished_batches"), F.max("running_total")
        ).show()


def _repair(
    job: Callable[[StateStore], DataFrame],
    spark: SparkSession,
    options: argparse.Namespace,
) -> None:
    with _state(spark, options) as state:
        job(state).show(truncate=60)


def _reopen_damaged(spark: SparkSession, options: argparse.Namespace) -> None:
    inventory = DataFolder(spark, options.inventory)[STORE_OBJECTS]
    receipts = Destination(spark, options.state).file_receipts.read()
    _repair(
        partial(
            repair.reopen_damaged_copies, store_objects=inventory, receipts=receipts
        ),
        spark,
        options,
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    with _state(spark, options) as state:
        print(save_snapshot(state, options.to).location)


def _copy_tree(spark: SparkSession, options: argparse.Namespace) -> None:
    failures = copy_tree(spark, options.source, options.destination).filter(
        "cause IS NOT NULL"
    )
    if count := failures.count():
        failures.select("path", "cause").show(truncate=False)
        raise SystemExit(f"{count} entries were not copied")


def _get_query_parameters(query_name: str) -> set[str]:
    return set(inspect.signature(available_queries()[query_name]).parameters)


def _get_query_arguments(options: argparse.Namespace) -> dict:
    return {
        name: value
        for name, value in (
            ("account_id", options.account),
            ("location", options.location),
        )
        if value
    }


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    settings_kwargs = (
        {"settings": _settings(options)}
        if "settings" in _get_query_parameters(options.name)
        else {}
    )
    result = available_queries()[options.name](
        spark, options.data_dir, **_get_query_arguments(options), **settings_kwargs
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
