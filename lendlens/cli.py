"""Command-line interface. Exits with 0 on success and 1 if the command is rejected."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from lendlens.catalog import discover_queries
from lendlens.jobs import charts, daily, database, ingest, maintenance, release
from lendlens.jobs.dispatch import JOBS, RAN, dispatch, reset_flags
from lendlens.jobs.nightly import JobAlreadyRunningError, run_nightly
from lendlens.period import ALL_YEARS, parse_scope
from lendlens.plans.feed import archived_snapshot, snapshot_read
from lendlens.reports.borrowers import store_filter_cube
from lendlens.session import build_session
from lendlens.sources.database import DatabaseTable
from lendlens.sources.landing import (
    InvalidDeliveryError,
    land_responses,
    read_response_files,
)
from lendlens.sources.warehouse import Warehouse, read_parquet
from lendlens.streaming import dashboard, responses, snapshots
from lendlens.streaming.runner import run_available_now, read_inbox
from lendlens.tables import (
    DECLARED_TABLES,
    FACTS_CURRENT,
    FEED_RECORDS,
    FEED_RESPONSES,
    OUTSTANDING,
)

TABLES = {table.name: table for table in DECLARED_TABLES}

# Commands that call one function with the warehouse, plus a run date or database table if needed.
PLAIN_COMMANDS = {
    "reset-flags": reset_flags,
    "backfill-charts": charts.backfill_charts,
    "compact-history": maintenance.compact_history,
    "standardize-labels": maintenance.standardize_labels,
    "store-cell-versions": daily.store_cell_versions,
    "store-filter-cube": store_filter_cube,
    "publish-release": release.publish_release,
}
DATED_COMMANDS = {
    "archive-fetch": ingest.archive_fetch,
    "reload-closed-years": ingest.reload_closed_years,
    "advance-cell-versions": daily.advance_cell_versions,
}
DATABASE_COMMANDS = {
    "export-facts": database.export_facts,
    "import-facts": database.import_facts,
}

STREAMS = {
    "archive": (FEED_RESPONSES, responses.archive_responses),
    "fetch-health": (FEED_RESPONSES, responses.watch_fetches),
    "unique-responses": (FEED_RESPONSES, responses.drop_resent_bodies),
    "cells": (FEED_RECORDS, snapshots.track_cells),
    "restatements": (FEED_RECORDS, snapshots.watch_restatements),
    "map": (FEED_RECORDS, dashboard.keep_map_live),
    "charts": (FACTS_CURRENT, dashboard.keep_charts_live),
    "summary": (OUTSTANDING, dashboard.keep_summary_live),
}

# These streams store only a few aggregates per label or hour. Each state partition writes files in
# every micro-batch, so a cluster's usual thousands would cost far more than the state itself.
SMALL_STATE_STREAMS = {"fetch-health", "map", "charts", "summary"}
SMALL_STATE_PARTITIONS = 8

Command = Callable[[Warehouse, Namespace], object]


class CommandRejectedError(Exception):
    """Raised when a command parses successfully but cannot be executed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendlens").setLevel(logging.INFO)
    try:
        options.handler(
            Warehouse(build_session(options.master), options.warehouse), options
        )
    except (
        CommandRejectedError,
        InvalidDeliveryError,
        JobAlreadyRunningError,
    ) as error:
        print(f"refused: {error}")
        return 1
    return 0


def _run_job(warehouse: Warehouse, options: Namespace) -> None:
    """Run one job, unless its busy flag is set."""
    job_run = dispatch(warehouse, options.job, options.scope, options.run_time)
    if job_run.outcome != RAN:
        raise CommandRejectedError(job_run.outcome)
    _require_loaded(job_run.result)


def _run_nightly(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest, then refresh headline metrics and charts, skipping steps completed for the date."""
    read_feed = archived_snapshot if options.from_archive else snapshot_read
    results = run_nightly(warehouse, options.run_date, read_feed)
    print("ran:", ", ".join(results) or "nothing")
    _require_loaded(results.get("ingest"))


def _require_loaded(result: object) -> None:
    if isinstance(result, ingest.ValidationResult) and result.outcome != ingest.LOADED:
        raise CommandRejectedError(f"the snapshot was not loaded: {result.outcome}")


def _seed_charts(warehouse: Warehouse, options: Namespace) -> None:
    """Insert the missing chart rows for a scope, such as a new year."""
    charts.run_charts(warehouse, options.scope, mode="seed")


def _replace_table(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite a table, such as the balances or coordinates, from Parquet files."""
    table = TABLES[options.table]
    warehouse.replace(table, read_parquet(warehouse.spark, options.files, table.schema))


def _load_with_quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Load a date's archived snapshot and quarantine its invalid records."""
    if not ingest.load_with_quarantine(warehouse, options.run_date):
        raise CommandRejectedError(f"there is no good record of {options.run_date}")


def _merge_snapshot(warehouse: Warehouse, options: Namespace) -> None:
    """Merge a date's archived snapshot into the current facts, preserving unmatched cells."""
    ingest.merge_snapshot(warehouse, archived_snapshot(warehouse, options.run_date))


def _build_snapshot_charts(warehouse: Warehouse, options: Namespace) -> None:
    """Write the charts for a date's archived snapshot without rescanning the history table."""
    charts.chart_snapshots(warehouse, archived_snapshot(warehouse, options.run_date))


def _invoke_job(job: Callable, warehouse: Warehouse, options: Namespace) -> None:
    if "url" in options:
        job(warehouse, DatabaseTable(options.url, options.table))
    elif "run_date" in options:
        job(warehouse, options.run_date)
    else:
        job(warehouse)


def _land_responses(warehouse: Warehouse, options: Namespace) -> None:
    """Land saved source service responses, one body per file, as the fetch for a date."""
    responses_df = read_response_files(
        warehouse.spark, options.files, options.run_date, options.year
    )
    land_responses(warehouse, responses_df)


def _publish_dashboard(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh the targets, summary, map and charts in the dashboard's database."""
    database.publish_dashboard(warehouse, options.url, options.scope, options.run_time)


def _import_table(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite a table, such as the history or balances, from a database table."""
    source = DatabaseTable(options.url, options.source or options.table)
    database.import_table(warehouse, TABLES[options.table], source, options.slice_by)


def _archive_year(warehouse: Warehouse, options: Namespace) -> None:
    """Move a closed year from the current facts into the history table."""
    if not maintenance.archive_year(warehouse, options.year):
        raise CommandRejectedError(f"the current facts have no rows of {options.year}")


def _run_stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    table, job = STREAMS[options.job]
    if job is dashboard.keep_charts_live:
        job = partial(job, scope=options.scope)
    if options.job in SMALL_STATE_STREAMS:
        warehouse.spark.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    writer = job(warehouse, read_inbox(warehouse.spark, options.inbox, table))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a built-in query and either write the full result or show the first rows."""
    query = discover_queries().get(options.name)
    if query is None:
        raise CommandRejectedError(
            f"there is no query {options.name!r}; the command `list` names them all"
        )
    result_df = query(warehouse.spark, warehouse.root.location)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_unused_loads(warehouse: Warehouse, options: Namespace) -> None:
    """List the load directories no longer referenced by any table. Nothing is deleted."""
    for location in warehouse.unused_loads():
        print(location)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lendlens", description="Jobs behind a lending dashboard."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")

    def add_command(
        name: str, handler: Command, help_from: Callable | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(help_from or handler)
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not started by spark-submit"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", help=", ".join(JOBS))
    run_parser.add_argument("scope", help="'all' or a year")
    run_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )

    nightly_parser = add_command("nightly", _run_nightly)
    nightly_parser.add_argument(
        "--from-archive", action="store_true", help="load from feed_records"
    )
    land_parser = add_command("land", _land_responses)
    land_parser.add_argument("files", help="a file, folder or glob")
    land_parser.add_argument(
        "--year", type=int, help="the year requested, if not the run date's"
    )
    dated_parsers = [
        *(
            add_command(name, partial(_invoke_job, job), job)
            for name, job in DATED_COMMANDS.items()
        ),
        add_command("load-with-quarantine", _load_with_quarantine),
        add_command("merge-snapshot", _merge_snapshot),
        add_command("chart-snapshot", _build_snapshot_charts),
    ]
    for subparser in (nightly_parser, land_parser, *dated_parsers):
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--scope", type=parse_scope, default=ALL_YEARS, help="of the charts"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )

    add_command("archive-year", _archive_year).add_argument("year", type=int)
    add_command("seed-charts", _seed_charts).add_argument("scope", type=parse_scope)
    replace_parser = add_command("replace-table", _replace_table)
    replace_parser.add_argument("table", choices=TABLES)
    replace_parser.add_argument("files")

    publish_parser = add_command("publish-dashboard", _publish_dashboard)
    publish_parser.add_argument("url", help="the JDBC address")
    publish_parser.add_argument("scope", type=parse_scope)
    publish_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    import_parser = add_command("import-table", _import_table)
    import_parser.add_argument("url", help="the JDBC address")
    import_parser.add_argument("table", choices=TABLES)
    import_parser.add_argument(
        "--source", help="the table's name in the database, if it differs"
    )
    import_parser.add_argument(
        "--slice-by", help="a number column by which to read in parallel"
    )
    for name, job in DATABASE_COMMANDS.items():
        subparser = add_command(name, partial(_invoke_job, job), job)
        subparser.add_argument("url", help="the JDBC address")
        subparser.add_argument("table")
    for name, job in PLAIN_COMMANDS.items():
        add_command(name, partial(_invoke_job, job), job)
    add_command("unused-loads", _list_unused_loads)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
