"""Run the weather jobs from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from skyledger.errors import LoadError, ValidationError
from skyledger.learning.catalog import TRAINERS
from skyledger.operators.validation import count_table_rows
from skyledger.plans.catalog import MAINTENANCE_JOBS
from skyledger.plans.daily_run import HOUR_SOURCES, PROGRESS_KEY, STEPS, run_daily
from skyledger.plans.dashboards import query_dashboard
from skyledger.plans.quarantine import summarize_quarantine
from skyledger.plans.setup import (
    register_existing_table,
    create_tables,
    list_columns,
    publish_views,
)
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import DASHBOARD_FILTERS
from skyledger.session import build_session, step_scope
from skyledger.sources.landing import (
    LANDING_FORMATS,
    attach_response_bodies,
    read_landed,
)
from skyledger.sources.provider import fetch_responses
from skyledger.sources.tables import DAILY, FORECAST, HISTORY, HOURLY, RAW, SITES
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.catalog import JOBS, build_inbox_writer
from skyledger.streaming.replay import replay

log = logging.getLogger(__name__)

_ADOPTABLE_TABLES = {
    table.name: table for table in (SITES, RAW, HOURLY, DAILY, FORECAST, HISTORY)
}


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=40)


def setup(options: Namespace) -> None:
    """Create the main tables, emptying them if they exist, and list their columns."""
    warehouse = _warehouse(options)
    create_tables(warehouse)
    listing = list_columns(warehouse)
    listing.show(listing.count(), truncate=False)


def adopt(options: Namespace) -> None:
    """Let a table start as existing Parquet data, without copying it."""
    register_existing_table(
        _warehouse(options), _ADOPTABLE_TABLES[options.table], options.path
    )


def fetch(options: Namespace) -> None:
    """Ask the provider for the weather at every site, and land the responses in a new folder."""
    fetch_responses(
        _warehouse(options).read(SITES), options.url, options.connections
    ).write.parquet(options.landed)


def run(options: Namespace) -> None:
    """Run the daily job, or resume the run with the same run time."""
    warehouse = _warehouse(options)
    landed = read_landed(warehouse.spark, options.landed, options.format)
    if options.bodies:
        landed = attach_response_bodies(landed.drop("response_text"), options.bodies)
    choices = {
        "hours": options.hours,
        "changes_only": options.changes_only,
        "last_step": options.last_step,
    }
    steps = run_daily(warehouse, landed, options.run_time, **choices)
    print("Steps run:", ", ".join(steps) or "none")


def maintain(options: Namespace) -> None:
    """Run a job that tidies or extends the stored tables."""
    with step_scope(build_session()):
        MAINTENANCE_JOBS[options.job](_warehouse(options), options.run_time)


def train(options: Namespace) -> None:
    """Fit a model on the stored tables, store it there, and deliver the rows that it scored."""
    cutoff = options.run_time - timedelta(days=options.held_out_days)
    with step_scope(build_session()):
        _write_or_show(
            TRAINERS[options.model](_warehouse(options), cutoff, options.run_time),
            options,
        )


def stream(options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive below <inbox>/<input table>."""
    job = JOBS[options.job]
    warehouse = _warehouse(options)
    if options.replay:
        replay(job, warehouse, options.replay, options.inbox)
    writer = build_inbox_writer(job, warehouse, options.inbox)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def status(options: Namespace) -> None:
    """Show how far the latest daily run got, the size of each table, and what has been quarantined."""
    warehouse = _warehouse(options)
    latest_run, steps = warehouse.mark(PROGRESS_KEY) or ("none", [])
    print(f"Latest run: {latest_run}; finished steps: {', '.join(steps) or 'none'}")
    if tables := {table.name: warehouse.read(table) for table in warehouse.tables()}:
        count_table_rows(tables).show(len(tables), truncate=False)
        summarize_quarantine(warehouse).orderBy("load_id", ascending=False).show(
            truncate=False
        )


def dashboards(options: Namespace) -> None:
    """Answer dashboard filters from the stored marts: a row for each date, and a headline row without one."""
    warehouse = _warehouse(options)
    _write_or_show(
        query_dashboard(
            warehouse,
            warehouse.spark.read.schema(DASHBOARD_FILTERS).parquet(options.filters),
        ),
        options,
    )


def sql(options: Namespace) -> None:
    """Query the stored tables and the staging view with Spark SQL."""
    warehouse = _warehouse(options)
    publish_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def query(options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    with step_scope(build_session()):
        _write_or_show(
            QUERIES[options.name](build_session(), options.data_dir), options
        )


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            parents=parents,
        )
        added.set_defaults(action=action)
        return added

    stored = ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="the folder of the stored tables")
    shown = ArgumentParser(add_help=False)
    shown.add_argument("--output", help="write all rows as Parquet to this new folder")
    shown.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="in UTC; identifies the run",
    )

    command(setup, stored)

    adopting = command(adopt, stored)
    adopting.add_argument("table", choices=_ADOPTABLE_TABLES)
    adopting.add_argument("path", help="a Parquet file or folder")

    fetching = command(fetch, stored)
    fetching.add_argument("landed", help="the folder to write")
    fetching.add_argument(
        "--url",
        required=True,
        help="the request, with {lat}, {lon} and {tz} to be filled in",
    )
    fetching.add_argument(
        "--connections", type=int, default=8, help="how many requests may run at a time"
    )

    running = command(run, stored, timed)
    running.add_argument("landed", help="the file or folder of this run's responses")
    running.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    running.add_argument(
        "--bodies",
        help="a folder with one <file_id>.json per response, if they are kept apart",
    )
    running.add_argument(
        "--hours",
        choices=HOUR_SOURCES,
        default=HOUR_SOURCES[0],
        help="which payloads to unpack",
    )
    running.add_argument(
        "--changes-only",
        action="store_true",
        help="open a version only if a temperature changed",
    )
    running.add_argument(
        "--last-step", choices=STEPS, default=STEPS[-1], help="stop after this step"
    )

    command(maintain, stored, timed).add_argument("job", choices=MAINTENANCE_JOBS)

    training = command(train, stored, timed, shown)
    training.add_argument("model", choices=TRAINERS)
    training.add_argument(
        "--held-out-days",
        type=int,
        default=14,
        help="the last days, on which the model is judged",
    )

    streaming = command(stream, stored)
    streaming.add_argument("job", choices=JOBS)
    streaming.add_argument("inbox")
    streaming.add_argument(
        "--replay",
        metavar="DATA_DIR",
        help="first deliver this folder's past rows to the inbox",
    )
    streaming.add_argument(
        "--every", help="keep running, with batches this far apart, such as '5 minutes'"
    )

    command(status, stored)
    command(dashboards, stored, shown).add_argument(
        "filters", help="a Parquet file or folder"
    )
    command(sql, stored, shown).add_argument("statement")

    querying = command(query, shown)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    querying.add_argument("data_dir")

    command(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if an input is missing or a load or a check failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        options.action(options)
    except (AnalysisException, LoadError, ValidationError) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
