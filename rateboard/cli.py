"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from rateboard.jobs import history, ingest, promotions, publish, setup, upkeep
from rateboard.jobs.database import mirror_store, sync_database
from rateboard.jobs.markups import apply_markup_requests
from rateboard.jobs.refresh import refresh
from rateboard.operators.retention import KEPT_SHARE
from rateboard.plans.catalog import get_all_queries
from rateboard.session import build_session
from rateboard.sources import tables
from rateboard.sources.database import FETCH_SIZE, Database
from rateboard.sources.inputs import Inputs
from rateboard.sources.landing import scan_documents
from rateboard.sources.store import PERIODS, Store
from rateboard.streaming import runner
from rateboard.streaming.catalog import STREAM_JOBS, STREAM_TABLES
from rateboard.streaming.live import start_live_boards


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


OPTIONS = {
    "--store": {"required": True, "help": "the store's folder"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--out": {"required": True, "help": "the folder in which to publish"},
    "--run-id": {
        "required": True,
        "help": "names this run; a finished run is not repeated",
    },
    "--period": {
        "choices": PERIODS,
        "help": "how new rows are filed; no result depends on it",
    },
    "--share": {
        "type": Fraction,
        "default": KEPT_SHARE,
        "help": "the share a cleaning keeps",
    },
    "--documents": {"required": True, "help": "the folder of <poll_id>.json files"},
    "--corrections": {
        "choices": ("new", "all", "none"),
        "default": "new",
        "help": "correct what the new polls touch, the whole history, or nothing",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the manual board's time; UTC if no zone",
    },
    "--inbox": {
        "required": True,
        "help": "the folder in which the log's Parquet files land",
    },
    "--every": {"default": runner.POLL_INTERVAL, "help": "the time between batches"},
    "--drain": {
        "action": "store_true",
        "help": "stop when all that has landed is processed",
    },
    "--max-files": {"type": int, "help": "the most files in one batch"},
    "--url": {"required": True, "help": "the database's JDBC address"},
    "--connections": {
        "type": int,
        "help": "parallel readers and writers; default: all cores",
    },
    "--fetch-size": {
        "type": int,
        "default": FETCH_SIZE,
        "help": "rows per trip to the database",
    },
    "--requests": {
        "required": True,
        "help": "the folder in which markup requests land",
    },
    "--grace": {
        "type": hours,
        "default": upkeep.RETENTION_PERIOD,
        "help": "the hours a reader may take",
    },
    "--file-rows": {
        "type": int,
        "default": upkeep.TARGET_ROWS_PER_FILE,
        "help": "the rows of a full file",
    },
    "--save": {
        "help": "write the rows to this new Parquet folder instead of showing some"
    },
    "view": {"choices": publish.VIEWS},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "see list-queries",
    },
}
WRITE_OPTIONS = ("--store", "--period")
DATABASE_OPTIONS = ("--url", "--connections", "--fetch-size")


class Arguments(argparse.Namespace):
    """Parsed command-line arguments, with helpers to open the resources they reference."""

    def open_store(self) -> Store:
        return Store(build_session(), self.store, getattr(self, "period", None))

    def open_database(self) -> Database:
        return Database(build_session(), self.url, self.connections, self.fetch_size)

    def interval(self) -> str | None:
        return None if self.drain else self.every

    def table(self, name: str) -> DataFrame:
        return Inputs(build_session(), self.data).table(name)


Command = Callable[[Arguments], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand, using the handler's docstring as its help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("setup", *WRITE_OPTIONS)
def _setup(args: Arguments) -> None:
    """Create any missing tables and add the default markups."""
    setup.initialize_store(args.open_store())


@command("import", *WRITE_OPTIONS, "--data")
def _import(args: Arguments) -> None:
    """Import the string-typed history, markups and promotions into a store."""
    store = args.open_store()
    setup.import_history(store, args.table("quote_history"))
    setup.import_markups(store, args.table("markups"))
    setup.import_promotions(store, args.table("promotions"))


@command("load-polls", *WRITE_OPTIONS, "--data", "--corrections")
def _load_polls(args: Arguments) -> None:
    """Load the polls that have not been loaded yet."""
    _load(args, args.table("feed_polls"))


@command("load-documents", *WRITE_OPTIONS, "--documents", "--corrections")
def _load_documents(args: Arguments) -> None:
    """Load the saved feed responses that have not been loaded yet."""
    scan_result = scan_documents(build_session(), args.documents)
    ingest.quarantine_files(args.open_store(), scan_result.rejects)
    _load(args, scan_result.polls)


def _load(args: Arguments, polls: DataFrame) -> None:
    if args.corrections == "none":
        ingest.load_polls(args.open_store(), polls)
    else:
        ingest.load_and_correct(
            args.open_store(), polls, whole_history=args.corrections == "all"
        )


@command("append-quotes", *WRITE_OPTIONS, "--data")
def _append_quotes(args: Arguments) -> None:
    """Insert incoming quotes whose keys are not already stored."""
    history.append_arrivals(args.open_store(), args.table("quote_arrivals"))


@command("restate-prices", *WRITE_OPTIONS, "--data")
def _restate_prices(args: Arguments) -> None:
    """Update stored prices from incoming quotes with matching keys."""
    history.restate_prices(args.open_store(), args.table("quote_arrivals"))


@command("delete-quotes", *WRITE_OPTIONS, "--data")
def _delete_quotes(args: Arguments) -> None:
    """Delete stored quotes whose keys match the incoming rows."""
    history.delete_quotes(args.open_store(), args.table("quote_arrivals"))


@command("repair", *WRITE_OPTIONS)
def _repair(args: Arguments) -> None:
    """Restore rows that were quarantined only because of their timestamp format."""
    history.repair_quarantine(args.open_store())


@command("clean", *WRITE_OPTIONS, "--run-id", "--share")
def _clean(args: Arguments) -> None:
    """Retain only the most recent fraction of the history."""
    history.clean_history(args.open_store(), args.run_id, args.share)


@command("replay-timetable", *WRITE_OPTIONS, "--data", "--share")
def _replay_timetable(args: Arguments) -> None:
    """Replay quote inserts and retention cleanups in schedule order."""
    history.replay_timetable(
        args.open_store(), args.table("quote_arrivals"), args.share
    )


@command("apply-markups", *WRITE_OPTIONS, "--data")
def _apply_markups(args: Arguments) -> None:
    """Merge the markup requests."""
    apply_markup_requests(args.open_store(), args.table("markup_requests"))


@command("post-promotions", *WRITE_OPTIONS, "--data")
def _post_promotions(args: Arguments) -> None:
    """Append the posted messages, ignoring toggles."""
    promotions.post_promotions(args.open_store(), args.table("promo_requests"))


@command("toggle-promotions", *WRITE_OPTIONS, "--run-id")
def _toggle_promotions(args: Arguments) -> None:
    """Disable all promotions, or enable them all if none is enabled."""
    promotions.toggle_promotions(args.open_store(), args.run_id)


@command("replay-promotions", *WRITE_OPTIONS, "--data")
def _replay_promotions(args: Arguments) -> None:
    """Apply the pending posts and toggles in order."""
    promotions.replay_promotion_requests(
        args.open_store(), args.table("promo_requests")
    )


@command("refresh", *WRITE_OPTIONS, "--data", "--out", "--run-id", "--share")
def _refresh(args: Arguments) -> None:
    """Load polls, apply corrections, retention and markup requests, and publish both boards."""
    polls = args.table("feed_polls")
    requests = args.table("markup_requests")
    refresh(args.open_store(), polls, requests, args.out, args.run_id, args.share)


@command("publish", "view", "--store", "--out", "--now")
def _publish(args: Arguments) -> None:
    """Publish a board or listing from a store as JSON."""
    publish.publish_view(
        args.open_store(), args.view, args.out, args.now or datetime.now(UTC)
    )


@command(
    "stream",
    "job",
    *WRITE_OPTIONS,
    "--inbox",
    "--every",
    "--drain",
    "--max-files",
    "--grace",
)
def _stream(args: Arguments) -> None:
    """Run a streaming job every two minutes, or until its inbox is drained."""
    job = STREAM_JOBS[args.job]
    store = args.open_store()
    query = runner.start(
        job, store, args.inbox, args.interval(), args.max_files, args.grace
    )
    query.awaitTermination()


@command(
    "live",
    *WRITE_OPTIONS,
    "--inbox",
    "--requests",
    "--out",
    "--every",
    "--drain",
    "--grace",
)
def _live(args: Arguments) -> None:
    """Stream polls and markup requests, and publish both boards after each batch."""
    directories = (args.inbox, args.requests, args.out)
    start_live_boards(
        args.open_store(), *directories, args.interval(), args.grace
    ).awaitTermination()


@command("compact", "--store", "--file-rows")
def _compact(args: Arguments) -> None:
    """Compact the small files in every table."""
    store = args.open_store()
    for table in (*tables.BATCH_TABLES, *STREAM_TABLES):
        upkeep.compact(store, table, args.file_rows)


@command("list-expired", "--store", "--grace")
def _list_expired(args: Arguments) -> None:
    """Print expired store paths that readers no longer need and that are safe to delete."""
    for path in upkeep.list_expired_paths(args.open_store(), args.grace):
        print(path)


@command("sync-database", "--data", *DATABASE_OPTIONS)
def _sync_database(args: Arguments) -> None:
    """Insert historical and incoming quotes into a relational database, skipping existing keys."""
    sync_database(
        args.open_database(), args.table("quote_history"), args.table("quote_arrivals")
    )


@command("mirror-database", "--store", *DATABASE_OPTIONS)
def _mirror_database(args: Arguments) -> None:
    """Mirror a store's history, markups and promotions to a relational database."""
    mirror_store(args.open_store(), args.open_database())


@command("query", "name", "--data", "--save")
def _query(args: Arguments) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = get_all_queries()[args.name](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


@command("list-queries")
def _list_queries(_: Arguments) -> None:
    """Print the name and description of each predefined query."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rateboard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv, Arguments())
    args.run(args)
