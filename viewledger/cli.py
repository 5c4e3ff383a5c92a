"""Command-line interface to crawl, load, stream, query and maintain a store."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from viewledger.operators.calls import (
    build_catalog_calls,
    build_seed_calls,
    page_size_params,
)
from viewledger.plans import catalog_load, daily_load, refresh, status, sync
from viewledger.plans.crawl import Crawler, drain_queue, new_run_id
from viewledger.plans.database_import import import_history
from viewledger.plans.loose_bodies import LOOSE_BODIES, gather_bodies
from viewledger.queries import all_queries
from viewledger.schemas import ACCOUNTS, RESPONSES, STATS_PHOTOS, STORED_TABLES
from viewledger.session import build_session
from viewledger.sources.database import Database
from viewledger.sources.files import SharedPath
from viewledger.sources.landing import read_responses
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher, create_live_fetcher
from viewledger.sources.store import Buckets, Store
from viewledger.sources.tables import (
    get_export_path,
    has_table,
    import_tables,
    read_table,
)
from viewledger.streaming import live, load, monitors

_log = logging.getLogger(__name__)

Arguments = argparse.Namespace
_TABLES = (*STORED_TABLES, LOOSE_BODIES, *live.TABLES, *load.TABLES, *monitors.TABLES)


def _import(store: Store, args: Arguments) -> None:
    """Initialize a store from a folder of Parquet table exports."""
    available_specs = [
        spec for spec in STORED_TABLES if has_table(store.spark, args.source, spec)
    ]
    if not available_specs:
        raise SystemExit(f"no tables in {args.source}")
    import_tables(_get_or_create_store(store, args), args.source, available_specs)
    print("imported", *(spec.name for spec in available_specs))


def _import_database(store: Store, args: Arguments) -> None:
    """Import photo facts, referrers and the load log from a SQL database and verify row counts."""
    row_counts = import_history(
        _build_database(args),
        _get_or_create_store(store, args),
        connections=args.connections,
    )
    row_counts.groupBy("table_name").sum("source_rows", "stored_rows").show()


def _gather(store: Store, args: Arguments) -> None:
    """Ingest a folder of raw API responses, one per file, into the loose_bodies table."""
    print(gather_bodies(args.folder, store[LOOSE_BODIES]), "files gathered")


def _add_accounts(store: Store, args: Arguments) -> None:
    """Add accounts from a folder of Parquet exports, skipping those already in the store."""
    accounts = read_table(store.spark, args.source, ACCOUNTS).dropDuplicates(["userid"])
    print(
        store[ACCOUNTS].append_new(accounts, ["userid"]).rows_written, "accounts added"
    )


def _bootstrap_log(store: Store, _: Arguments) -> None:
    """Create the load log from the photo facts that are already stored."""
    status.bootstrap_status(store, store[STATS_PHOTOS].read())


def _crawl(store: Store, args: Arguments) -> None:
    """Fetch pending days, photo catalogues or queued requests into the landing folder."""
    with Scratch(store.spark) as scratch:
        crawler = Crawler(
            _build_fetcher(args),
            args.landing,
            args.run_id,
            scratch,
            page_size_params(),
            args.calls_per_landing,
        )
        if args.what == "days":
            pending_slices = status.get_slices_to_load(store, _today(args))
            crawler.crawl(build_seed_calls(pending_slices)).groupBy(
                "whole"
            ).count().show()
        elif args.what == "catalog":
            accounts = status.require_accounts_table(store).read()
            crawler.crawl(build_catalog_calls(accounts)).groupBy("whole").count().show()
        else:
            drain_queue(store, crawler).groupBy("good").count().show()


def _sync(store: Store, args: Arguments) -> None:
    """Fetch pending days or photo catalogues and load those that were fetched completely."""
    run_options = {"run_id": args.run_id, "calls_per_landing": args.calls_per_landing}
    if args.what == "days":
        days = sync.sync_days(
            _build_fetcher(args), args.landing, store, _today(args), **run_options
        )
        days.groupBy("stats_state").count().show()
    else:
        accounts = sync.sync_catalog(
            _build_fetcher(args), args.landing, store, **run_options
        )
        accounts.groupBy("whole").count().show()


def _load(store: Store, args: Arguments) -> None:
    """Load landed pages: pending days, everything since the last live day, or the catalogue."""
    responses = read_responses(store.spark, args.landing, args.landing_format)
    if args.from_run is not None:
        responses = responses.where(responses["run_id"] >= args.from_run)
    if args.what == "days":
        days = daily_load.load_pending(responses, store, _today(args))
        days.groupBy("stats_state").count().show()
    elif args.what == "from-live":
        days = refresh.refresh_from_live(responses, store, _today(args))
        days.groupBy("stats_state").count().show()
    elif args.what == "catalog":
        print(catalog_load.load_catalog(responses, store).count(), "accounts replaced")
    else:
        catalog_load.merge_recent_updates(responses, store).groupBy(
            "action"
        ).count().show()


def _stream(store: Store, args: Arguments) -> None:
    """Follow the landing folder, or for sync-progress a folder of load log rows."""
    clock = partial(_today, args)
    start_stream = {
        "load": partial(load.follow_load, clock=clock),
        "sync-progress": partial(monitors.follow_sync_progress, clock=clock),
        "fetch-health": monitors.follow_fetch_health,
        "totals": live.follow_live_totals,
        "leaderboard": live.follow_leaderboard,
        "new-faves": live.follow_new_faves,
    }[args.what]
    checkpoint_dir = args.checkpoint or f"{store.path}/_checkpoints/{args.what}"
    source_dir = args.log_folder if args.what == "sync-progress" else args.landing
    if source_dir is None:
        raise SystemExit("sync-progress needs --log-folder")
    start_stream(store, source_dir, checkpoint_dir, every=args.every).awaitTermination()


def _query(store: Store, args: Arguments) -> None:
    """Run a predefined query."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"no query is called {args.name}; see 'viewledger queries'")
    defaults = _get_query_defaults(query)
    query_kwargs = {"today": _today(args)} if "today" in defaults else {}
    for setting in args.settings:
        name, _, text = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{args.name} takes: {', '.join(defaults) or 'no settings'}"
            )
        try:
            query_kwargs[name] = _parse_query_argument(defaults[name], text)
        except ValueError as error:
            raise SystemExit(f"{name}: {error}") from None
    _write_or_show(query(store.spark, store.path, **query_kwargs), args)


def _sql(store: Store, args: Arguments) -> None:
    """Run a Spark SQL statement, registering the tables it references as temporary views."""
    for spec in (RESPONSES, *_TABLES):
        if spec.name in args.statement.lower() and has_table(
            store.spark, store.path, spec
        ):
            read_table(store.spark, store.path, spec).createOrReplaceTempView(spec.name)
    _write_or_show(store.spark.sql(args.statement), args)


def _export(store: Store, args: Arguments) -> None:
    """Append a table's rows, optionally filtered, to a SQL database."""
    spec = next(spec for spec in _TABLES if spec.name == args.table)
    df = read_table(store.spark, store.path, spec).where(args.where)
    _build_database(args).append(df, args.into or spec.name, args.connections)


def _compact(store: Store, _: Arguments) -> None:
    """Compact small files, then print the folders no longer referenced by any table."""
    for spec in _TABLES:
        store[spec].compact()
        for folder in store[spec].unused_folders():
            print(folder)


def _get_or_create_store(store: Store, args: Arguments) -> Store:
    """Return the store if it is initialized, otherwise create it with the requested bucket counts."""
    if store.is_started():
        return store
    return Store.create(
        store.spark, store.path, Buckets(args.buckets, args.daily_buckets)
    )


def _build_fetcher(args: Arguments) -> Fetcher:
    _log.info("to resume this run after a stop, pass --run-id %d", args.run_id)
    return create_live_fetcher(
        pkgutil.resolve_name(args.client), args.connections, args.rate
    )


def _build_database(args: Arguments) -> Database:
    return Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )


def _today(args: Arguments) -> date:
    return args.today or datetime.now(timezone.utc).date()


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the defaults of the query parameters that can be set from the command line."""

    def is_supported_type(value: object) -> bool:
        is_str_tuple = isinstance(value, tuple) and all(
            isinstance(item, str) for item in value
        )
        return is_str_tuple or isinstance(value, (str, int, float, date))

    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if is_supported_type(param.default)
    }


def _describe(query: Callable[..., DataFrame]) -> str:
    return f"{query.__name__}({', '.join(_get_query_defaults(query))}): {query.__doc__.splitlines()[0]}"


def _parse_query_argument(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return text.split(",")
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("viewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )

    date_options = argparse.ArgumentParser(add_help=False)
    date_options.add_argument(
        "--today", type=date.fromisoformat, help="default: the date in UTC"
    )
    landing_options = argparse.ArgumentParser(add_help=False, parents=[date_options])
    landing_options.add_argument(
        "--landing", help="default: responses.parquet in the store"
    )
    fetch_options = argparse.ArgumentParser(add_help=False, parents=[landing_options])
    fetch_options.add_argument(
        "--client", required=True, help="module:function that opens a client"
    )
    fetch_options.add_argument("--run-id", type=int, default=new_run_id())
    fetch_options.add_argument("--connections", type=int, default=8)
    fetch_options.add_argument(
        "--rate", type=float, default=1.0, help="calls per second in all"
    )
    fetch_options.add_argument("--calls-per-landing", type=int, default=100_000)
    bucket_options = argparse.ArgumentParser(add_help=False)
    bucket_options.add_argument(
        "--buckets", type=int, default=Buckets.undated, help="per undated table"
    )
    bucket_options.add_argument(
        "--daily-buckets", type=int, default=Buckets.daily, help="per day"
    )
    jdbc_options = argparse.ArgumentParser(add_help=False)
    jdbc_options.add_argument(
        "--properties", type=Path, help="a JSON file of connection properties"
    )
    jdbc_options.add_argument("--connections", type=int, default=8)
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )

    def add_command(
        name: str,
        handler: Callable[[Store, Arguments], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("store", help="the folder of the tables")
        subparser.set_defaults(run=handler, landing=None)
        return subparser

    add_command("import", _import, bucket_options).add_argument("source")
    import_db_parser = add_command(
        "import-database", _import_database, bucket_options, jdbc_options
    )
    import_db_parser.add_argument("url", help="a JDBC URL")
    add_command("gather", _gather).add_argument("folder")
    add_command("add-accounts", _add_accounts).add_argument("source")
    add_command("bootstrap-log", _bootstrap_log)

    add_command("crawl", _crawl, fetch_options).add_argument(
        "what", choices=["days", "catalog", "requests"]
    )
    add_command("sync", _sync, fetch_options).add_argument(
        "what", choices=["days", "catalog"]
    )

    load_parser = add_command("load", _load, landing_options)
    load_parser.add_argument(
        "what", choices=["days", "from-live", "catalog", "updates"]
    )
    load_parser.add_argument(
        "--landing-format", choices=["parquet", "json"], default="parquet"
    )
    load_parser.add_argument(
        "--from-run", type=int, help="ignore the pages of earlier runs"
    )

    stream_parser = add_command("stream", _stream, landing_options)
    stream_names = [
        "load",
        "sync-progress",
        "fetch-health",
        "totals",
        "leaderboard",
        "new-faves",
    ]
    stream_parser.add_argument("what", choices=stream_names)
    stream_parser.add_argument(
        "--log-folder", help="where load log rows arrive, for sync-progress"
    )
    stream_parser.add_argument("--checkpoint", help="default: a folder in the store")
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )

    query_parser = add_command("query", _query, date_options, output_options)
    query_parser.add_argument("name")
    query_parser.add_argument("settings", nargs="*", metavar="setting=value")
    add_command("sql", _sql, output_options).add_argument("statement")
    add_command("compact", _compact)

    export_parser = add_command("export", _export, jdbc_options)
    export_parser.add_argument(
        "table", choices=[spec.name for spec in _TABLES], metavar="table"
    )
    export_parser.add_argument("url", help="a JDBC URL")
    export_parser.add_argument(
        "--into", help="the table in the database; default: the same name"
    )
    export_parser.add_argument("--where", default="true", help="a Spark SQL condition")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print("\n".join(_describe(query) for _, query in sorted(all_queries().items())))
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.landing = args.landing or get_export_path(args.store, RESPONSES)
    spark = build_session()
    if (
        args.run not in (_import, _import_database)
        and not SharedPath(spark, args.store).exists()
    ):
        raise SystemExit(
            f"{args.store} does not exist; start a store with 'viewledger import'"
        )
    try:
        args.run(Store(spark, args.store), args)
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from None
