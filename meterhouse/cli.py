"""Run the warehouse's jobs and queries.

The exit status is 1 if a dataset could not be loaded or a quality check failed. Secrets are read
from the environment, never from arguments: METERHOUSE_API_TOKEN and METERHOUSE_DB_PASSWORD.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterhouse.catalog import QUERIES
from meterhouse.models import training
from meterhouse.models.forecast import store_forecast
from meterhouse.models.trip_models import TRIP_MODELS
from meterhouse.operators.cursors import LOOKBACK
from meterhouse.plans import (
    archive,
    dashboards,
    exchange,
    ingest,
    nightly,
    rebuild,
    setup,
    upsert,
)
from meterhouse.quality import deliveries, tables
from meterhouse.schemas import FACT, STAGING, INGESTION_STATE, WAREHOUSE_TABLES
from meterhouse.session import session_builder
from meterhouse.sources.database import Database
from meterhouse.sources.feed import FeedTable, TripSource
from meterhouse.sources.open_data import OpenDataService
from meterhouse.sources.paged import PagedSource
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.jobs import STREAM_JOBS
from meterhouse.streaming.running import read_folder_stream

TOKEN_ENV_VAR = "METERHOUSE_API_TOKEN"
PASSWORD_ENV_VAR = "METERHOUSE_DB_PASSWORD"

_TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "domain", None) and not args.datasets:
        parser.error("--domain needs at least one --dataset")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    failed = args.run(args)
    return 1 if failed else 0


def _create_tables(args: Namespace) -> None:
    """Create any missing tables as empty tables."""
    setup.create_tables(_get_warehouse(args))


def _register_parquet(args: Namespace) -> None:
    """Register existing Parquet files as a table's initial data without copying them."""
    _get_warehouse(args).table(_TABLES[args.table]).with_files(args.path).publish()


def _ingest(args: Namespace) -> bool:
    """Incrementally load trips after each dataset's cursor into staging."""
    result = ingest.ingest(
        _get_warehouse(args),
        _build_source(args),
        args.run_time,
        **_get_load_options(args),
    )
    return bool(result.failed_datasets)


def _nightly(args: Namespace) -> bool:
    """Run the create, ingest, rebuild and count steps in sequence."""
    result = nightly.run_nightly(
        _get_warehouse(args),
        _build_source(args),
        args.run_time,
        args.incremental,
        **_get_load_options(args),
    )
    return bool(result.load.failed_datasets)


def _backfill(args: Namespace) -> None:
    """Backfill a date range without updating the cursors."""
    warehouse = _get_warehouse(args)
    source = _build_source(args)
    ingest.backfill(
        warehouse, source, args.first, args.last, args.run_time, args.datasets
    )


def _upsert(args: Namespace) -> None:
    """Upsert a Parquet batch of flat, string-typed records into staging."""
    job = rebuild.upsert_and_refresh if args.refresh else upsert.upsert_batch
    job(_get_warehouse(args), _read_parquet(args.batch), args.run_time, args.with_hash)


def _validate(args: Namespace) -> bool:
    """Validate a batch and write its violations to the constraint_violations table."""
    violations = deliveries.find_violations(_read_parquet(args.batch))
    report = (
        _get_warehouse(args).draft("constraint_violations", violations).publish().read()
    )
    report.groupBy("rule").count().show()
    return not report.isEmpty()


def _archive_pages(args: Namespace) -> None:
    """Add captured response pages to the raw archive."""
    archive.land_pages(_get_warehouse(args), _read_parquet(args.pages))


def _compact(args: Namespace) -> None:
    """Compact a raw archive's small files into a few files per date."""
    _get_warehouse(args).archive(args.origin).compact()


def _replay(args: Namespace) -> None:
    """Overwrite staging by replaying a raw archive."""
    archive.replay(_get_warehouse(args), args.origin, args.run_time)


def _rebuild(args: Namespace) -> None:
    """Fully rebuild the fact and KPI tables from staging."""
    rebuild.rebuild(_get_warehouse(args), args.run_time, args.merge_spellings)


def _refresh(args: Namespace) -> None:
    """Refresh the fact and KPI tables for the dates that changed in staging."""
    rebuild.refresh(_get_warehouse(args), args.run_time)


def _extend_fact(args: Namespace) -> None:
    """Widen a legacy fact table's schema and insert missing trips from staging."""
    rebuild.extend_fact(_get_warehouse(args))


def _count(args: Namespace) -> None:
    """Show row counts for the fact and daily KPI tables."""
    tables.row_counts(_get_warehouse(args)).show()


def _check(args: Namespace) -> bool:
    """Validate all keys and reconcile the KPI tables with the fact table."""
    warehouse = _get_warehouse(args)
    try:
        tables.require_sound_keys(warehouse, (INGESTION_STATE, STAGING, FACT))
        mismatches = tables.reconcile(warehouse).filter("status <> 'ok'")
    except tables.BrokenKeyError as error:
        print(f"broken keys in {error}")
        return True
    mismatches.orderBy("dt", "mart").show()
    return not mismatches.isEmpty()


def _publish(args: Namespace) -> None:
    """Publish the twelve dashboard datasets from the current fact and KPI tables."""
    job = (
        dashboards.publish_from_kpis
        if args.kpis_only
        else dashboards.publish_from_warehouse
    )
    job(_get_warehouse(args), Warehouse(_spark(), args.output))


def _import_staging(args: Namespace) -> None:
    """Overwrite staging with a database's stg_trips table."""
    exchange.import_staging(_get_warehouse(args), _get_database(args))


def _export_kpis(args: Namespace) -> None:
    """Export the four KPI tables to a database, overwriting the existing ones."""
    exchange.export_kpis(_get_warehouse(args), _get_database(args))


def _stream(args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = STREAM_JOBS[args.job]
    records = read_folder_stream(_spark(), args.folder, job.reads, args.files_per_batch)
    job.start(records, _get_warehouse(args), args.interval).awaitTermination()


def _train(args: Namespace) -> None:
    """Train a model on trips before the cutoff date and report its error on the remaining trips."""
    warehouse = _get_warehouse(args)
    training.train(
        TRIP_MODELS[args.model], warehouse.read(FACT), args.cutoff, warehouse
    )


def _score(args: Namespace) -> None:
    """Score trips on or after a date with a saved model and write them to a new folder."""
    warehouse = _get_warehouse(args)
    trips = warehouse.read(FACT).filter(f"trip_date >= DATE '{args.since}'")
    training.score(TRIP_MODELS[args.model], trips, warehouse).write.parquet(args.output)


def _forecast(args: Namespace) -> None:
    """Write a forecast of hourly pickups per area to the demand_forecast table."""
    warehouse = _get_warehouse(args)
    store_forecast(warehouse.read(FACT), args.first_day, warehouse, args.days)


def _list_unused_folders(args: Namespace) -> None:
    """List data folders no longer referenced by any table or archive."""
    print(*_get_warehouse(args).unused_folders(), sep="\n")


def _list_queries(_args: Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:31}{query.__doc__}")


def _run_query(args: Namespace) -> None:
    """Run a query on a data folder. Queries that only read trips also accept a warehouse path."""
    result = QUERIES[args.name](_spark(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(), args.warehouse)


def _read_parquet(path: str) -> DataFrame:
    return _spark().read.parquet(path)


def _build_source(args: Namespace) -> TripSource:
    if args.feed:
        return FeedTable(_read_parquet(args.feed))
    service = OpenDataService(args.domain, os.environ.get(TOKEN_ENV_VAR))
    return PagedSource(_spark(), service, args.datasets, args.connections)


def _get_load_options(args: Namespace) -> dict:
    return {
        "datasets": args.datasets,
        "lookback": args.lookback,
        "overlap": args.overlap,
    }


def _get_database(args: Namespace) -> Database:
    return Database(
        args.jdbc_url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.connections
    )


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    names = ("warehouse", "run", "source", "cursor", "database")
    parsers = {name: ArgumentParser(add_help=False) for name in names}
    parsers["warehouse"].add_argument("warehouse", help="the warehouse's root folder")
    parsers["run"].add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the time that rows are stamped with (default: now)",
    )
    source_group = parsers["source"].add_mutually_exclusive_group(required=True)
    source_group.add_argument("--domain", help="host name of the open-data service")
    source_group.add_argument("--feed", help="Parquet table of published records")
    parsers["source"].add_argument(
        "--dataset", dest="datasets", action="append", metavar="NAME"
    )
    parsers["cursor"].add_argument(
        "--lookback", type=_parse_days, default=LOOKBACK, metavar="DAYS"
    )
    parsers["cursor"].add_argument(
        "--overlap", type=_parse_days, default="0", metavar="DAYS"
    )
    parsers["database"].add_argument("--jdbc-url", required=True)
    parsers["database"].add_argument("--user")
    for parser in (parsers["source"], parsers["database"]):
        parser.add_argument(
            "--connections", type=int, default=8, help="most open at once"
        )
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, run: Callable[[Namespace], bool | None], *parent_names: str
    ) -> Callable:
        parents = [parent_parsers[parent_name] for parent_name in parent_names]
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add_command("create", _create_tables, "warehouse")
    add_command("ingest", _ingest, "warehouse", "run", "source", "cursor")
    add_command("refresh", _refresh, "warehouse", "run")
    add_command("count", _count, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("extend-fact", _extend_fact, "warehouse")
    add_command("import-staging", _import_staging, "warehouse", "database")
    add_command("export-kpis", _export_kpis, "warehouse", "database")
    add_command("unused-folders", _list_unused_folders, "warehouse")
    add_command("queries", _list_queries)

    add_argument = add_command("rebuild", _rebuild, "warehouse", "run")
    add_argument(
        "--merge-spellings", action="store_true", help="fold payment case and accents"
    )

    add_argument = add_command(
        "nightly", _nightly, "warehouse", "run", "source", "cursor"
    )
    add_argument(
        "--incremental", action="store_true", help="rebuild only the days that changed"
    )

    add_argument = add_command("query", _run_query)
    add_argument("name", choices=QUERIES, metavar="name")
    add_argument("folder")
    add_argument("--output", help="new Parquet folder for the whole result")

    add_argument = add_command("adopt", _register_parquet, "warehouse")
    add_argument("table", choices=_TABLES)
    add_argument("path")

    add_argument = add_command("backfill", _backfill, "warehouse", "run", "source")
    add_argument("first", type=date.fromisoformat)
    add_argument("last", type=date.fromisoformat)

    add_argument = add_command("upsert", _upsert, "warehouse", "run")
    add_argument("batch")
    add_argument(
        "--refresh",
        action="store_true",
        help="also redo the touched days' fact and KPIs",
    )
    add_argument("--with-hash", action="store_true", help="fill source_hash")

    add_argument = add_command("validate", _validate, "warehouse")
    add_argument("batch")

    add_argument = add_command("land-pages", _archive_pages, "warehouse")
    add_argument("pages")

    add_argument = add_command("replay", _replay, "warehouse", "run")
    add_argument("origin", choices=archive.REPLAY_ORDER)

    add_argument = add_command("compact", _compact, "warehouse")
    add_argument("origin", choices=archive.REPLAY_ORDER)

    add_argument = add_command("publish", _publish, "warehouse")
    add_argument("output")
    add_argument(
        "--kpis-only",
        action="store_true",
        help="only the six datasets that need no trips",
    )

    add_argument = add_command("stream", _stream, "warehouse")
    add_argument("job", choices=STREAM_JOBS)
    add_argument("folder")
    add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    add_argument("--files-per-batch", type=int)

    add_argument = add_command("train", _train, "warehouse")
    add_argument("model", choices=TRIP_MODELS)
    add_argument("cutoff", type=date.fromisoformat)

    add_argument = add_command("score", _score, "warehouse")
    add_argument("model", choices=TRIP_MODELS)
    add_argument("since", type=date.fromisoformat)
    add_argument("output")

    add_argument = add_command("forecast", _forecast, "warehouse")
    add_argument("first_day", type=date.fromisoformat)
    add_argument("--days", type=int, default=14)
    return parser
