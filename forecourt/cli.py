"""Command-line interface. Each command runs one job and reports success through its exit status."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.timestamps import as_utc
from forecourt.jobs import JOBS, JOBS_BY_TOPIC, get_job_summary
from forecourt.plans import setup
from forecourt.plans.exports import export_fact, write_drops
from forecourt.plans.loads import LoadReport
from forecourt.plans.merges import merge_listing_updates, merge_weather_updates
from forecourt.plans.models import ModelBuild, register_tables_and_views, rebuild_models
from forecourt.plans.recovery import recover_inbox
from forecourt.plans.refresh import (
    DropFolders,
    ResponseSource,
    load_feeds,
    refresh_warehouse,
)
from forecourt.plans.upkeep import update_models
from forecourt.reports import dashboard
from forecourt.schemas import DATASET_TABLES
from forecourt.session import build_session
from forecourt.sources.database import Database
from forecourt.sources.defaults import create_default_table
from forecourt.sources.storage import get_table_path
from forecourt.sources.synthetic import ID_PREFIXES, synthetic_listings
from forecourt.sources.warehouse import FACT_TABLE_NAME, Warehouse
from forecourt.sources.weather_service import FORECAST_URL, WeatherService
from forecourt.streaming import watcher

Arguments = argparse.Namespace

_DASHBOARD_VIEWS = {
    "locations": lambda fact, _: dashboard.location_choices(fact),
    "feed": lambda fact, locations: dashboard.build_fact_feed(
        dashboard.filter_by_locations(fact, locations)
    ),
    "latest": dashboard.latest_rows,
    "chart": dashboard.price_chart,
    "points": dashboard.price_points,
}


def _read_table(spark: SparkSession, table: str, path: str | None) -> DataFrame:
    """Read Parquet, or JSON Lines for a `.json` path. Return the default rows if `path` is None."""
    if path is None:
        return create_default_table(spark, table)
    reader = spark.read.schema(DATASET_TABLES[table])
    return (
        reader.json(path, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )


def _drop_folders(warehouse: Warehouse, args: Arguments) -> DropFolders | None:
    archive = args.archive or f"{warehouse.root}/archive"
    return DropFolders(args.inbox, archive) if args.inbox else None


def _response_source(warehouse: Warehouse, args: Arguments) -> ResponseSource | None:
    if args.responses:
        return lambda _: _read_table(
            warehouse.spark, "weather_payloads", args.responses
        )
    if args.fetch or args.locations:
        service = WeatherService(args.weather_url)
        path = args.locations or get_table_path(warehouse.root, "weather_locations")
        locations = _read_table(warehouse.spark, "weather_locations", path)
        return lambda run_ts: service.fetch(
            locations, f"{warehouse.root}/responses", run_ts
        )
    return None


def _report_results(
    loads: Sequence[LoadReport] = (), models: ModelBuild | None = None
) -> bool:
    """Print one JSON line per step and return whether all steps succeeded."""
    steps = [{**asdict(load), "succeeded": load.succeeded} for load in loads]
    if models:
        steps.append(
            {"failed_checks": models.failed_checks, "succeeded": models.passed}
        )
    for step in steps:
        print(json.dumps(step, default=str))
    return all(step["succeeded"] for step in steps)


def _output_results(df: DataFrame, args: Arguments) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return True


def _read_fact(spark: SparkSession, args: Arguments) -> DataFrame:
    fact = Warehouse(spark, args.warehouse).fact
    if not fact.exists():
        raise SystemExit(
            f"{args.warehouse} holds no fact yet. Run `refresh` or `models` first."
        )
    return fact.read()


def _database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit("Set FORECOURT_JDBC_URL or PGHOST to name the database.")
    return database


def _init(spark: SparkSession, args: Arguments) -> bool:
    """Create a warehouse with its locations and vehicle catalogue, preserving existing data."""
    setup.initialise(
        Warehouse(spark, args.warehouse, args.name),
        _read_table(spark, "weather_locations", args.locations),
        _read_table(spark, "vehicle_catalogue", args.catalogue),
    )
    return True


def _import(spark: SparkSession, args: Arguments) -> bool:
    """Import the raw tables from the database specified by FORECOURT_JDBC_URL or PGHOST."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.import_raw_tables(
        warehouse, _database(), args.listings_table, args.weather_table
    )
    return True


def _load(spark: SparkSession, args: Arguments) -> bool:
    """Load inbox files, weather data or both into the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = _drop_folders(warehouse, args), _response_source(warehouse, args)
    return _report_results(load_feeds(warehouse, *feeds, args.run_ts))


def _merge(spark: SparkSession, args: Arguments) -> bool:
    """Merge backlogs of typed records into the raw tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_raw_tables()
    if args.listings:
        merge_listing_updates(
            warehouse, _read_table(spark, "listing_updates", args.listings)
        )
    if args.weather:
        merge_weather_updates(
            warehouse, _read_table(spark, "weather_updates", args.weather)
        )
    warehouse.fold_changes()
    return True


def _recover(spark: SparkSession, args: Arguments) -> bool:
    """Quarantine invalid inbox files and load the rest without overwriting newer data."""
    warehouse = Warehouse(spark, args.warehouse)
    return _output_results(
        recover_inbox(warehouse, _drop_folders(warehouse, args)), args
    )


def _publish(spark: SparkSession, args: Arguments) -> bool:
    """Register the raw tables, staging views and fact table, and print the catalog schema name."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    warehouse.create_raw_tables()
    register_tables_and_views(warehouse)
    print(warehouse.namespace.name)
    return True


def _models(spark: SparkSession, args: Arguments) -> bool:
    """Validate the staged rows and publish the fact table without loading new data."""
    build = update_models if args.incremental else rebuild_models
    warehouse = Warehouse(spark, args.warehouse)
    passed = _report_results(models=build(warehouse))
    warehouse.fold_changes()
    return passed


def _refresh(spark: SparkSession, args: Arguments) -> bool:
    """Load both feeds and, if both succeed, publish the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = _drop_folders(warehouse, args), _response_source(warehouse, args)
    result = refresh_warehouse(warehouse, *feeds, args.run_ts, args.incremental)
    return _report_results(result.loads, result.models)


def _watch(spark: SparkSession, args: Arguments) -> bool:
    """Refresh the warehouse whenever CSV files arrive in the inbox."""
    warehouse = Warehouse(spark, args.warehouse)
    folders = _drop_folders(warehouse, args)
    source = _response_source(warehouse, args)

    def load_responses(runs: DataFrame) -> DataFrame:
        responses = source(as_utc(None))
        return (
            watcher.make_saved_response_loader(responses)(runs)
            if args.responses
            else responses
        )

    if args.drain:
        watcher.drain_inbox(warehouse, folders, load_responses)
    else:
        watcher.watch_inbox(
            warehouse, folders, load_responses, args.poll_seconds
        ).awaitTermination()
    return True


def _compact(spark: SparkSession, args: Arguments) -> bool:
    """Compact each table's change sets into a single snapshot bucketed by key."""
    for table in Warehouse(spark, args.warehouse).main_tables:
        table.compact()
    return True


def _unused(spark: SparkSession, args: Arguments) -> bool:
    """List the data folders that are safe to delete while no job is running. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)
    return True


def _run(spark: SparkSession, args: Arguments) -> bool:
    """Run a report, audit, model or replay on a dataset or warehouse without modifying it."""
    return _output_results(JOBS[args.job](spark, args.data), args)


def _format_job_list() -> str:
    sections = (
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__}\n      {get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    return "\n\n".join(sections)


def _dashboard(spark: SparkSession, args: Arguments) -> bool:
    """Show or write a dashboard view of the stored fact table."""
    return _output_results(
        _DASHBOARD_VIEWS[args.view](_read_fact(spark, args), args.pick), args
    )


def _sql(spark: SparkSession, args: Arguments) -> bool:
    """Run Spark SQL on the staging views, the fact table or the tables in the <name>_raw schema."""
    warehouse = Warehouse(spark, args.warehouse)
    register_tables_and_views(warehouse)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(warehouse.namespace.name)
    return _output_results(session.sql(args.query), args)


def _export(spark: SparkSession, args: Arguments) -> bool:
    """Export the fact table to the database specified by FORECOURT_JDBC_URL or PGHOST."""
    export_fact(_read_fact(spark, args), _database(), args.table)
    return True


def _generate(spark: SparkSession, args: Arguments) -> bool:
    """Write synthetic listings to an inbox as a CSV drop named with the --clock timestamp."""
    run_ts = as_utc(args.clock).replace(microsecond=0)
    listings = synthetic_listings(
        _read_table(spark, "vehicle_catalogue", args.catalogue),
        _read_table(spark, "weather_locations", args.locations),
        args.rows,
        int(run_ts.timestamp()) if args.seed is None else args.seed,
        run_ts,
        args.id_prefixes,
    )
    print(
        json.dumps(
            {
                "rows": args.rows,
                "files": write_drops(listings, args.inbox, F.lit(run_ts)),
            }
        )
    )
    return True


def _add_inbox_args(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--inbox", required=required, help="folder in which CSV drops arrive"
    )
    parser.add_argument(
        "--archive", help="folder for loaded drops (default: in the warehouse)"
    )


def _add_feed_args(parser: argparse.ArgumentParser, required: bool) -> None:
    _add_inbox_args(parser, required)
    weather = parser.add_mutually_exclusive_group(required=required)
    weather.add_argument(
        "--fetch", action="store_true", help="for the places that `init` stored"
    )
    weather.add_argument(
        "--locations", help="table of other places whose weather is fetched"
    )
    weather.add_argument(
        "--responses", help="table of saved responses, in place of fetching"
    )
    parser.add_argument(
        "--weather-url", default=FORECAST_URL, help="the forecast endpoint"
    )


def _add_market_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--locations", help="table of places (default: three Swedish cities)"
    )
    parser.add_argument(
        "--catalogue", help="table of makes, models and prices (default: five)"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder that gets the whole result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if needs_warehouse:
            command.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        return command

    init = add_command("init", _init)
    publish = add_command("publish", _publish)
    _add_market_args(init)
    for command in (init, publish):
        command.add_argument("--name", help="the warehouse's schema in the catalogue")

    load = add_command("load", _load)
    refresh = add_command("refresh", _refresh)
    models = add_command("models", _models)
    _add_feed_args(load, required=False)
    _add_feed_args(refresh, required=True)
    for command in (load, refresh):
        command.add_argument(
            "--run-ts", type=datetime.fromisoformat, help="default: now"
        )
    for command in (refresh, models):
        command.add_argument(
            "--incremental", action="store_true", help="write only what changed"
        )

    recover = add_command("recover", _recover)
    _add_inbox_args(recover, required=True)
    _add_output_args(recover)

    watch = add_command("watch", _watch)
    _add_feed_args(watch, required=True)
    watch.add_argument("--poll-seconds", type=float, default=watcher.POLL_SECONDS)
    watch.add_argument(
        "--drain", action="store_true", help="stop once the inbox is empty"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("--listings", help="table of listing records")
    merge.add_argument("--weather", help="table of weather readings")

    add_command("compact", _compact)
    add_command("unused", _unused).add_argument(
        "--keep", type=int, default=2, help="versions per table"
    )

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument("view", choices=_DASHBOARD_VIEWS)
    dashboard_parser.add_argument(
        "--pick", nargs="*", metavar="LOCATION", help="default: all locations"
    )
    _add_output_args(dashboard_parser)

    sql = add_command("sql", _sql)
    sql.add_argument("query")
    _add_output_args(sql)

    run = add_command("run", _run, needs_warehouse=False)
    run.formatter_class, run.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_job_list(),
    )
    run.add_argument("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    run.add_argument("--data", required=True, help="folder of a dataset or a warehouse")
    _add_output_args(run)

    add_command("export", _export).add_argument("--table", default=FACT_TABLE_NAME)

    import_parser = add_command("import", _import)
    import_parser.add_argument("--listings-table", default=setup.DATABASE_LISTINGS)
    import_parser.add_argument("--weather-table", default=setup.DATABASE_WEATHER)

    generate = add_command("generate", _generate, needs_warehouse=False)
    generate.add_argument("--inbox", required=True)
    _add_market_args(generate)
    generate.add_argument(
        "--id-prefixes", nargs="+", default=ID_PREFIXES, metavar="PREFIX"
    )
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, help="default: taken from the clock")
    generate.add_argument("--clock", type=datetime.fromisoformat, help="default: now")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a load or a check failed."""
    args = _build_parser().parse_args(argv)
    return 0 if args.run(build_session(), args) else 1
