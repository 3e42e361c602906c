"""Subcommand handlers. The CLI prints any DataFrame that a handler returns."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame

from kerbflow import schemas
from kerbflow.cli import catalog
from kerbflow.forecasting.baselines import evaluate_naive_baselines
from kerbflow.forecasting.holdout import error_summary
from kerbflow.forecasting.models import feature_importances
from kerbflow.forecasting.registry import ModelRegistry
from kerbflow.operators import ride_lines
from kerbflow.plans import load, publish, training, upkeep
from kerbflow.plans.daily import load_and_retrain
from kerbflow.plans.fallback import resolve_ride_source
from kerbflow.plans.rollup import rebuild_hourly_demand, refresh_hourly_demand
from kerbflow.sources import exports
from kerbflow.sources.database import JDBC_URL_CONF, get_configured_database
from kerbflow.sources.dataset import read_parquet_stream
from kerbflow.sources.ride_files import read_lines, read_lines_stream
from kerbflow.sources.store import RideStore
from kerbflow.sources.table import Table

log = logging.getLogger(__name__)

REPORT_OPTIONS = ("city", "days", "as_of", "top_n", "limit", "week_start", "half_even")

# Columns required by the streaming jobs that read historical rides.
HISTORY_COLUMNS = ("ride_id", "city", "request_ts", "final_fare", "ride_status")

# Sentinel for an explicit "no limit", as opposed to an unset option that uses the report's default.
UNLIMITED = object()


def _registry_path(store: RideStore, args: Namespace) -> str:
    return args.models or f"{store.path}/forecasters"


def run_init(store: RideStore, args: Namespace) -> None:
    """Create the store's tables, either empty or seeded from existing Parquet data."""
    store.create(rides=args.rides, drivers=args.drivers, riders=args.riders)
    refresh_hourly_demand(store)


def run_check(store: RideStore, args: Namespace) -> DataFrame:
    """Report schema drift and invalid line counts per ride file without loading any data."""
    lines = read_lines(store.spark, args.input)
    counts = ride_lines.count_lines_per_file(
        lines, ride_lines.validate_lines(lines)
    ).drop("data_lines")
    return (
        ride_lines.detect_schema_drift(lines)
        .join(counts, "file_name")
        .orderBy("file_name")
    )


def run_load(store: RideStore, args: Namespace) -> DataFrame:
    """Load ride files, quarantining invalid lines or, with --strict, rejecting invalid files."""
    if not args.strict:
        folders_before = store.folders()
        load.load_ride_files(store.spark, args.input, store.path)
        return store.growth_since(folders_before)
    outcomes = load.load_whole_files(store, read_lines(store.spark, args.input))
    refresh_hourly_demand(store)
    return outcomes.orderBy("file_name")


def run_database(store: RideStore, args: Namespace) -> None:
    """Import or export missing rows between the store and spark.kerbflow.jdbc.url."""
    database = get_configured_database(store.spark)
    if database is None:
        raise SystemExit(f"{JDBC_URL_CONF} is not set")
    if args.direction == "import":
        load.load_tables(store, *(table.read() for table in database.tables))
    else:
        database.write(store.riders.read(), store.drivers.read(), store.rides.read())


def run_correct(store: RideStore, args: Namespace) -> DataFrame:
    """Merge a Parquet table of corrections into the rides table and refresh the rollup."""
    updates = store.spark.read.schema(schemas.RIDE_UPDATES).parquet(args.input)
    outcomes = upkeep.apply_corrections(store, updates)
    refresh_hourly_demand(store)
    return outcomes.groupBy("outcome").count()


def run_refresh(store: RideStore, args: Namespace) -> None:
    """Refresh the hourly rollup incrementally, or rebuild it with --full."""
    (rebuild_hourly_demand if args.full else refresh_hourly_demand)(store)


def run_rate_drivers(store: RideStore, args: Namespace) -> DataFrame:
    """Update the drivers' ratings and active flags from their rides."""
    drivers = upkeep.refresh_driver_ratings(
        store.drivers, store.rides.read(), as_of=args.as_of
    )
    return drivers.groupBy("changed").count()


def run_report(store: RideStore, args: Namespace) -> DataFrame | None:
    """Run a report against the database if configured, falling back to the store, then --files."""
    spark = store.spark
    source = resolve_ride_source(
        spark, store.path, args.files, get_configured_database(spark)
    )
    log.info("Answering from the %s source", source.name)

    def read_cities() -> DataFrame:
        if args.cities is None:
            raise SystemExit(f"{args.name} needs --cities")
        return spark.read.schema(schemas.CITIES).parquet(args.cities)

    input_loaders = {
        "rides": lambda: source.rides,
        "drivers": lambda: source.drivers,
        "riders": lambda: source.riders,
        "cities": read_cities,
    }
    provided = {
        name: vars(args)[name]
        for name in REPORT_OPTIONS
        if vars(args)[name] is not None
    }
    options = {
        name: None if value is UNLIMITED else value for name, value in provided.items()
    }
    report = catalog.run_job(catalog.REPORTS[args.name], input_loaders, **options)
    if args.output is None:
        return report
    log.info("Wrote %s", exports.write_json(report, args.output, args.name))
    return None


def run_sql(store: RideStore, args: Namespace) -> DataFrame:
    """Run Spark SQL over rides, drivers, riders and hourly_demand."""
    return store.sql(args.statement, **dict(pair.split("=", 1) for pair in args.value))


def run_export(store: RideStore, args: Namespace) -> None:
    """Export rides as CSV, or the served reports or dashboard panels as JSON."""
    if args.city is not None and args.what != "reports":
        raise SystemExit("only the reports can be exported for one --city")
    rides = store.rides.read()
    if args.what == "rides":
        exports.write_ride_csv(rides, args.output)
    elif args.what == "reports":
        publish.export_reports(
            rides, store.drivers.read(), args.output, args.city, args.as_of
        )
    else:
        publish.export_dashboard(rides, store.drivers.read(), args.output, args.as_of)


def run_train(store: RideStore, args: Namespace) -> DataFrame:
    """Train, save and log one forecasting model per city."""
    hourly = store.hourly_demand.read()
    registry = ModelRegistry(store.spark, _registry_path(store, args))
    if args.tune:
        return training.tune_models(hourly, registry, args.lags).orderBy(
            "city", "candidate"
        )
    return error_summary(training.train_models(hourly, registry, args.lags))


def run_evaluate(store: RideStore, args: Namespace) -> DataFrame:
    """Show the run log, per-city run history, feature importances, baselines or a backtest."""
    hourly = store.hourly_demand.read()
    registry = ModelRegistry(store.spark, _registry_path(store, args))
    match args.what:
        case "runs":
            return registry.runs.read().orderBy(
                ["logged_at", "city"], ascending=[False, True]
            )
        case "history":
            return registry.history(args.lags).orderBy("city", "run")
        case "importances":
            return feature_importances(registry.load(args.lags)).orderBy(
                "city", "position"
            )
        case "baselines":
            return evaluate_naive_baselines(
                training.split_rows(hourly, args.lags)
            ).orderBy("city", "mae")
        case _:
            return training.backtest_forecast(hourly).orderBy("city", "step")


def run_forecast(store: RideStore, args: Namespace) -> DataFrame:
    """Publish an hourly demand forecast using the models trained with --lags clock."""
    registry = ModelRegistry(store.spark, _registry_path(store, args))
    if registry.load("clock").isEmpty():
        raise SystemExit(
            "there is no model to forecast from; run train with --lags clock first"
        )
    hourly = store.hourly_demand.read()
    forecast = training.publish_forecast(
        hourly, registry, args.output, args.city, args.hours
    )
    return forecast.orderBy("city", "step")


def run_daily(store: RideStore, args: Namespace) -> DataFrame:
    """Load the day's files, then retrain every city's model."""
    registry_path = _registry_path(store, args)
    return load_and_retrain(
        store.spark, args.input, store.path, registry_path, args.lags
    )


def run_stream(store: RideStore, args: Namespace) -> None:
    """Run a streaming job on all available input or, with --every, until it is stopped."""
    spark = store.spark
    batch_bytes = args.batch_bytes
    path = f"{store.path}/live/{args.name}"

    def load_history_snapshot() -> DataFrame:
        # Snapshot the rides so a restarted stream sees the same history, even if the store has
        # since ingested the streamed rides.
        rides = store.rides.read().select(*HISTORY_COLUMNS)
        snapshot = Table(spark, f"{path}/_history", rides.schema)
        snapshot.create(rides)
        return snapshot.read()

    input_loaders = {
        "lines": lambda: read_lines_stream(spark, args.input, batch_bytes),
        "feed": lambda: read_parquet_stream(
            spark, args.input, schemas.RIDE_FEED, batch_bytes
        ),
        "updates": lambda: read_parquet_stream(
            spark, args.input, schemas.RIDE_UPDATES, batch_bytes
        ),
        "store": lambda: store,
        "history": load_history_snapshot,
        "drivers": store.drivers.read,
        "path": lambda: path,
    }
    catalog.run_job(catalog.STREAMS[args.name], input_loaders).start(
        args.every
    ).awaitTermination()
