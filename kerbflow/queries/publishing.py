"""Exports for clients, and reports from sources other than the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators import dashboard
from kerbflow.operators.demand import aggregate_by_hour_of_day
from kerbflow.operators.drivers import driver_performance
from kerbflow.operators.revenue import aggregate_daily_revenue
from kerbflow.plans.fallback import resolve_ride_source
from kerbflow.plans.publish import (
    union_reports,
    export_by_city,
    export_reports,
    build_served_reports,
)
from kerbflow.queries import REPORT_TIME
from kerbflow.queries import fragments as sql
from kerbflow.queries.demand import DEMAND_BY_HOUR_SQL
from kerbflow.queries.drivers import DRIVER_PERFORMANCE_SQL, DRIVER_SCORECARD_SQL
from kerbflow.queries.places import DEMAND_HOTSPOTS_SQL, RECENT_CELLS_SQL
from kerbflow.queries.revenue import REVENUE_TREND_SQL
from kerbflow.queries.ride_files import FILE_COLUMNS, DEDUPLICATED_LINES_SQL
from kerbflow.queries.surge import HOURLY_SURGE_SQL, SURGE_ANALYSIS_SQL
from kerbflow.queries.workspace import create_temp_store
from kerbflow.sources import exports
from kerbflow.sources.database import session_database
from kerbflow.sources.dataset import read_table, read_tables, get_table_path
from kerbflow.support.scratch import checkpoint_df, create_scratch_folder

REQUESTED_CITY = "Kelvorra"


def ride_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rides as CSV files in the loader's input format and read them back."""
    rides = read_table(spark, data_dir, "rides")
    path = exports.write_ride_csv(rides, create_scratch_folder(spark, "export"))
    return exports.read_ride_csv(spark, path)


FILE_RIDES_SQL = f"SELECT {FILE_COLUMNS} FROM rides"


def analytics_json_export(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Publish the five served reports as JSON and read them back as a single DataFrame."""
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")
    export_dir = create_scratch_folder(spark, "export")
    return union_reports(export_reports(rides, drivers, export_dir, city, REPORT_TIME))


SERVED_REPORTS_SQL = f"""
SELECT 'demand_by_hour' AS report, * FROM ({DEMAND_BY_HOUR_SQL})
UNION ALL BY NAME SELECT 'surge_analysis' AS report, * FROM ({SURGE_ANALYSIS_SQL})
UNION ALL BY NAME SELECT 'driver_performance' AS report, * FROM ({DRIVER_PERFORMANCE_SQL})
UNION ALL BY NAME SELECT 'revenue_trend' AS report, * FROM ({REVENUE_TREND_SQL})
UNION ALL BY NAME SELECT 'demand_hotspots' AS report, * FROM ({DEMAND_HOTSPOTS_SQL})
"""


def city_report_request(
    spark: SparkSession, data_dir: str, city: str | None = REQUESTED_CITY
) -> DataFrame:
    """Return all five served reports for the requested city as a single DataFrame.

    The city filter is applied before any row limit. Drivers are filtered by home city, and their
    metrics include their rides in all cities.
    """
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")
    return union_reports(build_served_reports(rides, drivers, city, REPORT_TIME))


CITY_REPORTS_SQL = f"""
FROM (
    WITH rides AS (FROM main.rides WHERE city = '{REQUESTED_CITY}') {SERVED_REPORTS_SQL}
) WHERE report <> 'driver_performance'
UNION ALL
FROM (
    WITH drivers AS (FROM main.drivers WHERE city = '{REQUESTED_CITY}') {SERVED_REPORTS_SQL}
) WHERE report = 'driver_performance'
"""


def csv_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue with the store available, with only the CSV files, and with neither."""
    store = create_temp_store(spark, data_dir, "rides")
    csv_path = get_table_path(data_dir, "ride_csv_lines")
    missing_path = f"{store.path}/absent"

    def build_report(store_path: str, files_path: str) -> DataFrame:
        source = resolve_ride_source(spark, store_path, files_path)
        return aggregate_daily_revenue(source.rides).select(
            F.lit(source.name).alias("source"), "*"
        )

    reports = [
        build_report(store.path, csv_path),
        build_report(missing_path, csv_path),
        build_report(missing_path, missing_path),
    ]
    return reduce(DataFrame.union, reports)


REVENUE_BY_SOURCE_SQL = f"""
SELECT source, {sql.DAY} AS day, city, count(*) AS total_rides, {sql.REVENUE} AS revenue
FROM (
    SELECT 'store' AS source, {FILE_COLUMNS} FROM rides
    UNION ALL SELECT 'csv', {FILE_COLUMNS} FROM ({DEDUPLICATED_LINES_SQL})
)
GROUP BY 1, 2, 3
"""


def database_demand_report(
    spark: SparkSession, data_dir: str, city: str | None = None, days: int | None = 30
) -> DataFrame:
    """Append the rides to a database table and query it for recent demand by hour of day."""
    with session_database(spark) as database:
        database.rides.create()
        database.rides.append(read_table(spark, data_dir, "rides"))
        return checkpoint_df(
            aggregate_by_hour_of_day(database.read_rides(city, days, REPORT_TIME))
        )


RECENT_DAY_PROFILE_SQL = f"""
SELECT city, CAST(hour(request_ts) AS INT) AS hour_of_day, count(*) AS total_rides,
    {sql.COMPLETED} AS completed_rides, {sql.CANCELLED} AS cancelled_rides, {sql.REVENUE} AS revenue
FROM rides WHERE request_ts >= {sql.days_before_report(30)} GROUP BY 1, 2
"""


def database_driver_report(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Write riders, drivers and rides to a database and compute driver performance from it."""
    with session_database(spark) as database:
        database.write(*read_tables(spark, data_dir, "riders", "drivers", "rides"))
        tables = database.drivers.read(), database.rides.read()
        return checkpoint_df(driver_performance(*tables, city, top_n))


def client_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's revenue chart and total as JSON."""
    panel = dashboard.build_revenue_chart(read_table(spark, data_dir, "rides"))
    return export_by_city(panel, create_scratch_folder(spark, "dashboard"), "revenue")


REVENUE_CHART_SQL = f"""
SELECT city, day AS date, revenue::DOUBLE AS daily_revenue,
    coalesce(sum(revenue) OVER (PARTITION BY city), 0)::DOUBLE AS total_revenue
FROM ({REVENUE_TREND_SQL})
"""


def client_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mean surge and cancellation rate for each city's latest 500 hours as JSON."""
    panel = dashboard.surge_points(read_table(spark, data_dir, "rides"))
    return export_by_city(panel, create_scratch_folder(spark, "dashboard"), "surge")


SURGE_POINTS_SQL = f"""
SELECT city, hour_bucket, avg_surge::DOUBLE AS surge_multiplier,
    (cancel_rate_pct * 0.01)::DOUBLE AS cancellation_rate
FROM ({HOURLY_SURGE_SQL})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY hour_bucket DESC) <= 500
"""


def client_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 50 drivers by earnings for each home city as JSON."""
    panel = dashboard.build_driver_tab(
        *read_tables(spark, data_dir, "drivers", "rides")
    )
    return export_by_city(panel, create_scratch_folder(spark, "dashboard"), "drivers")


DRIVER_TAB_SQL = f"""
SELECT city, (row_number() OVER earners)::INT AS position, driver_id, avg_rating::DOUBLE AS rating,
    total_earnings::DOUBLE AS earnings, (completion_rate_pct * 0.01)::DOUBLE AS completion_rate
FROM ({DRIVER_SCORECARD_SQL})
WINDOW earners AS (PARTITION BY city ORDER BY total_earnings DESC NULLS LAST, driver_id)
QUALIFY position <= 50
"""


def client_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's 200 busiest pickup cells of the last seven days as JSON."""
    panel = dashboard.build_pickup_map(
        read_table(spark, data_dir, "rides"), as_of=REPORT_TIME
    )
    return export_by_city(panel, create_scratch_folder(spark, "dashboard"), "hotspots")


PICKUP_MAP_SQL = f"""
SELECT city, lat_bucket AS lat, lng_bucket AS lon, demand_count AS demand_weight
FROM ({RECENT_CELLS_SQL})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY demand_count DESC, lat, lon) <= 200
"""
