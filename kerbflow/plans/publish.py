"""Publish reports as JSON records for API and dashboard clients."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators import dashboard
from kerbflow.operators.demand import demand_by_hour
from kerbflow.operators.drivers import driver_performance
from kerbflow.operators.hotspots import demand_hotspots
from kerbflow.operators.revenue import revenue_trend
from kerbflow.operators.surge import surge_analysis
from kerbflow.sources import exports
from kerbflow.support.session import run_concurrently


def build_served_reports(
    rides: DataFrame,
    drivers: DataFrame,
    city: str | None = None,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Build the five reports served to clients, keyed by report name."""
    return {
        "demand_by_hour": demand_by_hour(rides, city, as_of=as_of),
        "surge_analysis": surge_analysis(rides, city),
        "driver_performance": driver_performance(drivers, rides, city),
        "revenue_trend": revenue_trend(rides, city),
        "demand_hotspots": demand_hotspots(rides, city, as_of=as_of),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all reports, adding a ``report`` name column and filling missing columns with null."""
    labelled_dfs = [
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def export_reports(
    rides: DataFrame,
    drivers: DataFrame,
    folder: str,
    city: str | None = None,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Export each served report to its own subfolder and return the written records."""
    spark = rides.sparkSession

    def export(name: str, report: DataFrame) -> DataFrame:
        return exports.read_json(
            spark, exports.write_json(report, folder, name), report.schema
        )

    reports = build_served_reports(rides, drivers, city, as_of)
    exported_dfs = run_concurrently(
        spark, *(partial(export, *item) for item in reports.items())
    )
    return dict(zip(reports, exported_dfs))


def export_by_city(
    panel: DataFrame, folder: str, name: str, city: str | None = None
) -> DataFrame:
    """Export a panel partitioned by city, or only one city, and return the written records."""
    path = exports.write_json_by_city(panel, folder, name, city)
    return exports.read_json_by_city(panel.sparkSession, path, panel.schema, city)


def export_dashboard(
    rides: DataFrame, drivers: DataFrame, folder: str, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Export all four dashboard panels partitioned by city and return the written records."""
    panels = {
        "revenue": dashboard.build_revenue_chart(rides),
        "surge": dashboard.surge_points(rides),
        "drivers": dashboard.build_driver_tab(drivers, rides),
        "hotspots": dashboard.build_pickup_map(rides, as_of=as_of),
    }
    tasks = (
        partial(export_by_city, panel, folder, name) for name, panel in panels.items()
    )
    return dict(zip(panels, run_concurrently(rides.sparkSession, *tasks)))
