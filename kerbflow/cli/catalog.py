"""Catalog of the reports and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable

from kerbflow.operators import (
    audits,
    demand,
    drivers,
    estimates,
    hotspots,
    revenue,
    surge,
)
from kerbflow.operators.cancellation import cancellation_model
from kerbflow.operators.clusters import pickup_clusters
from kerbflow.operators.shifts import driver_shifts
from kerbflow.operators.zones import pickup_zones
from kerbflow.streaming import monitors
from kerbflow.streaming.ingest import feed_ingest, file_ingest
from kerbflow.streaming.revenue import live_revenue_trend
from kerbflow.streaming.shifts import live_shifts


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


REPORTS = _index_by_name(
    demand.operating_cities,
    demand.demand_patterns,
    demand.demand_by_hour,
    demand.daily_demand,
    demand.rush_hours,
    surge.surge_analysis,
    surge.surge_detail,
    surge.high_surge_hours,
    surge.surge_episodes,
    surge.surge_cancel_correlation,
    surge.cancel_rate_by_surge,
    cancellation_model,
    revenue.revenue_trend,
    revenue.completed_revenue_trend,
    revenue.revenue_by_city,
    revenue.revenue_breakdown,
    revenue.platform_kpis,
    drivers.driver_performance,
    drivers.driver_city_performance,
    drivers.rating_histogram,
    drivers.earnings_spread,
    driver_shifts,
    hotspots.demand_hotspots,
    hotspots.hotspot_weekly_change,
    hotspots.trip_flows,
    pickup_clusters,
    pickup_zones,
    audits.orphan_ride_keys,
    audits.double_loaded_rides,
    audits.service_area_audit,
    audits.demand_bands,
    audits.surge_band_audit,
    audits.fare_audit,
    estimates.daily_active_users,
    estimates.earnings_quartiles,
    estimates.ride_quantiles,
)
STREAMS = _index_by_name(
    file_ingest,
    feed_ingest,
    monitors.live_hourly_demand,
    monitors.surge_alerts,
    monitors.live_hotspots,
    monitors.live_scorecard,
    monitors.feed_health,
    monitors.demand_monitor,
    live_shifts,
    live_revenue_trend,
)


def run_job(job: Callable, input_loaders: dict[str, Callable], **options):
    """Call a job, loading only the inputs that match its parameter names."""
    parameters = inspect.signature(job).parameters
    if unknown_options := [name for name in options if name not in parameters]:
        raise SystemExit(
            f"{job.__name__} takes no --{unknown_options[0].replace('_', '-')}"
        )
    return job(
        **{name: input_loaders[name]() for name in parameters if name in input_loaders},
        **options,
    )
