"""Tests that each query expressible in SQL matches the result of its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.queries import (
    audits,
    demand,
    drivers,
    estimates,
    forecasts,
    live,
    loads,
    places,
    publishing,
    revenue,
    ride_files,
    surge,
    upkeep,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    loads.etl_first_load: loads.FIRST_LOAD_ROLLUP_SQL,
    loads.etl_daily_load: loads.DAILY_LOAD_GROWTH_SQL,
    loads.etl_csv_folder_load: loads.FIRST_LOAD_RIDES_SQL,
    loads.etl_restart: loads.DAILY_LOAD_ROLLUP_SQL,
    loads.etl_strict_load: loads.WHOLE_FILE_OUTCOMES_SQL,
    loads.driver_dimension_merge: loads.MERGED_DRIVERS_SQL,
    ride_files.ride_csv_scan: ride_files.RIDE_CSV_SCAN_SQL,
    ride_files.ride_csv_typed: ride_files.RIDE_CSV_TYPED_SQL,
    ride_files.ride_validation: ride_files.RIDE_VALIDATION_SQL,
    ride_files.ride_csv_header_check: ride_files.RIDE_CSV_HEADER_CHECK_SQL,
    ride_files.ride_id_assignment: ride_files.RIDE_ID_ASSIGNMENT_SQL,
    ride_files.ride_key_conflicts: ride_files.RIDE_KEY_CONFLICTS_SQL,
    upkeep.rider_dimension: upkeep.RIDER_DIMENSION_SQL,
    upkeep.driver_dimension: upkeep.DRIVER_DIMENSION_SQL,
    upkeep.driver_rating_refresh: upkeep.REFRESHED_DRIVERS_SQL,
    upkeep.ride_store_lookback: upkeep.RECENT_CITY_RIDES_SQL,
    upkeep.ride_upsert: upkeep.MERGED_RIDES_SQL,
    upkeep.ride_upsert_in_two_runs: upkeep.TWICE_MERGED_RIDES_SQL,
    upkeep.hourly_demand_refresh: upkeep.HOURLY_DEMAND_SQL,
    upkeep.hourly_demand_incremental: upkeep.CORRECTED_HOURLY_DEMAND_SQL,
    publishing.ride_csv_export: publishing.FILE_RIDES_SQL,
    publishing.analytics_json_export: publishing.SERVED_REPORTS_SQL,
    publishing.csv_fallback_report: publishing.REVENUE_BY_SOURCE_SQL,
    publishing.database_demand_report: publishing.RECENT_DAY_PROFILE_SQL,
    publishing.database_driver_report: drivers.DRIVER_SCORECARD_SQL,
    publishing.city_report_request: publishing.CITY_REPORTS_SQL,
    publishing.client_revenue: publishing.REVENUE_CHART_SQL,
    publishing.client_surge: publishing.SURGE_POINTS_SQL,
    publishing.client_drivers: publishing.DRIVER_TAB_SQL,
    publishing.client_hotspots: publishing.PICKUP_MAP_SQL,
    audits.orphan_ride_keys: audits.ORPHAN_RIDE_KEYS_SQL,
    audits.double_loaded_rides: audits.DUPLICATE_RIDES_SQL,
    audits.service_area_audit: audits.SERVICE_AREA_AUDIT_SQL,
    audits.demand_bands: audits.DEMAND_BANDS_SQL,
    audits.surge_band_audit: audits.SURGE_BAND_AUDIT_SQL,
    audits.fare_audit: audits.FARE_AUDIT_SQL,
    demand.operating_cities: demand.OPERATING_CITIES_SQL,
    demand.demand_patterns: demand.DEMAND_PATTERNS_SQL,
    demand.demand_by_hour: demand.DEMAND_BY_HOUR_SQL,
    demand.demand_by_hour_all_time: demand.DEMAND_BY_HOUR_ALL_TIME_SQL,
    demand.daily_demand: demand.DAILY_DEMAND_SQL,
    demand.rush_hours: demand.RUSH_HOURS_SQL,
    demand.hourly_demand_filled: demand.HOURLY_DEMAND_FILLED_SQL,
    surge.surge_analysis: surge.SURGE_ANALYSIS_SQL,
    surge.surge_detail: surge.SURGE_DETAIL_SQL,
    surge.high_surge_hours: surge.HIGH_SURGE_HOURS_SQL,
    surge.surge_episodes: surge.SURGE_EPISODES_SQL,
    surge.surge_cancel_correlation: surge.SURGE_CANCEL_CORRELATION_SQL,
    surge.cancel_rate_by_surge: surge.CANCEL_RATE_BY_SURGE_SQL,
    revenue.daily_revenue: revenue.DAILY_REVENUE_SQL,
    revenue.revenue_trend: revenue.REVENUE_TREND_SQL,
    revenue.completed_revenue_trend: revenue.COMPLETED_REVENUE_TREND_SQL,
    revenue.revenue_by_city: revenue.REVENUE_BY_CITY_SQL,
    revenue.revenue_breakdown: revenue.REVENUE_BREAKDOWN_SQL,
    revenue.platform_kpis: revenue.PLATFORM_KPIS_SQL,
    drivers.driver_scorecard: drivers.DRIVER_SCORECARD_SQL,
    drivers.driver_performance: drivers.DRIVER_PERFORMANCE_SQL,
    drivers.driver_city_performance: drivers.DRIVER_CITY_PERFORMANCE_SQL,
    drivers.rating_histogram: drivers.RATING_HISTOGRAM_SQL,
    drivers.earnings_spread: drivers.EARNINGS_SPREAD_SQL,
    drivers.driver_shifts: drivers.DRIVER_SHIFTS_SQL,
    places.demand_hotspots: places.DEMAND_HOTSPOTS_SQL,
    places.hotspots_all_time: places.HOTSPOTS_ALL_TIME_SQL,
    places.hotspot_weekly_change: places.HOTSPOT_WEEKLY_CHANGE_SQL,
    places.trip_flows: places.TRIP_FLOWS_SQL,
    places.pickup_clusters: places.PICKUP_CLUSTERS_SQL,
    forecasts.feature_frame: forecasts.FEATURE_FRAME_SQL,
    forecasts.clock_feature_frame: forecasts.CLOCK_FEATURE_FRAME_SQL,
    forecasts.next_hour_features: forecasts.NEXT_HOUR_FEATURES_SQL,
    forecasts.train_test_split: forecasts.TRAIN_TEST_SPLIT_SQL,
    forecasts.baseline_forecast_metrics: forecasts.NAIVE_FORECAST_ERRORS_SQL,
    live.stream_csv_load: live.LOAD_LOG_SQL,
    live.stream_ride_ingest: live.NEW_FEED_RIDES_SQL,
    live.stream_hourly_demand: live.FEED_HOURLY_DEMAND_SQL,
    live.stream_revenue_trend: live.CORRECTED_REVENUE_TREND_SQL,
    live.stream_surge_alerts: live.SURGE_ALERTS_SQL,
    live.stream_live_hotspots: live.SLIDING_HOTSPOTS_SQL,
    live.stream_driver_scorecard: live.FEED_SCORECARD_SQL,
    live.stream_driver_shifts: live.FEED_SHIFTS_SQL,
    live.stream_feed_lateness: live.FEED_HEALTH_SQL,
    live.stream_demand_monitor: live.DEMAND_SPIKES_SQL,
    estimates.approx_hotspots: estimates.NOTABLE_CELLS_SQL,
}

ORDERED_QUERIES = {
    demand.demand_patterns,
    demand.demand_by_hour,
    surge.surge_analysis,
    surge.surge_detail,
    surge.high_surge_hours,
    revenue.revenue_trend,
    revenue.completed_revenue_trend,
    revenue.revenue_by_city,
    drivers.driver_scorecard,
    drivers.driver_performance,
    drivers.driver_city_performance,
    places.demand_hotspots,
    places.hotspots_all_time,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected query, run concurrently since each leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query) -> None:
        assert_matches_sql(
            query(spark, data_dir),
            SQL_BY_QUERY[query],
            data_dir,
            query in ORDERED_QUERIES,
        )

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
