"""Tests for the physical plan properties that keep reports fast on large tables."""

import re
from datetime import datetime

import pytest

from kerbflow.operators.audits import double_loaded_rides
from kerbflow.operators.demand import demand_by_hour
from kerbflow.operators.ride_lines import parse_file_headers
from kerbflow.queries import (
    demand,
    drivers,
    forecasts,
    places,
    revenue,
    ride_files,
    surge,
)
from kerbflow.sources.dataset import read_table
from kerbflow.sources.store import RideStore
from kerbflow.support.joins import BROADCAST_ROWS_CONF
from tests.builders import make_df, make_ride


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (demand.demand_patterns, 2),
        (demand.rush_hours, 2),
        (surge.surge_analysis, 1),
        (surge.surge_episodes, 2),
        (revenue.revenue_trend, 3),
        (drivers.driver_performance, 1),
        (places.demand_hotspots, 1),
        (forecasts.clock_feature_frame, 3),
        (forecasts.baseline_forecast_metrics, 2),
        (forecasts.next_hour_features, 1),
    ],
)
def test_reports_scan_rides_once_and_stay_distributed(
    spark, sample_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"Exchange (?:hash|range)partitioning", plan)) == shuffles
    assert plan.count("rides.parquet") <= 1
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


def test_rides_are_aggregated_before_driver_join(spark, sample_dir, plan_of):
    plan = plan_of(drivers.driver_performance(spark, sample_dir))
    assert plan.index("TakeOrdered") < plan.index("Join") < plan.index("partial_sum")


def test_per_city_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(places.hotspot_weekly_change(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_lookback_prunes_store_partitions_and_columns(spark, tmp_path, plan_of):
    table = RideStore(spark, str(tmp_path)).rides
    table.append(make_df(spark, [make_ride(1)]))
    plan = plan_of(demand_by_hour(table.read(), "Avon", 7, datetime(2026, 1, 10)))
    assert re.search(r"PartitionFilters: \[[^\]]*request_date#\d+ >= 2026-01-03", plan)
    assert "EqualTo(city,Avon)" in plan
    assert "ReadSchema: struct<city:string,request_ts:timestamp_ntz>" in plan


def test_header_parsing_avoids_full_sort_and_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        parse_file_headers(read_table(spark, sample_dir, "ride_csv_lines")).drop(
            "data_lines"
        )
    )
    assert "SortAggregate" not in plan
    assert plan.count("line_text:string") == 1 and re.search(
        r"line_no#\d+L <= Subquery", plan
    )


def test_duplicate_detection_scans_rides_twice_above_broadcast_limit(
    spark, sample_dir, setting
):
    setting(BROADCAST_ROWS_CONF, 0)
    rides_df = read_table(spark, sample_dir, "rides")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert double_loaded_rides(
        rides_df.mapInArrow(count_rows, rides_df.schema)
    ).collect()
    assert rows_read.value == 2 * rides_df.count()


def test_each_line_is_split_only_once(spark, sample_dir, plan_of):
    assert (
        plan_of(ride_files.ride_csv_typed(spark, sample_dir)).count("split(line_text")
        == 1
    )


def test_only_headers_of_largest_files_are_broadcast_above_limit(
    spark, sample_dir, plan_of, setting
):
    def get_header_joins() -> list[str]:
        plan = plan_of(ride_files.ride_csv_scan(spark, sample_dir))
        return re.findall(r"(\w+Join) .* (Inner|LeftAnti)", plan)

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert get_header_joins() == [("BroadcastHashJoin", "Inner")]
    setting(BROADCAST_ROWS_CONF, 5)
    assert get_header_joins() == [
        ("BroadcastHashJoin", "Inner"),
        ("SortMergeJoin", "Inner"),
        ("BroadcastHashJoin", "LeftAnti"),
    ]
