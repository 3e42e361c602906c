"""Test that each streaming job matches its reference SQL regardless of batching and failures."""

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.queries import live
from kerbflow.queries.fragments import WITHIN_LIMITS
from kerbflow.schemas import DRIVERS, RIDE_FEED, RIDE_UPDATES, RIDES
from kerbflow.sources.dataset import (
    TABLE_SCHEMAS,
    read_table,
    get_table_path,
    read_parquet_stream,
)
from kerbflow.sources.ride_files import read_lines_stream
from kerbflow.sources.store import RideStore
from kerbflow.streaming import monitors
from kerbflow.streaming.ingest import feed_ingest, file_ingest
from kerbflow.streaming.job import STATE_STORE_CONFIGS, StreamingJob
from kerbflow.streaming.revenue import live_revenue_trend
from kerbflow.streaming.shifts import live_shifts
from tests.builders import (
    make_csv_lines,
    driver,
    make_df,
    make_ride,
    to_sorted_tuples,
    update,
    write_files,
    write_parquet,
)
from tests.compare import assert_matches_sql
from tests.failures import Crash, crash_before_commit

# Maps each job to (streaming source table, static tables, reference SQL).
JOBS = {
    monitors.live_hourly_demand: ("ride_feed", [], live.FEED_HOURLY_DEMAND_SQL),
    monitors.surge_alerts: ("ride_feed", [], live.SURGE_ALERTS_SQL),
    monitors.live_hotspots: ("ride_feed", [], live.SLIDING_HOTSPOTS_SQL),
    monitors.feed_health: ("ride_feed", [], live.FEED_HEALTH_SQL),
    monitors.live_scorecard: ("ride_feed", ["drivers"], live.FEED_SCORECARD_SQL),
    monitors.demand_monitor: ("ride_feed", ["rides"], live.DEMAND_SPIKES_SQL),
    live_shifts: ("ride_feed", [], live.FEED_SHIFTS_SQL),
    live_revenue_trend: ("ride_updates", ["rides"], live.CORRECTED_REVENUE_TREND_SQL),
}


def crash_after_writing(job: StreamingJob) -> None:
    """Write a micro-batch to the sink, then fail before Spark commits it to the checkpoint."""

    def failing_sink(batch_df, batch_id) -> None:
        job.sink(batch_df, batch_id)
        raise Crash

    with pytest.raises(StreamingQueryException, match="Crash"):
        dataclasses.replace(job, sink=failing_sink).catch_up()


def run_with_restarts_and_replay(write_chunk, create_job):
    """Restart the job for each of three input chunks, forcing a replay of the second micro-batch."""
    for chunk_index, run in enumerate(
        (StreamingJob.catch_up, crash_after_writing, StreamingJob.catch_up)
    ):
        write_chunk(chunk_index)
        result = run(create_job())
    return result


def make_chunk_writer(data_dir: str, table_name: str, input_dir: Path):
    """Return a function that writes one third of the table's rows to the input directory."""
    rows = pq.read_table(get_table_path(data_dir, table_name))
    input_dir.mkdir()
    return lambda chunk_index: pq.write_table(
        rows[chunk_index::3], input_dir / f"{chunk_index}.parquet"
    )


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    """Map each job to a future of its output after three runs. Jobs run concurrently, as in production."""

    def run_job(job, work_dir: Path):
        source_table, static_tables, _ = JOBS[job]

        def create_job() -> StreamingJob:
            stream_df = read_parquet_stream(
                spark, str(work_dir / "inbox"), TABLE_SCHEMAS[source_table]
            )
            static_dfs = [
                read_table(spark, awkward_dir, name) for name in static_tables
            ]
            return job(stream_df, *static_dfs, str(work_dir / "table"))

        return run_with_restarts_and_replay(
            make_chunk_writer(awkward_dir, source_table, work_dir / "inbox"), create_job
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("live"))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_output_matches_sql_after_restarts_and_replay(restarted, awkward_dir, job):
    result_df = restarted[job].result()
    if job is live_revenue_trend:
        result_df = result_df.drop("total_rides", "completed_rides")
    assert_matches_sql(result_df, JOBS[job][2], awkward_dir)


def test_feed_ingest_stores_or_quarantines_exactly_once(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    store = RideStore(spark, str(tmp_path / "store")).create(
        rides=get_table_path(awkward_dir, "rides")
    )
    initial_dirs = store.folders()
    run_with_restarts_and_replay(
        make_chunk_writer(awkward_dir, "ride_feed", input_dir),
        lambda: feed_ingest(
            read_parquet_stream(spark, str(input_dir), RIDE_FEED), store
        ),
    )
    added_df = store.rides_added_since(initial_dirs).select(*RIDES.names)
    assert_matches_sql(added_df, live.NEW_FEED_RIDES_SQL, awkward_dir)
    invalid_rides_sql = f"{live.FEED_RIDES_SQL} WHERE ({WITHIN_LIMITS}) IS NOT TRUE"
    assert_matches_sql(
        store.bad_records.read().drop("faults"), invalid_rides_sql, awkward_dir
    )


def test_file_ingest_loads_csv_files_exactly_once(spark, awkward_dir, tmp_path):
    lines_pdf = pq.read_table(get_table_path(awkward_dir, "ride_csv_lines")).to_pandas()
    files = list(
        lines_pdf.sort_values("line_no")
        .groupby("file_name")["line_text"]
        .agg(list)
        .items()
    )
    input_dir = tmp_path / "inbox"
    chunk_size = len(files) // 3 + 1
    store = RideStore(spark, str(tmp_path / "store")).create(
        rides=get_table_path(awkward_dir, "rides")
    )
    initial_dirs = store.folders()
    load_log_df = run_with_restarts_and_replay(
        lambda i: write_files(
            input_dir, dict(files[i * chunk_size : (i + 1) * chunk_size])
        ),
        lambda: file_ingest(
            read_lines_stream(spark, str(input_dir)), RideStore(spark, store.path)
        ),
    )
    assert_matches_sql(load_log_df, live.LOAD_LOG_SQL, awkward_dir)
    added_ids = to_sorted_tuples(store.rides_added_since(initial_dirs), "ride_id")
    assert (
        len(added_ids)
        == len(set(added_ids))
        == sum(row.rides_loaded for row in load_log_df.collect())
    )
    assert store.bad_lines.read().count() == sum(
        row.invalid_lines for row in load_log_df.collect()
    )


def test_file_is_logged_once_after_failed_rides_commit(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "inbox", {"a.csv": make_csv_lines([make_ride(1), make_ride(1)])}
    )
    store = RideStore(spark, str(tmp_path / "store"))
    job = file_ingest(read_lines_stream(spark, input_dir), store)
    with crash_before_commit(store.rides.path), pytest.raises(StreamingQueryException):
        job.catch_up()
    assert to_sorted_tuples(job.catch_up()) == [("a.csv", 2, 0, 1, 1)]
    assert store.rides.read().count() == 1


def test_correction_is_applied_once_after_failed_trend_commit(spark, tmp_path):
    correction = update(1, "2026-02-01 00:00:00", 1, request_ts="2026-01-06 10:00:00")
    write_parquet(tmp_path / "inbox" / "1.parquet", [correction], RIDE_UPDATES)
    updates_df = read_parquet_stream(spark, str(tmp_path / "inbox"), RIDE_UPDATES)
    job = live_revenue_trend(
        updates_df, make_df(spark, [make_ride(1)]), str(tmp_path / "trend")
    )
    with crash_before_commit(job.table.path), pytest.raises(StreamingQueryException):
        job.catch_up()
    assert to_sorted_tuples(job.catch_up(), "day", "revenue") == [
        ("2026-01-06 00:00:00", "135.00")
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_dir, tmp_path):
    feed_df = read_parquet_stream(
        spark, get_table_path(awkward_dir, "ride_feed"), RIDE_FEED, batch_bytes=1
    )
    job = monitors.feed_health(feed_df, str(tmp_path))
    assert_matches_sql(job.catch_up(), live.FEED_HEALTH_SQL, awkward_dir)
    assert job.table.progress("batch") == 2


def test_scorecard_includes_earlier_rides_of_late_arriving_driver(spark, tmp_path):
    for ride_id in (1, 2):
        rides = [make_ride(ride_id, driver_id=3 - ride_id)]
        write_parquet(tmp_path / "inbox" / f"{ride_id}.parquet", rides, RIDE_FEED)
        feed_df = read_parquet_stream(spark, str(tmp_path / "inbox"), RIDE_FEED)
        drivers_df = make_df(spark, map(driver, range(1, ride_id + 1)), DRIVERS)
        scorecard_df = monitors.live_scorecard(
            feed_df, drivers_df, str(tmp_path / "table")
        ).catch_up()
    assert to_sorted_tuples(scorecard_df, "driver_id", "total_rides") == [
        (1, 1),
        (2, 1),
    ]


def test_micro_batch_rewrites_only_affected_driver_buckets(spark, tmp_path):
    drivers_df = make_df(spark, map(driver, range(100)), DRIVERS)
    dirs_per_run = []
    for ride_id in (1, 2):
        write_parquet(
            tmp_path / "inbox" / f"{ride_id}.parquet", [make_ride(ride_id)], RIDE_FEED
        )
        feed_df = read_parquet_stream(spark, str(tmp_path / "inbox"), RIDE_FEED)
        job = monitors.live_scorecard(
            feed_df, drivers_df, str(tmp_path / "table"), buckets=8
        )
        scorecard_df = job.catch_up()
        dirs_per_run.append({*job.table.folders()})
    assert (len(dirs_per_run[1]), len(dirs_per_run[1] - dirs_per_run[0])) == (8, 1)
    assert to_sorted_tuples(scorecard_df, "total_rides") == [(0,)] * 99 + [(2,)]


def collect_snapshots_per_delivery(
    spark, tmp_path, job, input_batches, *columns: str
) -> list[list[tuple]]:
    """Return a snapshot of the output table after each input batch, without restarting the query."""
    (tmp_path / "inbox").mkdir()
    streaming_job = job(
        read_parquet_stream(spark, str(tmp_path / "inbox"), RIDE_FEED),
        str(tmp_path / "table"),
    )
    query = streaming_job.start(every="100 milliseconds")
    snapshots = []
    try:
        for batch_id, rides in enumerate(input_batches):
            staging_path = Path(
                write_parquet(tmp_path / "draft.parquet", rides, RIDE_FEED)
            )
            staging_path.rename(tmp_path / "inbox" / f"{batch_id}.parquet")
            while streaming_job.table.progress("batch", -1) < batch_id:
                query.processAllAvailable()
            snapshots.append(to_sorted_tuples(streaming_job.table.read(), *columns))
    finally:
        query.stop()
    return snapshots


def test_surge_alert_is_retracted_when_average_drops(spark, tmp_path):
    input_batches = [
        [make_ride(1, surge_multiplier="1.40")],
        [make_ride(2, surge_multiplier="1.00")],
    ]
    snapshots = collect_snapshots_per_delivery(
        spark, tmp_path, monitors.surge_alerts, input_batches, "avg_surge"
    )
    assert snapshots == [[(1.4,)], []]
    assert [spark.conf.get(name, None) for name in STATE_STORE_CONFIGS] == [None] * len(
        STATE_STORE_CONFIGS
    )


def test_late_arriving_ride_merges_two_shifts(spark, tmp_path):
    input_batches = [
        [
            make_ride(1, request_ts="2026-01-01 22:00:00"),
            make_ride(2, request_ts="2026-01-02 02:00:00"),
        ],
        [make_ride(3, request_ts="2026-01-02 00:00:00")],
        [make_ride(3, request_ts="2026-01-02 00:00:00")],
    ]
    snapshots = collect_snapshots_per_delivery(
        spark, tmp_path, live_shifts, input_batches, "total_rides"
    )
    assert snapshots == [[(1,), (1,)], [(3,)], [(3,)]]
