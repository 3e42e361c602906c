"""Builders for small synthetic test inputs."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from kerbflow import schemas

START = datetime(2026, 1, 1)
HEADER = ",".join(schemas.RIDE_FILE.names)

DEFAULT_RIDE = {
    "rider_id": 1,
    "driver_id": 1,
    "city": "Avon",
    "pickup_lat": "10.000000",
    "pickup_lng": "20.000000",
    "drop_lat": "10.010000",
    "drop_lng": "20.010000",
    "request_ts": "2026-01-05 08:10:00",
    "distance_km": "5.00",
    "base_fare": "90.00",
    "surge_multiplier": "1.50",
    "final_fare": "135.00",
    "payment_type": "card",
    "vehicle_type": "compact",
    "ride_status": "completed",
    "rider_rating": "4.5",
    "driver_rating": "4.0",
}


def make_ride(ride_id, **changes) -> dict:
    """Build a ride record from valid defaults, overridden by ``changes``."""
    return {"ride_id": ride_id, **DEFAULT_RIDE, **changes}


def driver(driver_id: int, **changes) -> dict:
    """Build a registered driver record."""
    defaults = {"driver_name": f"D{driver_id}", "city": "Avon", "vehicle_type": "van"}
    return {
        "driver_id": driver_id,
        **defaults,
        "joined_date": date(2025, 6, 1),
        **changes,
    }


def update(update_id: int, updated_ts: str, ride_id: int, **changes) -> dict:
    """Build an update record for a ride."""
    return {
        "update_id": update_id,
        "updated_ts": updated_ts,
        **make_ride(ride_id, **changes),
    }


def _make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    def cast_value(value, data_type):
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        if data_type == schemas.TIMESTAMP_NTZ and isinstance(value, str):
            return datetime.fromisoformat(value)
        return value

    records = [
        {f.name: cast_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.RIDES
) -> DataFrame:
    """Build a DataFrame. Timestamps and decimals may be strings; missing columns are null."""
    return spark.createDataFrame(_make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.RIDES
) -> str:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(rows, schema), path)
    return str(path)


def make_csv_lines(
    rides: Iterable[dict], columns: Sequence[str] = schemas.RIDE_FILE.names
) -> list[str]:
    """Format rides as CSV lines with a header. Values are written as given, without quoting."""
    fields = [
        ["" if row.get(c) is None else str(row[c]) for c in columns] for row in rides
    ]
    return [",".join(line) for line in [columns, *fields]]


def make_csv_lines_without_ids(rides: Iterable[dict]) -> list[str]:
    """Format rides as CSV lines without the ``ride_id`` column."""
    return make_csv_lines(rides, schemas.RIDE_FILE.names[1:])


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line, with its file name and line number."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Build a DataFrame with one row per line, with its file name and line number."""
    return make_df(spark, make_line_rows(files), schemas.CSV_LINES)


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write the files to the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def make_hourly_series(city: str, request_counts: Iterable) -> list[dict]:
    """Build rollup rows for consecutive hours from ``START``."""
    defaults = {"city": city, "completed_rides": 1, "avg_surge": 1.0, "revenue": 10}
    return [
        {
            "hour_bucket": START + timedelta(hours=hour),
            "ride_requests": count,
            **defaults,
        }
        for hour, count in enumerate(request_counts)
    ]


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with decimals, dates and timestamps as strings for easy comparison."""

    def normalize(value):
        return str(value) if isinstance(value, Decimal | date) else value

    return [tuple(map(normalize, row)) for row in df.select(*columns or "*").collect()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`to_tuples`, but sorted in ascending order with nulls first."""
    return sorted(
        to_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
