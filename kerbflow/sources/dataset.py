"""Readers for a folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.support import files

TABLE_SCHEMAS = {
    "rides": schemas.RIDES,
    "drivers": schemas.DRIVERS,
    "riders": schemas.RIDERS,
    "cities": schemas.CITIES,
    "ride_csv_lines": schemas.CSV_LINES,
    "ride_feed": schemas.RIDE_FEED,
    "ride_updates": schemas.RIDE_UPDATES,
    "town_demand": schemas.TOWN_DEMAND,
}

# Cap the micro-batch size so that a failure does not force the whole backlog to be reprocessed.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a stream reader limited to about ``batch_bytes`` per trigger, or unlimited if None."""
    reader = spark.readStream
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    reader = create_stream_reader(spark, batch_bytes).schema(schema)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so match the file with a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream with its declared schema."""
    return read_parquet_stream(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can prune from a plan."""
    return spark.range(0).drop("id").to(schema).limit(0)
