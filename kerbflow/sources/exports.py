"""Lossless CSV and JSON exports for downstream systems, written in parallel.

Each run writes a new version inside the export folder, then updates the ``_current.json`` manifest
that lists the folders to read. Clients therefore never see a partial export, and a failed run
leaves the previous version current.
"""

from hashlib import md5

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.schemas import RIDE_FILE
from kerbflow.sources import pointer
from kerbflow.support import files

# Override Spark's defaults to match the loader: escape quotes by doubling and do not trim values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _new_version_name(spark: SparkSession, export_path: str) -> str:
    """Return a unique version name, creating an empty manifest if the export is new.

    Raises ``FileExistsError`` if the path exists but is not an export.
    """
    if pointer.read_manifest(spark, export_path) is None:
        if files.exists(spark, export_path):
            raise FileExistsError(f"{export_path} exists and is not an earlier export")
        pointer.write_manifest(spark, export_path, [])
    return files.make_unique_name("edition")


def publish(
    spark: SparkSession, writer: DataFrameWriter, folder: str, name: str
) -> str:
    """Run ``writer`` to publish a new version of the export ``folder/name``; return that path."""
    export_path = f"{folder}/{name}"
    version = _new_version_name(spark, export_path)
    writer.save(f"{export_path}/{version}")
    pointer.write_manifest(spark, export_path, [version])
    return export_path


def get_current_folders(spark: SparkSession, export_path: str) -> list[str]:
    """Return the paths of the folders listed in an export's manifest."""
    if (manifest := pointer.read_manifest(spark, export_path)) is None:
        raise FileNotFoundError(f"there is no export at {export_path}")
    return [f"{export_path}/{folder}" for folder in manifest.folders]


def write_ride_csv(rides: DataFrame, folder: str) -> str:
    """Publish the rides as CSV files with headers in ``folder/rides``, and return that path."""
    writer = rides.select(*RIDE_FILE.names).write.options(emptyValue="", **CSV_OPTIONS)
    return publish(rides.sparkSession, writer.format("csv"), folder, "rides")


def read_ride_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`write_ride_csv`. Empty strings are read as null."""
    reader = spark.read.schema(RIDE_FILE).options(**CSV_OPTIONS)
    return reader.options(multiLine=True, mode="FAILFAST").csv(
        get_current_folders(spark, path)
    )


def write_json(report: DataFrame, folder: str, name: str) -> str:
    """Publish a report as JSON Lines in ``folder/name``, and return that path."""
    writer = report.write.format("json").options(**JSON_OPTIONS)
    return publish(report.sparkSession, writer, folder, name)


def _create_json_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_json`."""
    return _create_json_reader(spark, schema).json(get_current_folders(spark, path))


def get_city_folder(city: str) -> str:
    """Return a city's partition folder name, keyed by the MD5 digest of its UTF-8 name.

    City names contain slashes, spaces and accents, and some differ only in case or Unicode form. A
    digest is safe on every file system and in every URL, and any client can compute it.
    """
    return f"city_key={md5(city.encode(), usedforsecurity=False).hexdigest()}"


def write_json_by_city(
    report: DataFrame, folder: str, name: str, city: str | None = None
) -> str:
    """Publish a report partitioned by city in ``folder/name``, or replace one city's partition."""
    spark = report.sparkSession
    path = f"{folder}/{name}"
    version = _new_version_name(spark, path)
    retained = []
    if city is not None:
        report = report.filter(F.col("city") == city)
        existing = pointer.read_manifest(spark, path).folders
        retained = [
            folder for folder in existing if not folder.endswith(get_city_folder(city))
        ]
    writer = report.withColumn("city_key", F.md5("city")).write.partitionBy("city_key")
    writer.options(**JSON_OPTIONS).json(f"{path}/{version}")
    pointer.write_manifest(
        spark, path, retained + pointer.list_partition_folders(spark, path, version)
    )
    return path


def read_json_by_city(
    spark: SparkSession, path: str, schema: StructType, city: str | None = None
) -> DataFrame:
    """Read an export written by :func:`write_json_by_city`, optionally pruned to one city."""
    suffix = "" if city is None else get_city_folder(city)
    folders = [
        folder for folder in get_current_folders(spark, path) if folder.endswith(suffix)
    ]
    return _create_json_reader(spark, schema).json(folders)
