"""Read ride files as numbered lines (``file_name``, ``line_no``, ``line_text``).

Spark's CSV reader applies one header to all files and does not track line numbers. The loaders need
each file's own header, and the location and text of every invalid line, so they read raw lines.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbflow.schemas import CSV_LINES
from kerbflow.sources.dataset import (
    MAX_BYTES_PER_TRIGGER,
    create_stream_reader,
    read_parquet_stream,
)
from kerbflow.sources.pointer import list_partition_folders, parse_partition_value
from kerbflow.support import files
from kerbflow.support.joins import join_lookup
from kerbflow.support.ranking import with_row_numbers
from kerbflow.support.scratch import checkpoint_df


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_raw_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each line with its file name relative to ``path`` and the offset of its input split."""
    fs, fs_path = files.get_fs_and_path(spark, path)
    if fs.isFile(fs_path):
        fs_path = fs.makeQualified(fs_path).getParent()
    else:
        reader = reader.option("pathGlobFilter", "*.{csv,CSV}{,.gz,.bz2}")
    base_path = fs.makeQualified(fs_path).toUri().getRawPath().rstrip("/") + "/"
    file_uri = F.col("_metadata.file_path")
    relative_path = F.substr(file_uri, F.instr(file_uri, base_path) + len(base_path))
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file, unless the column already exists.

    A large file is read by many tasks. Each numbers its own split, so the running total per file
    covers only the splits' line counts. The lines are checkpointed first because a second scan
    might split the files differently.
    """
    if "line_no" in lines.columns:
        return lines
    split_key = ["file_name", "split_start"]
    indexed = checkpoint_df(lines.withColumn("row", F.monotonically_increasing_id()))
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        indexed.groupBy(*split_key)
        .agg(F.count("row").alias("lines"), F.max("row").alias("last_row"))
        .select(*split_key, (running_count - F.col("last_row")).alias("shift"))
    )
    return join_lookup(indexed, offsets, split_key).select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, a folder of CSV files, or a ``.parquet`` archive."""
    if _is_archive(path):
        return spark.read.schema(CSV_LINES).parquet(path)
    return with_line_numbers(_read_raw_lines(spark, spark.read, path))


def read_lines_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream the lines arriving at ``path``; pass each micro-batch to :func:`with_line_numbers`.

    Every micro-batch contains whole CSV files. An archive may spread one CSV file across several
    part files, so all of its available data is read in a single micro-batch.
    """
    if _is_archive(path):
        return read_parquet_stream(spark, path, CSV_LINES, batch_bytes=None)
    return _read_raw_lines(spark, create_stream_reader(spark, batch_bytes), path)


def unpack_archive(lines: DataFrame, folder: str) -> None:
    """Extract archived lines to UTF-8 CSV files in a new ``folder``, one task per file.

    Archived file names may not be valid on the file system, so each output file is named by its
    position in the load order followed by its sanitised original name.
    """
    spark = lines.sparkSession
    staging_path = f"{folder}/_drafts"
    safe_name = F.regexp_replace("file_name", r"\.csv$|[^\w-]", "")
    names = with_row_numbers(
        lines.select("file_name").distinct(), ["file_name"], "place"
    )
    names = names.withColumn("stem", F.format_string("%09d-%.100s", "place", safe_name))
    partitioned = join_lookup(lines, names, ["file_name"]).repartition("stem")
    ordered = partitioned.sortWithinPartitions("stem", "line_no").select(
        "stem", "line_text"
    )
    ordered.write.partitionBy("stem").option("maxRecordsPerFile", 0).text(
        staging_path, "none", "\n"
    )
    for partition in list_partition_folders(spark, folder, "_drafts"):
        (part_file,) = files.list_child_names(spark, f"{folder}/{partition}")
        files.move(
            spark,
            f"{folder}/{partition}/{part_file}",
            f"{folder}/{parse_partition_value(partition)}.csv",
        )
