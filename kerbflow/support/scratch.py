"""Checkpointing and staging of intermediate results on shared storage, to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbflow.support import files
from kerbflow.support.session import is_local

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="kerbflow-")
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = (
        f"{get_checkpoint_root(spark).rstrip('/')}/{files.make_unique_name(prefix)}"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet until the application exits, for lazily read results."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stored')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as Parquet until the context exits.

    Unlike a checkpoint, a staged DataFrame supports column pruning and gives the optimizer accurate
    size statistics, which benefits wide DataFrames that are reused by several steps.
    """
    staging_dir = create_scratch_folder(spark, "staging")

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{files.make_unique_name('rows')}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
