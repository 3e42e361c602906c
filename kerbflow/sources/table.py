"""Partitioned Parquet tables whose writes are committed atomically through a manifest::

    rides/write=w-9f3c/request_date=2026-04-06/part-00000.parquet
    rides/_current.json

Concurrent writes to the same table are not supported.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from kerbflow.schemas import DATE, INT, record
from kerbflow.sources import pointer
from kerbflow.sources.dataset import create_empty_df
from kerbflow.support.files import make_unique_name

DATE_PARTITION_COLUMN = "request_date"


class Partitioning(NamedTuple):
    """A partition ``column``, the SQL expression for its ``value``, and its files' sort ``order``.

    Set ``small`` if each partition always fits in one file, such as one day of a rollup.
    """

    column: str
    kind: DataType
    value: str
    order: Sequence[str]
    small: bool = False


def partition_by_day(ts_col: str, small: bool = False) -> Partitioning:
    """Return a spec that partitions by the date of a timestamp column."""
    return Partitioning(
        DATE_PARTITION_COLUMN, DATE, f"date({ts_col})", ["city", ts_col], small
    )


def partition_by_bucket(key: str, num_buckets: int) -> Partitioning:
    """Return a spec that hash-partitions by ``key`` into ``num_buckets`` buckets."""
    return Partitioning("bucket", INT, f"pmod(hash({key}), {num_buckets})", [key])


class Table:
    """A Parquet table at ``path``. Partitions are identified by string values, such as ISO dates.

    Each write can atomically commit named ``progress`` values, such as a stream's batch ID.
    ``write_options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        **write_options: Any,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.write_options = write_options
        self.schema = schema.toNullable()
        self.partitioning = partitioning

    def exists(self) -> bool:
        """Return whether the table has been created. A missing table reads as empty."""
        return pointer.read_manifest(self.spark, self.path) is not None

    def folders(self) -> Sequence[str]:
        """Return the table's current data folders, oldest first."""
        return self._pointer().folders

    def progress(self, name: str, default: Any = 0) -> Any:
        """Return the progress value last committed under ``name``, or ``default``."""
        return self._pointer().progress.get(name, default)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally pruned to the given partitions."""
        folders = self.folders()
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if pointer.parse_partition_value(folder) in partitions
            ]
        return self.read_folders(folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data folders."""
        spec = self.partitioning
        schema = (
            record(self.schema, **{spec.column: spec.kind}) if spec else self.schema
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).drop(
            "write"
        )

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in the given DataFrames."""
        values = [df.selectExpr(self.partitioning.value) for df in dfs]
        return {
            str(value)
            for (value,) in reduce(DataFrame.union, values).distinct().collect()
        }

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if not self.exists():
            self._point_to([] if df is None else self._write(df), {})

    def append(self, df: DataFrame, **progress: Any) -> list[str]:
        """Append ``df`` and return the new data folders."""
        new_folders = self._write(df)
        self._point_to([*self.folders(), *new_folders], progress)
        return new_folders

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, **progress: Any
    ) -> None:
        """Overwrite all or the given partitions with ``df``, which may derive from this table."""
        existing = [] if partitions is None else self.folders()
        retained = [
            folder
            for folder in existing
            if pointer.parse_partition_value(folder) not in partitions
        ]
        self._point_to([*retained, *self._write(df)], progress)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        stale: DataFrame | None = None,
        **progress: Any,
    ) -> None:
        """Upsert: delete rows whose ``key`` is in ``stale`` (default ``df``), then insert ``df``.

        ``stale`` must also identify each row's partition. Only affected partitions are rewritten.
        """
        changes = [df] if stale is None else [df, stale]
        partitions = (
            self.partitions_of(*changes)
            if self.partitioning and self.folders()
            else None
        )
        retained = self.read(partitions).join(
            changes[-1].select(*key), list(key), "left_anti"
        )
        self.replace(
            self._typed(retained).union(self._typed(df)), partitions, **progress
        )

    def _pointer(self) -> pointer.Manifest:
        return pointer.read_manifest(self.spark, self.path) or pointer.Manifest([], {})

    def _point_to(self, folders: Sequence[str], progress: dict[str, Any]) -> None:
        pointer.write_manifest(
            self.spark, self.path, folders, **self._pointer().progress | progress
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        # Skip ``DataFrame.to`` when the types match, as it rebuilds arrays element by element.
        fields = df.schema.toNullable().fields
        if all(field in fields for field in self.schema):
            return df.select(*self.schema.names)
        return df.to(self.schema)

    def _write(self, df: DataFrame) -> list[str]:
        write_folder, spec, df = (
            make_unique_name("write=w"),
            self.partitioning,
            self._typed(df),
        )
        if spec is None:
            df.write.options(**self.write_options).parquet(
                f"{self.path}/{write_folder}"
            )
            return [write_folder]
        df = df.withColumn(spec.column, F.expr(spec.value))
        if spec.small:
            df = df.repartition(self.spark.sparkContext.defaultParallelism, spec.column)
        else:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", spec.column)
        sort_cols = [
            column for column in (spec.column, *spec.order) if column in df.columns
        ]
        writer = df.sortWithinPartitions(sort_cols).write.options(**self.write_options)
        writer.partitionBy(spec.column).parquet(f"{self.path}/{write_folder}")
        return pointer.list_partition_folders(self.spark, self.path, write_folder)
