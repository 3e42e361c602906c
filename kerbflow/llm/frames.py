"""DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import iter_batch_slices
from kerbflow.support.ranking import deduplicate_by_key
from kerbflow.support.scratch import checkpoint_df

# Bytes or list elements processed in Python at a time, regardless of Spark's batch size.
MAX_BATCH_SIZE = 2**19
# Fixed cost added to each row's size, so that the number of rows per slice is also bounded.
ROW_OVERHEAD = 256

BatchTransform = Callable[[pa.Array], Sequence[pa.Array]]


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    transform_factory: Callable[[], BatchTransform],
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed in Python from a text or list column.

    ``transform_factory`` runs once per task and returns the function applied to each column slice.
    """
    added_schema = StructType.fromDDL(output_ddl)
    df = df.drop(*added_schema.names)
    schema = StructType(df.schema.fields + added_schema.fields)
    input_index = [name.lower() for name in df.columns].index(input_col)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in batches:
            column = batch.column(input_index)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(column.type)
                else pc.binary_length
            )
            for row_slice in iter_batch_slices(
                length_fn(column).fill_null(0).to_numpy() + ROW_OVERHEAD, MAX_BATCH_SIZE
            ):
                yield pa.record_batch(
                    [*batch[row_slice].columns, *transform(column[row_slice])],
                    schema.names,
                )

    # Rename columns to their positions, since ``mapInArrow`` cannot resolve names containing a dot.
    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(add_columns, schema)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``. ``order_by`` must have no ties.

    Rows are range-partitioned and each partition is summed by its own task. Only the partition
    totals are collected to the driver.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint_df(partitioned_df)
    partition_totals = dict(
        partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.sum(value_col).over(running_window)
    ).drop("_range")


def replicate_rows(
    docs: DataFrame, key: Column, copy_counts_df: DataFrame
) -> DataFrame:
    """Repeat rows of ``docs`` according to ``copy_counts_df`` (a ``copies`` count per ``key``).

    Keys missing from ``copy_counts_df`` are dropped. Rows of ``docs`` with the same key are treated
    as interchangeable and are deduplicated before the shuffle.
    """
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated_df = deduplicate_by_key(keyed_df, "key", ["key"]).join(
        copy_counts_df, "key"
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return deduplicated_df.select("row", repeats).select("row.*")
