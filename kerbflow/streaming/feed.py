"""Deduplicate the at-least-once ride feed so that each ride appears exactly once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["ride_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def deduplicate_feed(
    feed: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``ride_id`` with the ``required`` and ``optional`` columns.

    Rows with a null ID or a null in any ``required`` column are dropped.

    Unlike a batch query, a stream gets no map-side deduplication before its shuffle, so a client
    repeatedly resending one ride would overload a single task. To avoid this skew, duplicates are
    first dropped within each Arrow batch.
    """
    rides = feed.select("ride_id", *required, *optional).dropna(
        subset=["ride_id", *required]
    )
    return rides.mapInArrow(_deduplicate_batches, rides.schema).dropDuplicates(
        ["ride_id"]
    )
