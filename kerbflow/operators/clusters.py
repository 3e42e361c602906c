"""Arbitrarily shaped hotspot clusters, built as connected components of dense pickup cells."""

from decimal import Decimal
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.grid import CELLS_PER_DEGREE
from kerbflow.operators.hotspots import find_heavy_hitter_cells
from kerbflow.schemas import INT, record


def _label_connected_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Label each of a city's cells with the minimum (row, column) of its connected component."""
    coords = list(zip(cells["row"], cells["column"]))
    unvisited, anchors = set(coords), {}
    for start in sorted(coords):
        frontier = {start} & unvisited
        while frontier:
            unvisited -= frontier
            anchors.update(dict.fromkeys(frontier, start))
            steps = product(frontier, (-1, 0, 1), (-1, 0, 1))
            frontier = {
                (row + dy, column + dx) for (row, column), dy, dx in steps
            } & unvisited
    anchor_row, anchor_column = zip(*(anchors[coord] for coord in coords))
    return cells.assign(anchor_row=anchor_row, anchor_column=anchor_column)


def pickup_clusters(
    rides: DataFrame, share: Decimal = Decimal("0.0005"), min_rides: int = 2
) -> DataFrame:
    """Cluster dense cells that share an edge or a corner.

    A cell is dense if it has at least ``min_rides`` rides and ``share`` of its city's rides. This
    caps each city at ``1 / share`` dense cells regardless of data volume, so one task can label
    them. A cluster is identified by its anchor, the cell with the lowest latitude, then longitude.
    """
    cells = (
        find_heavy_hitter_cells(rides, share)
        .where(F.col("demand_count") >= min_rides)
        .select(
            "city",
            (F.col("lat_bucket") * CELLS_PER_DEGREE).cast(INT).alias("row"),
            (F.col("lng_bucket") * CELLS_PER_DEGREE).cast(INT).alias("column"),
            "demand_count",
        )
    )
    labelled_df = cells.groupBy("city").applyInPandas(
        _label_connected_cells, record(cells.schema, anchor_row=INT, anchor_column=INT)
    )
    cell_size = F.lit(1 / Decimal(CELLS_PER_DEGREE))
    weight = F.col("demand_count")
    total = F.sum("demand_count")
    return labelled_df.groupBy(
        "city",
        (F.col("anchor_row") * cell_size).cast("decimal(7,3)").alias("anchor_lat"),
        (F.col("anchor_column") * cell_size).cast("decimal(7,3)").alias("anchor_lng"),
    ).agg(
        F.count("row").alias("cells"),
        total.alias("demand_count"),
        (F.sum(weight * F.col("row")) / (total * CELLS_PER_DEGREE)).alias("centre_lat"),
        (F.sum(weight * F.col("column")) / (total * CELLS_PER_DEGREE)).alias(
            "centre_lng"
        ),
    )
