"""Spatial grid of 0.001-degree cells for aggregating pickups."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_COLUMNS = ("lat_bucket", "lng_bucket")
CELLS_PER_DEGREE = 1000

# Service area limits: maximum offset from the city centre, in degrees of latitude and longitude.
MAX_PICKUP_OFFSET = Decimal("0.08")
MAX_DROP_OFFSET = Decimal("0.12")


def pickup_cell(half_even: bool = False) -> list[Column]:
    """Return the pickup's grid cell as ``lat_bucket`` and ``lng_bucket`` columns.

    Ties round away from zero, as in SQL. With ``half_even``, coordinates are rounded half to even
    in floating point instead, which matches maps produced with pandas or NumPy.
    """

    def snap_to_grid(column: str) -> Column:
        if not half_even:
            return F.round(column, 3)
        cell_index = F.rint(F.col(column).cast("double") * CELLS_PER_DEGREE).cast("int")
        return (cell_index * F.lit(1 / Decimal(CELLS_PER_DEGREE))).cast("decimal(7,3)")

    return [
        snap_to_grid("pickup_lat").alias("lat_bucket"),
        snap_to_grid("pickup_lng").alias("lng_bucket"),
    ]


def is_near_centre(point: str, max_offset: Decimal) -> Column:
    """Check whether the ``pickup`` or ``drop`` point is within ``max_offset`` of the centre."""
    lat_offset = F.abs(F.col(f"{point}_lat") - F.col("centre_lat"))
    lng_offset = F.abs(F.col(f"{point}_lng") - F.col("centre_lng"))
    return F.greatest(lat_offset, lng_offset) <= max_offset
