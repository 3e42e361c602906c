"""Model registry and training run log."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from kerbflow.forecasting.features import FEATURES
from kerbflow.schemas import BIGINT, DOUBLE, INT, TEXT, record
from kerbflow.sources.table import Table

# Whether a model's lags are row-based (only hours with rides) or time-based (all clock hours).
# Feature names are the same in both modes, so a city's two models are stored separately.
LagMode = Literal["rows", "clock"]

RUN_NAME_PREFIX = "demand_forecast_"

# Limits memory use on read: Spark decodes up to thousands of rows of a file per batch, and each
# decoded model takes megabytes.
MODELS_PER_FILE = 32
