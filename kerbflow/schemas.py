"""Table schemas for the ride service and the constraints on stored rides."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
COORDINATE = DecimalType(9, 6)
FARE = DecimalType(8, 2)
MONEY = DecimalType(18, 2)
SURGE = DecimalType(3, 2)
RATING = DecimalType(2, 1)


def record(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``columns``."""
    inherited = [field for base in bases for field in base.fields]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RIDES = record(
    ride_id=BIGINT,
    rider_id=BIGINT,
    driver_id=BIGINT,
    city=TEXT,
    pickup_lat=COORDINATE,
    pickup_lng=COORDINATE,
    drop_lat=COORDINATE,
    drop_lng=COORDINATE,
    request_ts=TIMESTAMP_NTZ,
    pickup_ts=TIMESTAMP_NTZ,
    drop_ts=TIMESTAMP_NTZ,
    distance_km=DecimalType(6, 2),
    base_fare=FARE,
    surge_multiplier=SURGE,
    final_fare=FARE,
    payment_type=TEXT,
    vehicle_type=TEXT,
    ride_status=TEXT,
    rider_rating=RATING,
    driver_rating=RATING,
)

# Ride files omit the two timestamps that only the live feed provides.
RIDE_FILE = StructType(
    [field for field in RIDES if field.name not in ("pickup_ts", "drop_ts")]
)

# Nullable ride columns, and the maximum length in characters of each string column.
OPTIONAL_COLUMNS = (
    "rider_id",
    "driver_id",
    "pickup_ts",
    "drop_ts",
    "surge_multiplier",
    "payment_type",
    "rider_rating",
    "driver_rating",
)
MAX_TEXT_LENGTHS = {
    "city": 50,
    "payment_type": 20,
    "vehicle_type": 20,
    "ride_status": 20,
}

# Loader-generated surrogate IDs start here. Continuing from the highest ID seen so far would
# collide with source IDs in later files and force the generated IDs to be reassigned.
MIN_ISSUED_ID = 2**62

DRIVERS = record(
    driver_id=BIGINT,
    driver_name=TEXT,
    city=TEXT,
    vehicle_type=TEXT,
    rating=RATING,
    joined_date=DATE,
    is_active=BOOLEAN,
)
RIDERS = record(rider_id=BIGINT, rider_name=TEXT, city=TEXT, signup_date=DATE)
CITIES = record(city=TEXT, centre_lat=COORDINATE, centre_lng=COORDINATE)

HOURLY_DEMAND = record(
    city=TEXT,
    hour_bucket=TIMESTAMP_NTZ,
    ride_requests=BIGINT,
    completed_rides=BIGINT,
    avg_surge=DOUBLE,
    revenue=MONEY,
)

# Franchise towns report hourly aggregates instead of rides, with the request count as free text.
TOWN_DEMAND = record(
    city=TEXT,
    hour_bucket=TIMESTAMP_NTZ,
    ride_requests=TEXT,
    completed_rides=BIGINT,
    avg_surge=DOUBLE,
    revenue=DOUBLE,
)

CSV_LINES = record(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
RIDE_FEED = record(RIDES, sent_ts=TIMESTAMP_NTZ)
RIDE_UPDATES = record(record(update_id=BIGINT, updated_ts=TIMESTAMP_NTZ), RIDES)

# Why a line or record was quarantined: one entry per invalid column.
VALIDATION_ERRORS = ArrayType(record(column_name=TEXT, rule=TEXT, field_text=TEXT))
