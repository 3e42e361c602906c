"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

from kerbflow.forecasting.features import FEATURES, LAGS, ROLLING_WINDOWS
from kerbflow.queries import REPORT_TIME
from kerbflow.schemas import RIDES

HOUR = "date_trunc('hour', request_ts)"
DAY = "CAST(date_trunc('day', request_ts) AS TIMESTAMP)"
CELL = (
    "CAST(round(pickup_lat, 3) AS DECIMAL(7,3)) AS lat_bucket, "
    "CAST(round(pickup_lng, 3) AS DECIMAL(7,3)) AS lng_bucket"
)
RIDE_COLUMNS = ", ".join(RIDES.names)
FEATURE_COLUMNS = ", ".join(FEATURES)

COMPLETED = "count(*) FILTER (ride_status = 'completed')"
CANCELLED = "count(*) FILTER (ride_status = 'cancelled')"
NO_DRIVER = "count(*) FILTER (ride_status = 'no_driver')"
REVENUE = "CAST(sum(final_fare) FILTER (ride_status = 'completed') AS DECIMAL(18,2))"
IS_HIGH_SURGE = "sum(surge_multiplier) > 1.2 * count(surge_multiplier)"

WITHIN_LIMITS = """
    length(city) <= 50 AND length(vehicle_type) <= 20 AND length(ride_status) <= 20
    AND coalesce(length(payment_type), 0) <= 20 AND request_ts IS NOT NULL
    AND pickup_lat + pickup_lng + drop_lat + drop_lng IS NOT NULL
    AND distance_km + base_fare + final_fare IS NOT NULL
"""

LATEST_VALID_UPDATES = f"""(
    SELECT * FROM ride_updates WHERE {WITHIN_LIMITS}
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY updated_ts DESC, update_id DESC) = 1
)"""

CORRECTED_RIDES = f"""(
    SELECT {RIDE_COLUMNS} FROM {LATEST_VALID_UPDATES}
    UNION ALL
    SELECT {RIDE_COLUMNS} FROM rides WHERE ride_id NOT IN (SELECT ride_id FROM {LATEST_VALID_UPDATES})
)"""


def days_before_report(days: int) -> str:
    """Return SQL for the timestamp ``days`` days before ``REPORT_TIME``."""
    return f"TIMESTAMP '{REPORT_TIME}' - INTERVAL {days} DAY"


def rounded_divide(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return SQL that divides values with up to two decimal places, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals in floating point.
    """
    numerator, denominator = (
        f"(({operand})::DECIMAL(30,2) * 100)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled = f"CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(30,0))"
    return f"CAST({unscaled} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def rounded_mean(column: str, precision: int = 3, scale: int = 2) -> str:
    """Return SQL for the rounded mean of a decimal column."""
    return rounded_divide(f"sum({column})", f"count({column})", precision, scale)


def hourly_rollup(rides: str) -> str:
    """Return SQL for hourly demand over a rides table or subquery."""
    return f"""
SELECT city, {HOUR} AS hour_bucket, count(*) AS ride_requests, {COMPLETED} AS completed_rides,
    avg(surge_multiplier) AS avg_surge, {REVENUE} AS revenue
FROM {rides} GROUP BY 1, 2
"""


def revenue_trend(rides: str) -> str:
    """Return SQL for daily revenue and day-over-day growth over a rides table or subquery."""
    return f"""
SELECT day, city, revenue, {rounded_divide("100 * (revenue - previous)", "previous", 22, 2)}
    AS pct_growth_dod
FROM (
    SELECT *, lag(revenue) OVER (PARTITION BY city ORDER BY day) AS previous
    FROM (SELECT {DAY} AS day, city, {REVENUE} AS revenue FROM {rides} GROUP BY 1, 2)
)
ORDER BY city, day
"""


def driver_scorecards(rides: str) -> str:
    """Return SQL for every driver's scorecard over a rides table or subquery."""
    return f"""
SELECT d.driver_id, d.driver_name, d.city, count(r.ride_id) AS total_rides,
    {rounded_mean("driver_rating")} AS avg_rating, {REVENUE} AS total_earnings,
    {rounded_divide(f"100 * {COMPLETED}", "count(*)", 5, 2)} AS completion_rate_pct
FROM drivers d LEFT JOIN {rides} r ON r.driver_id = d.driver_id
GROUP BY 1, 2, 3
ORDER BY total_earnings DESC NULLS LAST, d.driver_id
"""


def shifts(rides: str) -> str:
    """Return SQL that sessionizes a rides table or subquery into driver shifts."""
    return f"""
WITH driven AS (
    SELECT * FROM {rides} WHERE driver_id IS NOT NULL AND request_ts IS NOT NULL
), starts AS (
    SELECT driver_id, request_ts AS shift_start FROM driven
    QUALIFY coalesce(
        request_ts > lag(request_ts) OVER (PARTITION BY driver_id ORDER BY request_ts)
            + INTERVAL 120 MINUTE,
        true
    )
)
SELECT d.driver_id, shift_start, max(request_ts) AS shift_end, count(*) AS total_rides,
    {COMPLETED} AS completed_rides, coalesce({REVENUE}, 0) AS earnings
FROM driven d ASOF JOIN starts s ON d.driver_id = s.driver_id AND request_ts >= shift_start
GROUP BY 1, 2
"""


def demand_series(hourly: str) -> str:
    """Return SQL that adds ``ride_requests`` as the target column ``y`` to an hourly rollup."""
    return f"SELECT *, ride_requests::DOUBLE AS y FROM ({hourly})"


def with_features(series: str) -> str:
    """Return SQL that adds calendar, lag and rolling features to a series with target ``y``."""
    lag_exprs = [f"lag(y, {hours}) OVER series AS lag_{hours}h" for hours in LAGS]
    rolling_exprs = [
        f"""CASE WHEN row_number() OVER series > {hours}
            THEN {agg_func}(y) OVER (series ROWS BETWEEN {hours} PRECEDING AND 1 PRECEDING)
        END AS rolling_{stat}_{hours}h"""
        for hours in ROLLING_WINDOWS
        for stat, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    ]
    return f"""
SELECT *, hour(hour_bucket)::INT AS hour_of_day, (isodow(hour_bucket) - 1)::INT AS day_of_week,
    (day_of_week > 4)::INT AS is_weekend,
    sin(radians(hour_of_day * 15)) AS hour_sin, cos(radians(hour_of_day * 15)) AS hour_cos,
    sin(radians(day_of_week * 360 / 7)) AS dow_sin, cos(radians(day_of_week * 360 / 7)) AS dow_cos,
    {", ".join(lag_exprs + rolling_exprs)}
FROM ({series})
WINDOW series AS (PARTITION BY city ORDER BY hour_bucket)
"""


def feature_frame(series: str) -> str:
    """Return SQL for the rows of a series with target ``y`` that have all features and measures."""
    return f"""
SELECT city, hour_bucket, y AS ride_requests, completed_rides, avg_surge, revenue,
    {FEATURE_COLUMNS}, y
FROM ({with_features(series)})
WHERE lag_168h IS NOT NULL AND completed_rides IS NOT NULL
    AND NOT isnan(avg_surge::DOUBLE) AND NOT isnan(revenue::DOUBLE)
"""


def with_holdout_flag(feature_rows: str) -> str:
    """Return SQL that adds the per-city row count ``n`` and a ``held_out`` flag to feature rows."""
    return f"""
SELECT *, count(*) OVER (PARTITION BY city) AS n,
    row_number() OVER (PARTITION BY city ORDER BY hour_bucket) > n - if(n > 436, 336, n // 5)
        AS held_out
FROM ({feature_rows})
"""
