"""A small synthetic test dataset with many ties, boundary values and malformed strings."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from kerbflow.queries import REPORT_TIME
from kerbflow.schemas import RIDE_FILE, RIDES
from kerbflow.sources.dataset import TABLE_SCHEMAS
from tests.builders import driver, make_line_rows, write_parquet

CITIES = [
    "Kelvorra",
    "Kelvorra ",
    "kelvorra",
    "Nuvéllo",
    "Nuve\u0301llo",
    'O\'Hare, "Top"/1',
]
RARE_CITIES = ["\U0001f695" * 50, "\uff5e", "All", "NA", "100% =x", "back\\slash"]
STATUSES = ["completed"] * 5 + ["cancelled", "no_driver", "Completed", "completed "]

# Lookback cutoffs and North American daylight saving time transitions.
BOUNDARY_TIMESTAMPS = [
    REPORT_TIME - timedelta(days=days) for days in (0, 7, 14, 30)
] + [
    datetime(2026, 3, 8, 2),
    datetime(2026, 3, 21),
]
TIME_OFFSETS = [timedelta(microseconds=offset) for offset in (0, -1, 1)] + [
    timedelta(minutes=offset) for offset in (15, 60, 120, 121, 240, -120, -1440)
]

# Deliberately corrupted CSV field values.
EDGE_CASE_FIELDS = [
    *[
        "",
        "NA",
        "NULL",
        "NaN",
        '"NA"',
        '""',
        "na",
        " ",
        "x" * 21,
        "\U0001f695" * 20,
        'a"b',
        '"a',
    ],
    *[
        "7.0",
        "7.5",
        " 7 ",
        "+7",
        "-0",
        "7.",
        ".5",
        "1e2",
        "\u0667",
        "\t7",
        "007",
        "0x1",
        '"1,5"',
    ],
    *[
        "9.994",
        "9.995",
        "-9.995",
        "0.05",
        "999.9999995",
        "9" * 19,
        "1." + "4" * 50,
        "9" * 50,
    ],
    *[
        "2026-02-30 10:00:00",
        "2026-03-08T02:30:00.123456",
        "2026-03-08 24:00:00",
        "2026-03-08",
    ],
    *[
        "2026-03-08 10:00:60",
        "2026-03-08 10:00:00.1234567",
        " 2026-03-08 10:00:00",
        '"a""b"',
    ],
]


def random_ride(rng: random.Random, ride_id: int) -> dict:
    """Generate a valid ride from small value sets, so ties and rounding midpoints are common."""
    choice = rng.choice

    def random_coordinate() -> Decimal:
        steps = choice(
            [0, 1, -1, 2, 3, 5, 10, 160, 161, -160, 240, 241, rng.randrange(-40, 40)]
        )
        return choice([0, 0, 0, -12]) + steps * Decimal("0.0005")

    request_ts = choice(BOUNDARY_TIMESTAMPS) + choice(
        [*TIME_OFFSETS, timedelta(minutes=rng.randrange(-9000, 9000))]
    )
    if rng.random() < 0.4:
        request_ts = REPORT_TIME - timedelta(hours=rng.randrange(700))
    return {
        "ride_id": ride_id,
        "rider_id": choice([None, -3, 2**53 + 1, *range(40)]),
        "driver_id": choice([None, -3, 2**53 + 1, *[7] * 15, *range(40)]),
        "city": choice(RARE_CITIES if rng.random() < 0.02 else CITIES + CITIES[:1] * 5),
        **{
            name: random_coordinate()
            for name in ("pickup_lat", "pickup_lng", "drop_lat", "drop_lng")
        },
        "request_ts": request_ts,
        "pickup_ts": choice([None, request_ts + choice(TIME_OFFSETS)]),
        "drop_ts": choice([None, request_ts + choice(TIME_OFFSETS)]),
        "distance_km": choice(["0", "5", "5.01", "-4", "9999.99"]),
        "base_fare": choice(["35", "90", "90.01", "89.98", "-999999.99"]),
        "surge_multiplier": choice(
            [None, "1.20", "1.20", "1.21", "1.10", "1.50", "-0.05", "9.99"]
        ),
        "final_fare": choice(["0", "0", "108", "108.01", "-108", "0.01", "999999.99"]),
        "payment_type": choice([None, "card", ' "a", b ', "line\r\nbreak"]),
        "vehicle_type": choice(["van", "van ", "\U0001f695" * 20]),
        "ride_status": choice(STATUSES),
        "rider_rating": choice([None, "5"]),
        "driver_rating": choice([None, "4.5", "4.6", "1", "-9.9"]),
    }


def _random_record(rng: random.Random, ride_id: int) -> dict:
    record = random_ride(rng, ride_id)
    if rng.random() < 0.25:
        record[rng.choice(RIDES.names[1:])] = None
    if rng.random() < 0.05:
        long_text = "x" * rng.choice([21, 51])
        record[rng.choice(["city", "payment_type", "ride_status"])] = long_text
    return record


def random_csv_files(rng: random.Random, num_files: int) -> dict[str, list[str]]:
    """Generate ride CSV files with schema drift; two in three also have corrupted lines."""

    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\r\n", " ")
        should_quote = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def random_line(columns: list[str], corrupt: bool) -> str:
        ride = random_ride(rng, rng.randrange(2980, 3300))
        fields = [format_field(ride.get(name, "note")) for name in columns]
        while corrupt and rng.random() < 0.45:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        malformed_rows = (
            [fields[:-1], fields[:5], [*fields, ""], [], columns] if corrupt else []
        )
        return ",".join(rng.choice([fields] * 30 + malformed_rows))

    files = {
        "empty header.csv": ["", "1"],
        "open quote.csv": ['ride_id,"city', "1,a"],
        "only mark.csv": ["\ufeff"],
    }
    for file_index in range(num_files):
        columns = list(RIDE_FILE.names)
        if rng.random() < 0.4:
            drop_candidates = [
                "ride_id",
                "ride_id",
                "surge_multiplier",
                "rider_id",
                "city",
            ]
            columns.remove(rng.choice(drop_candidates))
        if rng.random() < 0.3:
            columns.insert(
                rng.randrange(17), rng.choice(["notes", "NA", "City", "city", ""])
            )
        if rng.random() < 0.3:
            rng.shuffle(columns)
        corrupt = file_index % 3 > 0
        header = rng.choice(["", "", "\ufeff"]) + ",".join(map(format_field, columns))
        body = [
            random_line(columns, corrupt)
            for _ in range(rng.randrange(60 if corrupt else 12))
        ]
        files[f"{rng.choice(['a', 'B', 'é'])} {file_index}.csv"] = [header, *body]
    return files


def _random_town_demand_rows(rng: random.Random) -> list[dict]:
    edge_case_counts = [
        None,
        "",
        " 7 ",
        "7.5",
        "-2",
        "+3",
        "1e2",
        "7.",
        "many",
        "NaN",
        "0.1",
    ]
    rows = []
    for length in (1, 167, 168, 169, 215, 240, 700):
        hour = datetime(2026, 3, 1)
        for _ in range(length):
            hour += timedelta(hours=rng.choice([1] * 20 + [2, 50]))
            count = (
                "5"
                if length == 240
                else rng.choice([*map(str, range(60)), *edge_case_counts])
            )
            rows.append(
                {
                    "city": f"Town {length}",
                    "hour_bucket": hour,
                    "ride_requests": count,
                    "completed_rides": rng.choice([3] * 40 + [None]),
                    "avg_surge": rng.choice([1.5] * 40 + [None, float("nan")]),
                    "revenue": rng.choice([9.5] * 40 + [None, float("nan")]),
                }
            )
    return rows


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write every input table to the directory, shuffled and split across several files."""
    rng = random.Random(seed)
    rides = [random_ride(rng, ride_id) for ride_id in range(-5, 2900)]
    rides += [
        rng.choice(rides[:20]) | {"ride_id": ride_id} for ride_id in range(2900, 3000)
    ]
    feed = [_random_record(rng, ride_id) for ride_id in range(2950, 3800)]
    for record in feed:
        record["sent_ts"] = (record["request_ts"] or REPORT_TIME) + rng.choice(
            TIME_OFFSETS
        )
    tables = {
        "rides": rides,
        "drivers": [
            driver(
                driver_id,
                city=rng.choice(CITIES[:3]),
                rating=rng.choice([None, "4.5", "0.1"]),
                is_active=rng.choice([None, True, False]),
            )
            for driver_id in range(3, 70)
        ],
        "riders": [
            {
                "rider_id": rider_id,
                "rider_name": "R",
                "city": "X",
                "signup_date": date(2025, 2, 2),
            }
            for rider_id in range(5, 50)
        ],
        "cities": [
            {"city": city, "centre_lat": 0, "centre_lng": 0}
            for city in CITIES[::2] + ["NA"]
        ],
        "ride_csv_lines": make_line_rows(random_csv_files(rng, 45)),
        "ride_feed": feed + rng.choices(feed, k=150) + feed[:1] * 300,
        "ride_updates": [
            {"update_id": update_id, "updated_ts": rng.choice(BOUNDARY_TIMESTAMPS[:3])}
            | _random_record(rng, rng.randrange(2850, 3050))
            for update_id in range(500)
        ],
        "town_demand": _random_town_demand_rows(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, rows[part::3], TABLE_SCHEMAS[name])
    return str(output_dir)
