"""Edge-case test data, sampled from small value pools so that ties and boundary values are common.

All data, including the malformed text, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from spokeline import schemas
from tests.rows import LOAD_TIME, raw_trip, stored_trip

NAN, INF = float("nan"), float("inf")
SIDES = ("start", "end")

# U+FF5E sorts before U+1F6B2 by code point, and after it in UTF-16.
STATIONS = [
    "A",
    "A",
    "A",
    "A",
    "B",
    "B",
    "a",
    "A ",
    "417",
    "0417",
    "～",
    "\U0001f6b2",
    "gone",
]
NAMES = [
    "Alder",
    "Alder",
    'The "Elm", North',
    " padded ",
    "two\nlines",
    "back\\slash",
    "é" * 255,
]
RIDERS = ["member", "member", "casual", "Member", "casual ", "staff", None]
BIKES = ["classic_bike", "classic_bike", "electric_bike", None]
MISSING = [None, "", "NA", "#N/A N/A", "null"]
LATITUDES = [43.0, 43.0, 43.001, 43.0018, 43.05, 0.0, -0.0005, None, NAN]
LONGITUDES = [-36.0, -36.0, -36.0, -36.001, -36.2, 0.0, 0.0, None, INF]
FILES = [
    "01.csv",
    "01.csv",
    "02 (a+b) [x].csv",
    "03%20=é#.csv",
    "04.CSV",
    "_05.csv",
    "06.txt",
]

START_TIME_STRINGS = [
    "2024-01-02 10:00:00",
    "2024-01-02 10:00:00",
    "2024-1-2 9:5:7.123456789",
    " 2024-01-02 10:15 ",
    "2024-01-02",
    "01/02/2024 10:00",
    "13/01/2024 10:00:59",
    "2024-01-02T08:00:00-02:00",
    "2024-01-02T10:00:00.9Z",
    "1969-12-31 23:59:59.5",
    "1678-01-01 00:00:00",
    "2024-02-29 23:59:59",
]
END_TIME_STRINGS = [
    "2024-01-02 10:10:00",
    "2024-01-02 10:10:00",
    "2024-01-02 10:00:00",
    "1/13/2024 10:20",
    "2024-01-02 10:00:00.000001",
    "2024-01-02T16:00:00+05:30",
    "2024-03-01 00:00:00.25",
    "2261-12-31",
]
INVALID_TIME_STRINGS = [
    *MISSING,
    "2023-02-29 10:00:00",
    "2024-01-02 24:00:00",
    "2024-01-02 10:00:60",
    "1677-12-31",
    "2262-01-01",
    "2024-01-02T10:00",
    "2024-01-02 10:00:00Z",
    "01/02/2024",
    "13/13/2024 10:00",
    "2024-01-02 10:00:00.",
    "2024-01-02 10:00:00.1234567890",
    "2024-01-02\n",
    "\t2024-01-02",
    "２０２４-01-02",
    "2024-001-02",
    "2024-01",
    "now",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored_trips = _stored_trips(rng)
    return {
        "raw_trips": _raw_trips(rng),
        "trip_files": _trip_files(),
        "trip_csv_lines": _csv_lines(rng),
        "bike_trips": stored_trips,
        "bike_stations": _stations(),
        "processed_rides": _rides(rng),
        "ride_predictions": _predictions(rng, stored_trips),
        "demand_forecasts": _forecasts(rng),
        "archived_trips": [
            trip | {"trip_id": trip["id"]} for trip in stored_trips[:300]
        ],
        "station_status": _status_reports(rng),
    }


def _choose_with_outliers(
    rng: Random, values: list, outliers: list, outlier_rate: float = 0.1
):
    return rng.choice(outliers if rng.random() < outlier_rate else values)


def _raw_trips(rng: Random) -> list[dict]:
    ids = [f"r{i}" for i in range(400, 560)] + ["R400", "r400 ", "x" * 256]
    invalid_names = [*MISSING, "é" * 256]
    trips = [
        {
            "ride_id": _choose_with_outliers(rng, ids, MISSING, 0.05),
            "rideable_type": _choose_with_outliers(rng, BIKES, [*MISSING, "b" * 51]),
            "started_at": _choose_with_outliers(
                rng, START_TIME_STRINGS, INVALID_TIME_STRINGS
            ),
            "ended_at": _choose_with_outliers(
                rng, END_TIME_STRINGS, INVALID_TIME_STRINGS
            ),
            "member_casual": _choose_with_outliers(rng, RIDERS, [*MISSING, "m" * 21]),
            "source_file": rng.choice(FILES),
            **{
                f"{side}_station_name": _choose_with_outliers(rng, NAMES, invalid_names)
                for side in SIDES
            },
            **{
                f"{side}_station_id": _choose_with_outliers(rng, STATIONS, MISSING)
                for side in SIDES
            },
            **{f"{side}_lat": rng.choice(LATITUDES) for side in SIDES},
            **{f"{side}_lng": rng.choice(LONGITUDES) for side in SIDES},
        }
        for _ in range(500)
    ]
    invalid_time_trips = [
        raw_trip("late", started_at=text, source_file="01.csv")
        for text in INVALID_TIME_STRINGS
    ]
    latest_file_trips = [raw_trip(f"new{i}", source_file="07.csv") for i in range(3)]
    already_stored_trip = raw_trip("r900", source_file="01.csv")
    return [
        *trips,
        *trips[:20],
        *invalid_time_trips,
        *latest_file_trips,
        already_stored_trip,
    ]


def _trip_files() -> list[dict]:
    modified_times = {
        "00 empty.csv": datetime(2024, 5, 1),
        "01.csv": datetime(2025, 2, 1),
        "02 (a+b) [x].csv": datetime(2024, 12, 31, 23, 59, 59),
        "03%20=é#.csv": datetime(2025, 1, 1),
        "04.CSV": datetime(2025, 3, 1),
        "06.txt": datetime(2025, 3, 2),
        "07.csv": datetime(2025, 2, 1),
    }
    return [
        {"file_name": name, "modified_at": mtime}
        for name, mtime in modified_times.items()
    ]


def _csv_lines(rng: Random) -> list[dict]:
    columns = list(schemas.TRIP_COLUMNS)
    headers = {
        "a.csv": columns,
        "b [1].csv": ['\ufeff"RIDE_ID"', *columns[1:]],
        "c.csv": columns[::-1],
        "d.csv": ["note", *schemas.REQUIRED_COLUMNS, "ride_id"],
        "e.csv": columns[1:],
        "f.csv": ['"ride_id', *columns[1:]],
        "g.csv": [" ride_id", *columns[1:]],
        "h.csv": columns,
    }
    text_fields = [
        "A",
        "B",
        '"x, y"',
        '"say ""hi"""',
        'it"s',
        " pad ",
        '""',
        '"NA"',
        "",
        "n" * 300,
    ]
    malformed_fields = ['"open', '"a"b', '"a" ', "a,b"]
    numbers = ["43.5", '"-36"', "+.5", "5.", "1e2", "-1.5E-3", "", "NaN"]
    invalid_numbers = ["north", " 1", "1e999", "Infinity", "0x10", "1d", "."]

    def generate_field(column: str) -> str:
        if column in schemas.COORDINATE_COLUMNS:
            return _choose_with_outliers(rng, numbers, invalid_numbers, 0.04)
        if column in schemas.TIME_COLUMNS:
            return rng.choice(
                START_TIME_STRINGS if column == "started_at" else END_TIME_STRINGS
            )
        if "ride_id" in column.lower():
            return f"c{rng.randrange(40)}"
        return _choose_with_outliers(rng, text_fields, malformed_fields, 0.03)

    files = {
        "only header.csv": [",".join(columns)],
        "blank first.csv": ["", ",".join(columns)],
    }
    for name, header in headers.items():
        body = [",".join(map(generate_field, header)) for _ in range(80)]
        files[name] = [
            ",".join(header),
            *body,
            "",
            ",".join(header),
            body[0],
            "too,few",
        ]
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ] + [{"file_name": "headless.csv", "line_no": 2, "line_text": ",".join(columns)}]


def _stored_trips(rng: Random) -> list[dict]:
    day_offsets = [
        0,
        1,
        364,
        365,
        *range(370, 440, 7),
        398,
        399,
        400,
        433,
        433,
        433,
        433,
        497,
        498,
    ]
    second_offsets = [
        0,
        0,
        28_800,
        28_800,
        28_803,
        28_805,
        28_805.000001,
        28_810,
        61_200,
        85_800,
    ]
    duration_minutes = [10, 10, 10, 10, 10.05, 9.5, 11, 12, 30, 0, -5, 1440, 4000]
    trips = []
    for i in range(1, 481):
        start = datetime(2023, 1, 20) + timedelta(
            rng.choice(day_offsets), rng.choice(second_offsets)
        )
        trip = stored_trip(
            i,
            start,
            rng.choice(duration_minutes),
            id=3 * i,
            rideable_type=rng.choice(BIKES),
            member_casual=rng.choice(RIDERS),
            created_at=start + timedelta(days=rng.choice([0, 1, 1, 2, 30])),
            **{f"{side}_station_id": rng.choice(STATIONS) for side in SIDES},
            **{f"{side}_lat": rng.choice(LATITUDES) for side in SIDES},
            **{f"{side}_lng": rng.choice(LONGITUDES) for side in SIDES},
        )
        overrides = [{name: None} for name in schemas.BIKE_TRIPS.names[2:]]
        overrides += [
            {"hour": 24},
            {"day_of_week": "monday"},
            {"trip_duration_minutes": NAN},
        ]
        trips.append(trip | _choose_with_outliers(rng, [{}], overrides, 0.3))
    isolated_route = {"start_station_id": "island", "end_station_id": "dead end"}
    loaded_today = stored_trip(901, id=2703, created_at=LOAD_TIME, **isolated_route)
    return [*trips, stored_trip(900, id=2700), loaded_today]


def _stations() -> list[dict]:
    rows = [
        ("A", "Alder", 43.0, -36.0, 4),
        ("B", None, 43.0, -36.0, 0),
        ("a", "Alder", 43.002, -36.0, None),
        ("417", "Equator", 0.001, 0.0, 30),
        ("0417", "Half known", 43.05, None, -1),
        ("unused", "Unused", NAN, -36.2, 12),
    ]
    return [
        dict(zip(schemas.BIKE_STATIONS.names, (*row, datetime(2020, 1, 1))))
        for row in rows
    ]


def _rides(rng: Random) -> list[dict]:
    distances = [0.0, 1.0, 2.0, 2.0000001, 9.99, 10.0, 6000.0]
    rides = [
        {
            "ride_id": _choose_with_outliers(
                rng, [f"r{i}" for i in range(150)], [None]
            ),
            "start_station_id": rng.choice([*STATIONS, None]),
            "end_station_id": rng.choice([*STATIONS, None]),
            "hour_of_day": _choose_with_outliers(rng, [0, 8, 8, 9, 23], [None]),
            "day_of_week": _choose_with_outliers(rng, [1, 2, 7], [None]),
            "month": _choose_with_outliers(rng, [1, 6, 7], [None]),
            "distance": _choose_with_outliers(rng, distances, [None, NAN]),
            "ride_duration": _choose_with_outliers(
                rng, [4.0, 10.0, 17.5, 1440.0], [None, 0.0, -3.0], 0.2
            ),
        }
        for _ in range(300)
    ]
    return rides + rides[:15]


def _predictions(rng: Random, stored_trips: list[dict]) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    join_window = timedelta(hours=48)
    lead_times = [
        timedelta(0),
        -epsilon,
        timedelta(hours=5),
        join_window,
        join_window + epsilon,
    ]
    loaded_trips = [trip for trip in stored_trips[:100] if trip["created_at"]]
    rows = []
    for trip in rng.choices(loaded_trips, k=300):
        timestamps = [trip["created_at"] - lead_time for lead_time in lead_times]
        rows.append(
            {
                "ride_id": _choose_with_outliers(
                    rng, [trip["ride_id"]], [None, "", "never loaded"]
                ),
                "start_station_id": rng.choice(["A", "B", None]),
                "end_station_id": rng.choice(["A", None]),
                "ride_duration": rng.choice([10.0, 10.0, -2.0, None]),
                "predicted_duration": rng.choice([9.0, 15.0, 15.5, 40.0, None, INF]),
                "member_casual": rng.choice(RIDERS),
                "processing_timestamp": _choose_with_outliers(
                    rng, timestamps, [None, datetime(1970, 1, 1)]
                ),
            }
        )
    return rows + rows[:20] * 2


def _forecasts(rng: Random) -> list[dict]:
    forecast_dates = [
        date(2023, 1, 19) + timedelta(offset) for offset in (0, 1, 399, 408, 530)
    ]
    created_times = [
        datetime(2023, 1, 1),
        datetime(2024, 2, 21, 23, 59),
        datetime(2024, 2, 22),
        None,
    ]
    return [
        {
            "forecast_id": f"f{i}",
            "station_id": rng.choice([*STATIONS, None]),
            "forecast_date": _choose_with_outliers(rng, forecast_dates, [None]),
            "predicted_demand": rng.choice([0.0, 1.5, 4.0, None]),
            "confidence_lower": rng.choice([-1.0, 0.0, 3.0, None]),
            "confidence_upper": rng.choice([0.0, 2.0, 9.0, None]),
            "model_version": rng.choice(["v1", "v2", None]),
            "created_at": rng.choice(created_times),
        }
        for i in range(300)
    ]


def _status_reports(rng: Random) -> list[dict]:
    day_offsets = [-20_000, 398, 399, 400, 433, 433, 433, 434]
    minute_offsets = [
        0,
        10,
        30,
        360,
        450,
        480,
        480 + 1 / 6e7,
        510,
        600,
        1020,
        1320,
        1410,
        1439.5,
    ]
    return [
        {
            "report_id": report_id,
            "station_id": _choose_with_outliers(rng, STATIONS[:9], [None, "unlisted"]),
            "reported_at": _choose_with_outliers(rng, [reported_at], [None], 0.03),
            "bikes_available": _choose_with_outliers(rng, [0, 0, 0, 1, 7], [None, -1]),
            "docks_available": _choose_with_outliers(rng, [0, 0, 3], [None, -1]),
        }
        for report_id in rng.sample(range(500), 500)
        for reported_at in [
            datetime(2023, 1, 20)
            + timedelta(rng.choice(day_offsets), minutes=rng.choice(minute_offsets))
        ]
    ]
