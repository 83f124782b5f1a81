"""A small edge-case dataset of ties, near matches, unusual text and malformed input.

All data, including the deliberately corrupted files and responses, is synthetic. Values are
drawn from short lists to force key collisions and hit boundary values exactly.
"""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from forecourt.schemas import LISTING_COLUMNS, MEASURES
from tests.support import at, make_weather_payload, drop, make_csv_record

LOCATION_COORDINATES = {
    "Alvermo": (59.0, 15.0),
    "Brintuna": (59.0, 15.5),
    "Kelvhamn": (59.0, 14.5),
    "Åskby": (59.0, 14.5),
    "Askby": (59.0, 14.5),
    "Datumvik": (-17.0, 179.9),
    "Datumö": (-17.0, -179.9),
    "Polhem": (89.9, 40.0),
    "Ödeby": (0.0, 0.0),
}
LOCATIONS = [
    *["Alvermo"] * 10,
    *list(LOCATION_COORDINATES)[:-1],
    *["alvermo", "Alvermo ", "ALVERMO", "Alvrmo", "ÅSKBY", "A\u030askby", "skby"],
    *["Datum𝔬", "ts_hour", "Lavermo", "a.`b`", "￮", "𝔸", " "],
]
VEHICLES = [
    *[("Norvane", "N60")] * 6,
    ("norvane", "N60"),
    ("QMV", 'Sport 18"'),
    ("QMV", "NA"),
    ("Haldvik", "Kombi,\r\nlång "),
    ("Drovika", "x" * 2500),
    ("Okänd", "007"),
]
PRICES = [
    *range(90_000, 101_000, 1_000),
    *["99999.999999", "100000.000001", 25_000, 1, 0, -1, 990_000],
]
MILEAGES = [
    *range(-100, 1_500, 50),
    "100.000001",
    "199.999999",
    60_000,
    147_000,
    999_999,
]
HOURS = [
    *range(30),
    72,
    144,
    167,
    168,
    169,
    170,
    191,
    192,
    216,
    503,
    504,
    505,
    649,
    650,
    708,
]
OFFSETS = [timedelta(0)] * 3 + [timedelta(minutes=30), timedelta(microseconds=-1)]
IDS = [
    *(f"L-{number}" for number in range(900)),
    "NA",
    "007",
    "7",
    " 7",
    "l-1",
    "null",
    "𝔸",
    "￮",
]
RUNS = [at(hours) for hours in (5, 26, 171, 708, 709)] + [at(708, microseconds=500)]
FILE_NAMES = [
    "a.csv",
    "Z.csv",
    "å 1+2%20.csv",
    "_b.csv",
    ".csv",
    "c:[1]*.csv",
    "𝔸.csv",
    "￮.csv",
]

MALFORMED_CSV_FILES = [
    None,
    "",
    "\ufeff\r\n",
    drop(make_csv_record("F-1", model='"never closed'), make_csv_record("F-2")),
    drop(
        make_csv_record("F-1", model='18" rims'),
        make_csv_record("F-2", model='19" rims'),
    ),
    drop(make_csv_record("F-1") + ",extra"),
    drop(make_csv_record("F-1")).replace("make", "model"),
    drop(make_csv_record("F-1"), " "),
    drop(
        make_csv_record("F-1", ""),
        make_csv_record("F-1"),
        make_csv_record('""', "x"),
        make_csv_record("F-2"),
    ),
    drop(
        make_csv_record("F-1", "1e5"),
        make_csv_record("F-2", "1" + "0" * 18),
        make_csv_record("F-3", " 5"),
    ),
    drop(
        make_csv_record("F-1", vehicle_year=2**31),
        make_csv_record("F-2", listing_ts="2026-02-30T00:00:00Z"),
    ),
    drop(
        make_csv_record("F-1", listing_ts="2026-03-02T00:00:00"),
        make_csv_record("F-2", mileage_km='"12\n"'),
    ),
    drop(make_csv_record("F-1"), make_csv_record('"F-1"')),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    make_weather_payload([0])[:-1],
    make_weather_payload([0]) + " trailing",
    make_weather_payload([0]).replace('"', "'"),
    '{"hourly": {"time": "2026-03-02T00:00"}}',
    '{"hourly": "closed"}',
    make_weather_payload([0, 1], precipitation=[0]),
    make_weather_payload([0], precipitation="[0]"),
    make_weather_payload([0], precipitation=["0.5"]),
    make_weather_payload([0, 1], weather_code=[True, 3]),
    make_weather_payload([0, 1], wind_speed_10m=[[1, 2], 3]),
    make_weather_payload([0], weather_code=[2**31]),
    make_weather_payload([0], temperature_2m=[1e30]),
    '{"hourly": {"time": [null]}}',
    '{"hourly": {"time": ["2026-02-30T00:00"]}}',
    make_weather_payload([0, 1, 0]),
]


def _generate_listing(rng: Random, listing_id: str) -> dict:
    make, model = rng.choice(VEHICLES)
    return {
        "listing_id": listing_id,
        "listing_ts": at(rng.choice(HOURS)) + rng.choice(OFFSETS),
        "location": rng.choice(LOCATIONS),
        "make": make,
        "model": model,
        "vehicle_year": rng.choice([2020] * 5 + [2009, 2024, 2027]),
        "price_sek": Decimal(rng.choice(PRICES)),
        "mileage_km": Decimal(rng.choice(MILEAGES)),
    }


def _generate_measures(rng: Random) -> dict:
    choices = (
        [-1.5, 0, 2.25, None],
        [0, 0.1, 0.1, 3, -1, None],
        [7, 7, 7, None],
        [0, 61, 71, None],
    )
    return {name: rng.choice(options) for name, options in zip(MEASURES, choices)}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_listing_updates(rng: Random, existing: list[dict]) -> list[dict]:
    pool = existing[:40] + [
        _generate_listing(rng, row["listing_id"]) for row in existing[:60]
    ]
    pool += [
        _generate_listing(rng, listing_id)
        for listing_id in ["N-1", "N-2", "N-3", ""] * 4
    ]
    rows = []
    for run_ts in RUNS:
        for source_file in rng.sample(FILE_NAMES, 4):
            for line_no in range(1, rng.randint(2, 30)):
                row = {
                    **rng.choice(pool),
                    "source_file": source_file,
                    "line_no": line_no,
                }
                null_columns = rng.sample(LISTING_COLUMNS, rng.choice([0] * 8 + [1, 2]))
                rows.append({**row, **dict.fromkeys(null_columns), "run_ts": run_ts})
    rows.append({**dict.fromkeys(LISTING_COLUMNS), "run_ts": at(800)})
    return _with_duplicates(rng, rows)


def _generate_weather_updates(rng: Random) -> list[dict]:
    timestamps = [at(hour) for hour in HOURS] + [at(3.5), None]
    rows = [
        {
            "location": location,
            "ts_hour": rng.choice(timestamps),
            "entry_no": entry,
            "run_ts": run_ts,
        }
        | _generate_measures(rng)
        for run_ts in RUNS[:4]
        for location in ["Alvermo", "alvermo", "Brintuna", "Polhem"]
        for entry in range(30)
    ]
    return _with_duplicates(rng, rows)


def _generate_valid_csv(rng: Random) -> str:
    def format_value(value: object) -> object:
        if not isinstance(value, datetime):
            return value
        tz = timezone(timedelta(minutes=rng.choice([0, 120, -210])))
        return value.astimezone(tz).isoformat().replace("+00:00", "Z")

    buffer = io.StringIO()
    line_end = rng.choice(["\r\n", "\r\n\r\n", "\r\n\n"])
    columns = rng.sample([*LISTING_COLUMNS, "note", "note"], len(LISTING_COLUMNS) + 2)
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
    writer.writerow(columns)
    for listing_id in rng.sample(IDS[-30:], rng.randint(0, 12)):
        row = {
            **_generate_listing(rng, listing_id),
            "note": rng.choice(["", 'a "b",\n\nc']),
        }
        writer.writerow(format_value(row[name]) for name in columns)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_end])
    )


def _generate_listing_files(rng: Random) -> list[dict]:
    contents = [_generate_valid_csv(rng) for _ in range(20)]
    rows = [
        {"file_name": name, "run_ts": run_ts, "content": rng.choice(contents)}
        for run_ts in RUNS
        for name in [*rng.sample(FILE_NAMES, 5), "a.CSV", "a.csv.tmp"]
    ]
    rows += [
        {"file_name": f"faulty {i}.csv", "run_ts": RUNS[1], "content": content}
        for i, content in enumerate(MALFORMED_CSV_FILES)
    ]
    rows.append({"file_name": "empty.csv", "run_ts": RUNS[3], "content": ""})
    rows.append({"file_name": "alone.txt", "run_ts": at(30), "content": None})
    return rows


def _generate_weather_payloads(rng: Random) -> list[dict]:
    def generate_valid_payload() -> str:
        hours = rng.sample([*HOURS, 3.5], rng.choice([0, 10, 20, 30]))
        values = [None, 0, 3.0, 2.5, -2.5, 0.0000015, -0.1234565, 1e3]
        series = {
            name: rng.choices(values, k=len(hours)) for name in rng.sample(MEASURES, 3)
        }
        payload = make_weather_payload(
            hours, **series | {rng.choice([*MEASURES, "other"]): None}
        )
        return json.dumps(
            json.loads(payload), indent=rng.choice([None, 1]), sort_keys=True
        )

    rows = [
        {"location": location, "run_ts": run_ts, "payload": generate_valid_payload()}
        for run_ts in [*RUNS[1:], at(30), at(31)]
        for location in ["Alvermo", "Alvermo ", "Brintuna", "Åskby"]
    ]
    invalid = [{"payload": payload} for payload in MALFORMED_PAYLOADS]
    invalid += [
        {"payload": make_weather_payload([0]), "http_status": status}
        for status in (None, 400, 503)
    ]
    return rows + [
        {**row, "location": f"F-{n}", "run_ts": RUNS[4]}
        for n, row in enumerate(invalid)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = Random(seed)
    listings = [
        {
            **_generate_listing(rng, listing_id),
            "ingested_at": at(rng.choice([3, 3.5, 20, 170, 900])),
        }
        for listing_id in rng.sample(IDS, 800)
    ]
    weather = [
        {
            "location": location,
            "ts_hour": at(hour),
            "ingested_at": at(rng.choice([1, 900])),
        }
        | _generate_measures(rng)
        for location in [*list(LOCATION_COORDINATES)[:-2], "alvermo", "Väderö"]
        for hour in rng.sample([*HOURS, 3.5, 28.25, 66, 138], 34)
    ]
    return {
        "vehicle_listings": listings,
        "weather_hourly": weather,
        "listing_drops": _generate_listing_files(rng),
        "weather_payloads": _generate_weather_payloads(rng),
        "listing_updates": _generate_listing_updates(rng, listings),
        "weather_updates": _generate_weather_updates(rng),
        "weather_locations": [
            {"location": name, "latitude": latitude, "longitude": longitude}
            for name, (latitude, longitude) in LOCATION_COORDINATES.items()
        ],
        "vehicle_catalogue": [
            {"make": "Norvane", "models": ["N60", None], "base_price_sek": 195_000},
            {"make": "QMV", "models": ["NA", None], "base_price_sek": 128_000},
            {"make": "Drovika", "models": [None], "base_price_sek": None},
            {"make": "Haldvik", "models": [], "base_price_sek": 2**31 - 1},
        ],
    }
