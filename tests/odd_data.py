"""Generate a small edge-case dataset. All data, including the malformed responses and files, is synthetic."""

import csv
import datetime as dt
import io
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from citylens import schemas
from citylens.sources.dataset import INPUT_TABLES
from tests.support import (
    make_archive_body,
    make_arrow_table,
    parse_datetime,
    make_current_body,
    parse_date,
    to_epoch_seconds,
    make_response,
)

# (name, country, latitude, longitude). Covers duplicate coordinates, both sides of the date line, a pole and invalid values.
PLACES = [
    ("Évry", "A", 48.6, 2.4),
    ("E\u0301vry", "A", 48.6, 2.4),
    ("évry", "A", 48.6, 2.4),
    (" Lead", "A", 0.0, 0.0),
    ("Trail ", "A", -0.1, -0.1),
    ('Quote "d", City', "B", -17.0, 179.99),
    ("a/b:c%20+d", "B", -17.0, -179.99),
    ("[glob]*?{x}#\\", "B", 90.0, 10.0),
    ("NA", None, 89.9, -170.0),
    ("\uff5e Wide", "Inconnu", 10.0, None),
    ("\U0001f30d Astral", "C", 95.0, 5.0),
    ("Constant", "C", 5.0, 180.0),
    ("Blank", "C", 6.0, -180.0),
    ("Never seen", "C", 30.0, 30.0),
]
CITIES = [name for name, *_ in PLACES[:-1]] + ["ÉVRY", "One day", "trail"]


def _generate_measure(rng: random.Random, value: float) -> float | None:
    return rng.choices(
        [round(value, 1), None, math.nan, math.inf, 90.5], [200, 3, 1, 1, 1]
    )[0]


def _generate_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for index, city in enumerate(CITIES[1:]):
        for days_ago in range(1 if city == "One day" else 800):
            date = parse_date("2025-08-31") - dt.timedelta(days=days_ago)
            for _ in range(
                rng.choices([0, 1, 2, 4], [1, 30, 4, 1])[0] if days_ago else 1
            ):
                mean_temp = (
                    1.3 * index + 9 * math.cos(days_ago / 58.1) + rng.gauss(0, 2)
                )
                rain = max(0.0, rng.gauss(0, 3))
                measures = [
                    _generate_measure(rng, v)
                    for v in (
                        mean_temp + rng.uniform(-1, 8),
                        mean_temp - 2,
                        rain,
                        rain,
                        0,
                    )
                ]
                if city in ("Constant", "Blank"):
                    measures = (
                        [12.3, 4.1, 0.0, 0.0, 0.0] if city == "Constant" else [None] * 5
                    )
                imported_at = parse_datetime("2025-08-10") + dt.timedelta(
                    days=4 * rng.randrange(6)
                )
                key = rng.choices(
                    [(city, date), (None, date), (city, None)], [300, 1, 1]
                )[0]
                rows.append(
                    dict(zip(schemas.HISTORY.names, (*key, *measures, imported_at)))
                )
    rng.shuffle(rows)
    return [row | {"seq": 7 * seq - 5000} for seq, row in enumerate(rows)]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for seq in range(500):
        fetched_at = parse_datetime("2025-08-09") + dt.timedelta(
            hours=6 * rng.randrange(-60, 90)
        )
        observed_epoch = to_epoch_seconds(fetched_at.isoformat()) - rng.choice(
            [0, 1, 3600, 90_000]
        )
        rows.append(
            {
                name: _generate_measure(rng, rng.uniform(-3, 40))
                for name in schemas.SNAPSHOT_FILE.names[4:13]
            }
            | {
                "seq": seq - 100,
                "ville": rng.choice([*CITIES[:10], None]),
                "pays": rng.choice(["NA", "FR", "", None]),
                "date_extraction": fetched_at,
                "date_donnees": fetched_at.date(),
                "timestamp_donnees": rng.choices(
                    [observed_epoch, None, -1], [60, 2, 1]
                )[0],
                "conditions": rng.choice(["gris", " gris", "", None, 'a "b",\\\r\nc']),
                "timezone": rng.choice([None, -36_000, 45_000]),
            }
        )
    return rows


def _generate_responses(rng: random.Random, bodies: list) -> list[dict]:
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html>",
        bodies[0][:-1],
        bodies[0] + " x",
        bodies[0].replace('"', "'"),
    ]
    rows = [
        make_response(
            response_id,
            rng.choice(CITIES),
            body,
            f"2025-08-{rng.choice([30, 31])} 0{rng.randrange(2)}:00",
            rng.choices([200, 399, 400, None], [12, 1, 1, 1])[0],
        )
        for response_id, body in enumerate(4 * (bodies + malformed_bodies))
    ]
    return rows + rows[::3]


def _make_current_bodies() -> list[str]:
    return [
        make_current_body(),
        *[
            make_current_body(temp)
            for temp in (None, "n/a", "12.5", True, [1], 1e2, -0.25)
        ],
        *[make_current_body(without=key) for key in ("dt", "main", "weather")],
        make_current_body(dt=None, sys=None, rain=None, timezone=None),
        make_current_body(sys={"country": None}, rain={"1h": None}, timezone="UTC"),
        make_current_body(
            sys={"country": "NA"},
            rain={"1h": 0.3},
            wind={"speed": 1, "deg": 90},
            timezone=-3600,
        ),
        make_current_body(
            sys={"country": 7}, rain={"3h": 2}, weather=[{"description": 5}, 3]
        ),
        *[
            make_current_body(weather=weather)
            for weather in ([], None, [None], [{}], {"description": "gris"})
        ],
        make_current_body(clouds="n/a"),
    ]


def _make_archive_bodies() -> list[str]:
    dates = [
        "2025-08-29",
        "2025-08-30T00:00",
        "2025-02-30",
        None,
        "2025-08-29",
        20250828,
        "2025-8-27",
    ]
    return [
        make_archive_body(["2025-08-30", "2025-08-31"], [21.5, 31]),
        make_archive_body(dates, [1.5, "n/a", 3, 4, None, 6, 7]),
        make_archive_body(["2025-05-01", "2025-05-02"], ["12.5", True]),
        make_archive_body([], []),
        make_archive_body(["2025-08-30"], [1, 2]),
        make_archive_body(["2025-08-30"], None),
        make_archive_body(["2025-08-30"], [1], rain_sum=3),
        '{"daily": []}',
    ]


def _to_csv(*rows: list, end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=end).writerows(rows)
    return buffer.getvalue()


def _generate_files(
    rng: random.Random,
    file_names: list[str],
    header: list[str],
    field_choices: list[list],
) -> list[dict]:
    def generate_record() -> list:
        return [
            rng.choice([*CITIES, ""]),
            *[rng.choice(choices) for choices in field_choices],
        ]

    content_factories = [
        lambda: _to_csv(
            header, generate_record(), generate_record(), generate_record()
        ),
        lambda: _to_csv(header[::-1], [], generate_record()[::-1], end="\r\n"),
        lambda: "\n"
        + _to_csv(["extra", *header[:3]], ["x", *generate_record()[:3]]).rstrip("\n"),
    ] * 3 + [
        lambda: "",
        lambda: "\r\n\n",
        lambda: _to_csv(header),
        lambda: _to_csv(header, generate_record(), generate_record()[:-1]),
        lambda: _to_csv(header, [*generate_record(), "x"]),
        lambda: _to_csv(header, generate_record()) + '"open',
        lambda: 'ville,date\n"a"b,2025-05-01\n',
    ]
    return [
        {
            "file_name": file_name,
            "modified_at": parse_datetime("2025-08-31")
            + dt.timedelta(minutes=rng.randrange(99)),
            "content": content_factories[index % len(content_factories)](),
        }
        for index, file_name in enumerate(file_names)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    numeric_inputs = ["1.5", "-3", "2e1", "", "n/a", "NaN", "inf", "12,5", "7f"]
    snapshot_fields = {
        "pays": ["NA", "", " FR "],
        "temperature": numeric_inputs,
        "vent_direction": numeric_inputs,
        "date_extraction": ["2025-09-28 02:30:00", "2025-02-30 00:00:00", "soon"],
        "timestamp_donnees": ["1756600000", "-5", "x"],
        "timezone": ["3600", "99999999999"],
        "conditions": ['a "b",\r\n\nc', "gris"],
    }
    history_fields = {
        "date": [
            "2025-05-01",
            "2025-05-02 10:00",
            "2024-12-31T00",
            "2025-02-30",
            "",
            "May",
        ],
        "temp_max": numeric_inputs,
        "temp_min": numeric_inputs,
        "neige": numeric_inputs,
    }
    snapshot_names = [
        f"2025-08-{day}_{city}.csv" for day in (30, 31) for city in CITIES
    ]
    snapshot_names += [
        "2025-02-30_a.csv",
        "2025-08-30 a.csv",
        "2025-08-30_a.CSV",
        ".hidden",
        "2025-08-30_.csv",
    ]
    history_names = [
        f"{prefix}{city}_historical.csv" for prefix in ("", "_") for city in CITIES
    ]
    history_names += [
        "_historical.csv",
        "a_HISTORICAL.csv",
        "a_historical.csv._COPYING_",
    ]
    stored_rows = [
        dict(
            zip(
                schemas.HISTORY.names,
                (
                    city,
                    parse_date(date),
                    20.0,
                    None,
                    1.0,
                    1.0,
                    0.0,
                    parse_datetime(imported_at),
                ),
            )
        )
        for city in [*CITIES[::2], "Stored only"]
        for date, imported_at in (
            ("2019-01-01", "2025-01-01"),
            ("2025-05-01", "2025-08-18"),
        )
    ]
    return {
        "city_list": [
            {"entry_id": -index, "ville": city}
            for index, city in enumerate(CITIES[1:] + CITIES[2:5])
        ],
        "city_locations": [
            dict(zip(schemas.CITY_LOCATIONS.names, place)) for place in PLACES
        ],
        "current_responses": _generate_responses(rng, _make_current_bodies()),
        "archive_responses": _generate_responses(rng, _make_archive_bodies()),
        "current_files": _generate_files(
            rng,
            snapshot_names,
            ["ville", *snapshot_fields],
            [*snapshot_fields.values()],
        ),
        "history_files": _generate_files(
            rng, history_names, ["ville", *history_fields], [*history_fields.values()]
        ),
        "current_readings": _generate_readings(rng),
        "history_rows": _generate_history_rows(rng),
        "history_store": stored_rows,
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir
