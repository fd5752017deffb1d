"""Small tables covering the edge cases that the schemas allow.

All rows, including the malformed lines, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date

from wayline.sources import schemas

LARGEST, SMALLEST = 2**31 - 1, -(2**31)

AIRPORT_CODES = [
    "LAS",
    "LAS",
    "LAS",
    "JFK",
    "JFK",
    "SFO",
    "POL",
    "DAT",
    "NA",
    "las",
    " LAS",
    "",
]
CARRIER_CODES = ["AA", "AA", "BB", "NA", "ZZ", "aa", ""]
COUNTRY_CODES = ["FI", "FI", "FI", "NA", "BO", "fi", "XX", ""]
PLACE_NAMES = [
    "Grand Hotel",
    "GRAND HOTEL",
    "Grand  Hotel ",
    " Aparthotel Sol",
    "Hôtel Lac",
    'The "Hotel"',
    "Lake Lake Lake",
    "Lake View",
    "Café Café",
    "～ \U0001f3e8",
    "FI",
    "   ",
    "",
]
# Near the default centre, on both sides of the antimeridian, and at a pole.
PLACE_CENTRES = [(37.80626, -122.41628), (10.0, 179.97), (10.0, -179.97), (-89.96, 0.0)]
BAD_NUMBERS = [
    "+5",
    " 5",
    "5 ",
    "1e3",
    "5.",
    ".5",
    "1234567890",
    "٣",
    "-",
    "5\n",
    '"5"',
    "na",
]


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _random_flight(rng: random.Random, years: list[int]) -> dict:
    row = {name: rng.randint(0, 30) for name in schemas.FLIGHTS}
    row.update(
        flight_year=rng.choice(years),
        flight_month=rng.choice([1, 2, 2, 2, 3, 4, 11, 12, 0, 13]),
        day_of_month=rng.choice([1, 2, 3, 9, 10, 28, 29, 30, 31, 0]),
        dep_time=rng.choice([0, 959, 1260, 2400, 2401, -1]),
        crs_dep_time=rng.choice([600, 900, 1200, 1500]),
        unique_carrier=rng.choice(CARRIER_CODES),
        flight_num=rng.randint(1, 2),
        tail_num=rng.choice(["T1", "T1", "T2", "t1", "T1 ", ""]),
        arr_delay=rng.randint(-40, 60),
        dep_delay=rng.randint(-3, 6),
        origin=rng.choice(AIRPORT_CODES),
        dest=rng.choice(AIRPORT_CODES),
        distance=rng.choice([100, 250, 719, 70_000, 140_000, -70_000]),
        cancelled=rng.choice([0, 0, 0, 0, 1, 2, -1]),
        cancellation_code=rng.choice(["A", "B", "C", "D", "d", "D ", ""]),
        weather_delay=rng.randint(-1, 5),
    )
    return {name: _maybe_null(rng, value) for name, value in row.items()}


def _place(rng: random.Random, place_id: int) -> dict:
    latitude, longitude = rng.choice(PLACE_CENTRES)
    longitude_step = 60 if latitude < -89 else 0.03
    return {
        "place_id": place_id,
        "place_name": rng.choice(PLACE_NAMES),
        "latitude": round(latitude + rng.randint(-3, 3) * 0.02, 5),
        "longitude": round(longitude + rng.randint(-3, 3) * longitude_step, 5),
        "feature_class": rng.choice("PPSp"),
        "country_code": rng.choice(COUNTRY_CODES),
        "cc2": "FI",
        "elevation": 7,
        "dem": rng.choice([-9999, -3, 0, 12, 12, 500]),
        "modified_on": rng.choice([date(1, 1, 1), date(2020, 2, 29), date(2024, 1, 1)]),
    }


def _random_player(rng: random.Random, player_id: str) -> dict:
    is_subscriber = rng.random() < 0.4
    return {
        "player_id": player_id,
        "gender": rng.choice(["male", " male ", "Male", "male\t", "female", ""]),
        "age": rng.choice([0, 18, 30, 124]),
        "country": rng.choice(
            ["A", "A", "A", "B", "C", "a", " A", "", "～", "\U0001f3e8"]
        ),
        "friend_count": rng.choice([100, 296, 400] if is_subscriber else [0, 3, 100]),
        "lifetime": rng.choice([1, 50, 90] if is_subscriber else [0, 1, 50]),
        "game1": 5,
        **{f"game{n}": rng.randint(0, 9) for n in (2, 3, 4)},
        "paid_subscriber": rng.choice(
            ["yes", " yes "] if is_subscriber else ["no", "YES", ""]
        ),
    }


def format_line(row: dict, table: str, separator: str = ",", null: str = "") -> str:
    """Serialize a row as a delimited input line."""
    values = (row.get(name) for name in schemas.TABLES[table])
    return separator.join(null if value is None else str(value) for value in values)


def _malformed_lines(
    row: dict, table: str, separator: str, field: str, values: list[str]
) -> list[str]:
    line = format_line(row, table, separator)
    bad_structure_lines = [
        line + separator,
        line.rsplit(separator, 1)[0],
        " ",
        "",
        line + "\n",
    ]
    return bad_structure_lines + [
        format_line({**row, field: value}, table, separator) for value in values
    ]


def _assign_line_ids(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Duplicate the first nine lines, assign non-contiguous ids across two files, and shuffle the rows."""
    rows = [
        (7 * n - 50, f"part {n % 2}.txt", line)
        for n, line in enumerate(lines + lines[:9])
    ]
    rng.shuffle(rows)
    return rows


def _lookup_lines() -> list[tuple]:
    files = {
        "carriers.csv": [
            "AA,a header that looks like a record",
            '"AA","Alpha, ""the first"" Air"',
            "AA,Alpha Again",
            "NA,NA",
            ',""',
            '"Q,","""',
            'QQ,""""',
            '"Q\nQ",Two Lines',
            'B"B,Stray',
            '"BB"x,Trailing',
            ' "BB",Leading',
            '"BB,Open',
            "BB,One,Too many",
            "",
            'LL,"' + 'long ""name"", ' * 2000 + '"',
        ],
        "airports.csv": [
            "",
            '"LAS","Desert, Intl","Sand",NV,X,36.08,-115.15',
            'JFK,Harbour,,NA,"",,""',
            'SFO,Bay,Fog,CA,X,"37.6","-122"',
            "BAD,Bad,Bad,CA,X,NA,1",
            "BAD,Bad,Bad,CA,X,1.,1",
            "BAD,Bad,Bad,CA,X,1",
        ],
        "countries.csv": [
            "Name,Code",
            '"Lakes, Land of",FI',
            "Zland,FI",
            ",FI",
            "Dunes,NA",
            ",",
        ],
        "notes.txt": ["a,b", "c,d"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(n, *line) for n, line in enumerate(lines)][::-1]


def build_edge_case_tables() -> dict[str, list]:
    """Build the edge-case tables deterministically."""
    rng = random.Random(7)
    flights = [
        _random_flight(rng, [2024] * 8 + [2023, 2025, 1900, 1, 9999, 0, 10000])
        for _ in range(1500)
    ]
    flights += [flights[0]] * 700 + flights[:50] + [{}] * 3
    # If a row were extreme in both delays, rounding error would dominate the regression intercept.
    for extreme, small_value_column in [
        (LARGEST, "dep_delay"),
        (LARGEST, "weather_delay"),
        (SMALLEST, "diverted"),
    ]:
        int_values = {
            name: extreme for name, dtype in schemas.FLIGHTS.items() if dtype == "int"
        }
        flights.append(
            {
                **int_values,
                small_value_column: 1,
                "unique_carrier": "EX",
                "origin": "EXT",
                "dest": "EXT",
            }
        )
    flight_updates = [_random_flight(rng, [2025, 2025, 2024]) for _ in range(300)]
    flight_updates += [
        {**row, "arr_delay": n} for n, row in enumerate(flights[:40] * 2 + [{}])
    ]

    places = [
        {name: _maybe_null(rng, value) for name, value in _place(rng, 0).items()}
        | {"place_id": n}
        for n in rng.sample(range(1000), 600)
    ]
    coordinates = [
        (float("nan"), 0.0),
        (0.0, float("inf")),
        (0.0, 0.0),
        (-0.0, -0.0),
        (90.0, 180.0),
    ]
    coordinates += [(-122.41628, 37.80626), (37.80626, 237.58372)]
    places += [
        {
            "place_id": 2**40 + n,
            "place_name": "Edge Hotel",
            "latitude": lat,
            "longitude": lon,
        }
        for n, (lat, lon) in enumerate(coordinates)
    ]
    places.append({"place_id": -1, "country_code": "EX", "dem": SMALLEST})
    place_updates = [_place(rng, rng.randrange(150)) for _ in range(300)]

    ids = [0, 1, 2, 3, -4, 2**62, *range(10, 40)]
    links = [
        (_maybe_null(rng, rng.choice(ids)), _maybe_null(rng, rng.choice(ids)))
        for _ in range(120)
    ]
    links += [(7, 8)] * 200 + [(9, 9), (None, 99), (50, 51), (51, 50)]
    links += [(100 + n, 101 + n) for n in range(25)] + [(1, 100)]

    players = [
        {
            name: _maybe_null(rng, value)
            for name, value in _random_player(rng, "").items()
        }
        | {"player_id": f"p{n}"}
        for n in range(400)
    ]
    players.append({"player_id": "", "friend_count": LARGEST, "lifetime": LARGEST})
    player_updates = [_random_player(rng, f"n{rng.randrange(120)}") for _ in range(200)]

    edge_case_dates = [
        "2023-02-29",
        "1900-02-29",
        "2000-02-29",
        "0000-01-01",
        "2024-1-01",
        "2024-04-31",
    ]
    return {
        "flights": flights,
        "carriers": [
            *[
                ("AA", "Alpha"),
                ("AA", "Alpha"),
                ("AA", "Able"),
                ("BB", None),
                ("NA", "Alpha"),
            ],
            *[(None, "No Code"), (None, None), ("ID", "Idle"), ("ID", "Idle")],
        ],
        "airports": [
            ("LAS", "Desert", "Sand", "NV", "X", 37.80, -122.40),
            ("LAS", "Desert", "Sand", "NV", "X", 37.80, -122.40),
            ("LAS", "Mirage", "Sand", "AZ", "X", 37.85, -122.47),
            ("JFK", "Desert", "Sand", None, "X", 37.80, -122.40),
            ("DAT", None, None, "", "X", 10.0, 180.0),
            ("POL", "Ice", "Ice", "AQ", "X", -90.0, 12.0),
            ("NA", "Nowhere", None, "NA", "X", 91.0, 0.0),
            ("OFF", "Unserved", "Quiet", "CA", "X", 0.0, 0.0),
            (None, "No Code", "Fog", "CA", "X", 37.8, -122.4),
        ],
        "country_codes": [
            *[("Lakes, Land of", "FI"), ("Zland", "FI"), (None, "FI"), ("Dunes", "NA")],
            *[("Dunes", "NA"), (None, "BO"), ("No Code", None)],
        ],
        "places": places,
        "social_links": links,
        "players": players,
        "flight_lines": _assign_line_ids(
            rng,
            [
                format_line(row, "flights", null=rng.choice(["", "NA"]))
                for row in flight_updates
            ]
            + _malformed_lines(
                flight_updates[0],
                "flights",
                ",",
                "distance",
                [*BAD_NUMBERS, "-0", "007"],
            )
            + ["Year,Month", "Year," + "1," * 27 + "1", "year,Month", "," * 28],
        ),
        "lookup_lines": _lookup_lines(),
        "place_lines": _assign_line_ids(
            rng,
            [format_line(row, "places", "\t") for row in place_updates]
            + _malformed_lines(
                place_updates[0],
                "places",
                "\t",
                "latitude",
                [*BAD_NUMBERS, "", "-0.0", "95"],
            )
            + _malformed_lines(
                place_updates[1], "places", "\t", "modified_on", edge_case_dates
            )
            + _malformed_lines(
                place_updates[2],
                "places",
                "\t",
                "place_id",
                ["-1", "9" * 19, "9" * 18, "007"],
            )
            + _malformed_lines(
                place_updates[3], "places", "\t", "population", ["many", "9" * 30]
            ),
        ),
        "social_lines": _assign_line_ids(
            rng,
            [f"{rng.randrange(30):>8} | {rng.randrange(30):>8}" for _ in range(150)]
            + [
                "1|2",
                "\t001\t|\t2 ",
                "9" * 18 + "|1",
                "9" * 19 + "|1",
                "1|-2",
                "1|",
                "|",
                "1|2|3",
            ]
            + [
                "1 2|3",
                "1|2\n",
                "1 |2",
                "a_b | c",
                "1|2_",
                "---+---",
                "(5 rows)",
                "",
                "٣|1",
            ],
        ),
        "player_lines": _assign_line_ids(
            rng,
            [format_line(row, "players") for row in player_updates]
            + _malformed_lines(
                player_updates[0],
                "players",
                ",",
                "lifetime",
                [*BAD_NUMBERS, "", " -1.25 ", "\t1"],
            )
            + _malformed_lines(
                player_updates[1], "players", ",", "registered_at", ["soon", "9" * 30]
            )
            + _malformed_lines(
                player_updates[2], "players", ",", "player_id", ["", "n1 "]
            ),
        ),
    }
